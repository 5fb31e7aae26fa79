"""Mending text keys that differ from their clean form only by case or surrounding white space."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.session import written

# Each text key with the table that owns it and the one that refers to it.
TEXT_KEYS = (("customer_id", "wh_customer", "wh_order"), ("product_id", "wh_product", "wh_order_product"),
             ("order_id", "wh_order", "wh_order_product"))


def clean_key(key: str) -> Column:
    """The key without spaces, tabs and line breaks at its ends, in capitals; only a to z are changed."""
    return F.translate(F.trim(F.col(key), F.lit(" \t\r\n")), ascii_lowercase, ascii_uppercase)


def key_repairs(wh: dict[str, DataFrame]) -> DataFrame:
    """Every value to be replaced by its clean form, per table and column, with its number of rows.

    A clean form that several keys of the owning table share would merge them, and one that
    none has leads nowhere; such values stay.
    """
    found = []
    for key, owner, referrer in TEXT_KEYS:
        clear = (wh[owner].select(key).distinct().groupBy(clean_key(key).alias("new_value")).count()
                 .where("count = 1").select("new_value"))
        for name in (owner, referrer):
            unclean = wh[name].where(clean_key(key) != F.col(key)).groupBy(key).agg(F.count("*").alias("rows_changed"))
            found.append(unclean.withColumn("new_value", clean_key(key)).join(clear, "new_value", "left_semi").select(
                F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), F.col(key).alias("old_value"), "new_value", "rows_changed"))
    return reduce(lambda a, b: a.unionByName(b), found)


def repair_references(wh: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables that change, with mended keys and otherwise the same rows, and the repairs made."""
    repairs = written(key_repairs(wh), "key-repairs")
    changed = {}
    for name, key in sorted(tuple(r) for r in repairs.select("table_name", "column_name").distinct().collect()):
        new = repairs.where((F.col("table_name") == name) & (F.col("column_name") == key)).select(F.col("old_value").alias(key), "new_value")
        rows = changed.get(name, wh[name])
        changed[name] = (rows.join(new, key, "left").withColumn(key, F.coalesce("new_value", key)).select(*wh[name].columns))
    return changed, repairs


def _repairs_sql(key: str, owner: str, name: str) -> str:
    clean = lambda c: f"translate(trim({c}, ' ' || chr(9) || chr(10) || chr(13)), '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"""
SELECT '{name}' AS table_name, '{key}' AS column_name, {key} AS old_value, {clean(key)} AS new_value, count(*) AS rows_changed
FROM {name} t WHERE {clean(key)} <> {key}
  AND (SELECT count(DISTINCT o.{key}) FROM {owner} o WHERE {clean('o.' + key)} = {clean('t.' + key)}) = 1 GROUP BY {key}"""


KEY_REPAIRS_SQL = " UNION ALL ".join(_repairs_sql(key, owner, name) for key, owner, referrer in TEXT_KEYS for name in (owner, referrer))
