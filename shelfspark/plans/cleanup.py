"""Splitting a warehouse into one that keeps every declared rule and the rows set aside.

Tables are taken parents first, so a row set aside takes the rows that refer to it along.
A row is set aside for the first reason that applies:

* ``rule``: it breaks a rule that one row can break on its own, such as a blank name;
* ``parent``: it refers to a row that the cleaned parent table lacks;
* ``repeat``: a smaller row left so far has the same primary or unique key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import model
from shelfspark.functions.columns import as_text
from shelfspark.plans import quality
from shelfspark.session import written
from shelfspark.sources.warehouse import write_table

REASONS = "table_name string, row_key string, reason string"


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _with_reason(rows: DataFrame, table: model.Table, kept: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_reason``: rule, parent or null."""
    marked = rows.withColumn("_reason", F.when(_any([broken for _, broken in quality.storage_rules(table)]), "rule"))
    for i, fk in enumerate(table.parents):
        # Kept keys are unique, so the join keeps the number of rows.
        known = kept[fk.parent].select(F.col(fk.parent_column).alias(fk.column), F.lit(True).alias(f"_known{i}"))
        marked = marked.join(known, fk.column, "left")
    orphan = _any([F.col(f"_known{i}").isNull() for i in range(len(table.parents))])
    return marked.select(*table.column_names, F.coalesce("_reason", F.when(orphan, "parent")).alias("_reason"))


def _has_repeats(rows: DataFrame, table: model.Table) -> bool:
    """Whether two rows share a primary or unique key; only keys are read."""
    repeated = [rows.groupBy(*key).count().where("count > 1").select("count") for key in [(table.key,), *table.unique]]
    return not reduce(lambda a, b: a.unionByName(b), repeated).isEmpty()


def _repeats(rows: DataFrame, table: model.Table) -> DataFrame:
    """Rows that share a key with a smaller one, each with ``_copies``, how many equal rows have to go.

    Repeated keys are found by counting alone.  Only the rows that have one are compared,
    equal ones as one, so a key that thousands of rows share never gathers them in a task.
    """
    columns = table.column_names
    losing = []
    for key in [(table.key,), *table.unique]:
        repeated = rows.groupBy(*key).count().where("count > 1").select(*key)
        distinct = rows.join(repeated, list(key), "left_semi").groupBy(*columns).agg(F.count("*").alias("_n"))
        smallest = distinct.groupBy(*key).agg(F.min(F.struct(*columns)).alias("_smallest"))
        loses = F.struct(*columns) != F.col("_smallest")
        losing.append(distinct.join(smallest, list(key)).select(
            *columns, (F.col("_n") - F.when(loses, 0).otherwise(1)).alias("_copies")).where("_copies > 0"))
    return reduce(lambda a, b: a.unionByName(b), losing).groupBy(*columns).agg(F.max("_copies").alias("_copies"))


def _without(rows: DataFrame, gone: DataFrame, table: model.Table) -> DataFrame:
    """``rows`` less the given copies; equal rows of which one stays are cut to one."""
    columns = table.column_names
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(gone[c]) for c in columns])
    left = rows.join(gone, same, "left_anti")
    # Of rows that lost against an equal one only, one is put back.
    counted = rows.join(gone, same, "left_semi").groupBy(*columns).agg(F.count("*").alias("_n"))
    back = counted.join(gone, reduce(lambda a, b: a & b, [counted[c].eqNullSafe(gone[c]) for c in columns])) \
        .where("_n > _copies").select(*[counted[c] for c in columns])
    return left.unionByName(back)


def clean_warehouse(wh: dict[str, DataFrame], folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the kept rows of every table, and the others as ``set_aside``, into a fresh folder.

    Kept rows are unchanged and keep all declared rules together.  Returns the kept tables
    and a row with table_name, row_key and reason for each row set aside.  The folder is
    a warehouse that every job can read once this returns.
    """
    spark = wh["wh_region"].sparkSession
    kept, aside = {"wh_country": wh["wh_country"]}, []
    for table in model.ALL_TABLES:
        if table.name in kept:
            continue
        # Read several times below; the joins with the parents run once.
        judged = written(_with_reason(wh[table.name], table, kept), f"judged-{table.name}")
        left = judged.where("_reason IS NULL").drop("_reason")
        gone = judged.where("_reason IS NOT NULL").select(table.key, "_reason")
        if _has_repeats(left, table):
            repeats = written(_repeats(left, table), f"repeats-{table.name}")
            left = _without(left, repeats, table)
            copies = F.explode(F.array_repeat(F.lit("repeat"), F.col("_copies").cast("int")))
            gone = gone.unionByName(repeats.select(table.key, copies.alias("_reason")))
        kept[table.name] = write_table(folder, table.name, left)
        aside.append(gone.select(F.lit(table.name).alias("table_name"), as_text(table.key).alias("row_key"),
                                 F.col("_reason").alias("reason")))
    reduce(lambda a, b: a.unionByName(b), aside).write.parquet(f"{folder}/set_aside")
    return kept, spark.read.schema(REASONS).parquet(f"{folder}/set_aside")
