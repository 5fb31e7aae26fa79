"""The warehouse's declared rules, evaluated as data-quality jobs.

Parquet enforces no constraint, so each rule becomes a job that returns the
rows breaking it.  A rule is broken only when it is false: NULL passes, except
for the required-column rule itself.  Row rules of one table are evaluated in
one scan; key rules need one aggregation per key and reference rules one
anti-join per reference (the parent side is a key set, deduplicated and small
for every reference except lines to orders and products, which Spark joins by
shuffle when it is large).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import model
from shelfspark.functions.columns import as_text, is_blank, line_margin

Warehouse = dict[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_key(table: model.Table) -> Column:
    return as_text(table.key).alias("row_key")


def _explode_flags(df: DataFrame, table: model.Table, flags: list[tuple[str, Column]],
                   name_col: str) -> DataFrame:
    """One output row per (row, flag that holds), from a single pass over ``df``."""
    hits = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))
    return (df.select(_row_key(table), F.explode(hits).alias(name_col))
              .select(F.lit(table.name).alias("table_name"), "row_key", name_col))


def _tables(wh: Warehouse) -> list[model.Table]:
    return [model.TABLES[n] for n in model.STORED_TABLES if n in wh]


def check_not_null(wh: Warehouse) -> DataFrame:
    """NULLs in required columns: (table_name, row_key, column_name)."""
    out = []
    for t in _tables(wh):
        flags = [(c, F.col(c).isNull()) for c in t.required]
        out.append(_explode_flags(wh[t.name], t, flags, "column_name"))
    return _union(out)


def _key_groups(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))


def check_primary_key(wh: Warehouse) -> DataFrame:
    """Key values that are NULL or held by more than one row."""
    out = []
    for t in _tables(wh):
        g = _key_groups(wh[t.name], (t.key,))
        g = g.filter(F.col(t.key).isNull() | (F.col("occurrences") > 1))
        out.append(g.select(F.lit(t.name).alias("table_name"), as_text(t.key).alias("key_value"),
                            "occurrences"))
    return _union(out)


def check_unique(wh: Warehouse) -> DataFrame:
    """Repeated values of declared unique keys; a tuple with a NULL part never collides."""
    out = []
    for t in _tables(wh):
        for key in t.unique:
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
            g = _key_groups(wh[t.name].filter(present), key).filter(F.col("occurrences") > 1)
            out.append(g.select(F.lit(t.name).alias("table_name"),
                                F.lit(",".join(key)).alias("key_columns"),
                                F.concat_ws("|", *[as_text(c) for c in key]).alias("key_value"),
                                "occurrences"))
    return _union(out)


def check_foreign_key(wh: Warehouse) -> DataFrame:
    """Non-NULL references that match no parent key exactly."""
    out = []
    for child_name, fk in model.REFERENCES:
        if child_name not in wh or fk.parent not in wh:
            continue
        child = model.TABLES[child_name]
        parent_keys = wh[fk.parent].select(F.col(fk.parent_column).alias("_k"))
        rows = wh[child_name].filter(F.col(fk.column).isNotNull())
        missing = rows.join(parent_keys, rows[fk.column] == parent_keys["_k"], "left_anti")
        out.append(missing.select(F.lit(child_name).alias("child_table"), _row_key(child),
                                  F.lit(fk.column).alias("column_name"),
                                  as_text(fk.column).alias("missing_value")))
    return _union(out)


def check_nonblank(wh: Warehouse) -> DataFrame:
    """Names that are empty after stripping spaces: (table_name, row_key, column_name)."""
    out = []
    for t in _tables(wh):
        if t.nonblank:
            flags = [(c, F.coalesce(is_blank(c), F.lit(False))) for c in t.nonblank]
            out.append(_explode_flags(wh[t.name], t, flags, "column_name"))
    return _union(out)


def check_allowed_values(ship_modes: DataFrame) -> DataFrame:
    """Ship modes whose name is not one of the four allowed classes."""
    name = F.col("ship_mode_name")
    return (ship_modes.filter(name.isNotNull() & ~name.isin(*model.ALLOWED_SHIP_MODES))
                      .select("ship_mode_id", "ship_mode_name"))


def check_pattern(products: DataFrame) -> DataFrame:
    """Product codes that do not follow the code format."""
    code = F.col("product_id")
    return (products.filter(code.isNotNull() & ~code.rlike(model.PRODUCT_CODE_PATTERN))
                    .select("product_id", "product_name"))


def check_date_order(orders: DataFrame) -> DataFrame:
    """Orders shipped before they were ordered."""
    return (orders.filter(F.col("ship_date") < F.col("order_date"))
                  .select("order_id", "order_date", "ship_date"))


def range_flags() -> list[tuple[str, Column]]:
    return [("quantity", F.coalesce(F.col("quantity") <= 0, F.lit(False))),
            ("sales", F.coalesce(F.col("sales") < 0, F.lit(False)))]


def check_numeric_range(lines: DataFrame) -> DataFrame:
    """One row per order line and broken range rule ('quantity' or 'sales')."""
    hits = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in range_flags()]))
    return lines.select("order_product_id", F.explode(hits).alias("rule"))


def generated_margin(lines: DataFrame) -> DataFrame:
    """The stored margin of each line and whether it overflows decimal(5,2).

    profit / sales x 100 to 2 places when sales > 0 (NULL for a NULL profit),
    otherwise 0; a magnitude of 1000 or more does not fit and is flagged.
    """
    m = F.when(F.col("sales") > 0, line_margin("profit", "sales", precision=38)).otherwise(F.lit(0))
    overflow = F.coalesce(F.abs(m) >= 1000, F.lit(False))
    return lines.select("order_product_id",
                        F.when(~overflow, m).cast(model.MARGIN).alias("profit_margin"),
                        overflow.alias("overflow"))


def margin_overflows() -> Column:
    """True where a line's stored margin would not fit decimal(5,2)."""
    m = F.when(F.col("sales") > 0, line_margin("profit", "sales", precision=38))
    return F.coalesce(F.abs(m) >= 1000, F.lit(False))


# ---------------------------------------------------------------------------
# Rule counts


def row_rules(t: model.Table) -> list[tuple[str, Column]]:
    """Every rule of a table that one row can break on its own, as (name, broken)."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in t.required]
    rules += [(f"nonblank:{c}", F.coalesce(is_blank(c), F.lit(False))) for c in t.nonblank]
    for c, values in t.allowed_values.items():
        rules.append((f"allowed_values:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*values)))
    for c, pattern in t.patterns.items():
        rules.append((f"pattern:{c}", F.col(c).isNotNull() & ~F.col(c).rlike(pattern)))
    if t.name == "wh_order":
        rules.append(("date_order", F.coalesce(F.col("ship_date") < F.col("order_date"), F.lit(False))))
    if t.name == "wh_order_product":
        rules += [(f"range:{n}", c) for n, c in range_flags()]
    return rules


def storage_rules(t: model.Table) -> list[tuple[str, Column]]:
    """The row rules and what the columns' types demand: text that fits, and a margin that fits."""
    rules = row_rules(t) + [(f"length:{c.name}", F.coalesce(F.length(c.name) > c.max_length, F.lit(False)))
                            for c in t.columns if c.max_length]
    if t.name == "wh_order_product":
        rules.append(("margin", margin_overflows()))
    return rules


def _row_rule_counts(df: DataFrame, t: model.Table) -> DataFrame:
    rules = row_rules(t)
    counts = df.agg(F.array(*[F.struct(F.lit(n).alias("rule"), F.count_if(c).alias("violations"))
                              for n, c in rules]).alias("r"))
    return counts.select(F.lit(t.name).alias("table_name"), F.inline("r"))


def _key_surplus(df: DataFrame, t: model.Table, cols: tuple[str, ...], rule: str,
                 count_nulls: bool) -> DataFrame:
    if count_nulls:
        g = _key_groups(df, cols)
        surplus = F.when(F.col(cols[0]).isNull(), F.col("occurrences")).otherwise(F.col("occurrences") - 1)
    else:
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        g = _key_groups(df.filter(present), cols)
        surplus = F.col("occurrences") - 1
    return g.agg(F.coalesce(F.sum(surplus), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(t.name).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def constraint_report(wh: Warehouse) -> DataFrame:
    """Violations per table and declared rule, zero counts included."""
    out = []
    for t in _tables(wh):
        df = wh[t.name]
        out.append(_row_rule_counts(df, t))
        out.append(_key_surplus(df, t, (t.key,), "primary_key", True))
        for key in t.unique:
            out.append(_key_surplus(df, t, key, "unique:" + ",".join(key), False))
    fk = check_foreign_key(wh).groupBy("child_table", "column_name").agg(
        F.count(F.lit(1)).alias("violations"))
    catalog = [(child, f"foreign_key:{ref.column}") for child, ref in model.REFERENCES if child in wh]
    spark = next(iter(wh.values())).sparkSession
    refs = spark.createDataFrame(catalog, "table_name string, rule string")
    fk_counts = (refs.join(fk.select(F.col("child_table").alias("table_name"),
                                     F.concat(F.lit("foreign_key:"), "column_name").alias("rule"),
                                     "violations"), ["table_name", "rule"], "left")
                     .select("table_name", "rule",
                             F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))
    out.append(fk_counts)
    return _union([o.select("table_name", "rule", F.col("violations").cast("bigint")) for o in out])


def violation_total(wh: Warehouse) -> DataFrame:
    """Total number of rows the nine rule checks return, as one row; row rules take one scan per table."""
    counts = [_row_rule_counts(wh[t.name], t).select(F.col("violations").alias("n")) for t in _tables(wh)]
    counts += [c.agg(F.count(F.lit(1)).alias("n")) for c in (check_primary_key(wh), check_unique(wh), check_foreign_key(wh))]
    return _union(counts).agg(F.sum("n").cast("bigint").alias("violations"))


def integrity_report(products: DataFrame, sub_categories: DataFrame, lines: DataFrame,
                     orders: DataFrame) -> DataFrame:
    """Four audit counts: orphan products, orphan lines, bad quantities, duplicate codes."""
    orphan_products = products.join(sub_categories.select("sub_category_id").distinct(),
                                    "sub_category_id", "left_anti")
    orphan_lines = lines.join(orders.select("order_id").distinct(), "order_id", "left_anti")
    parts = [
        orphan_products.agg(F.count(F.lit(1)).alias("issue_count"))
        .select(F.lit("orphan_products").alias("check"), "issue_count"),
        orphan_lines.agg(F.count(F.lit(1)).alias("issue_count"))
        .select(F.lit("orphan_order_lines").alias("check"), "issue_count"),
        lines.agg(F.count_if(F.col("quantity") <= 0).alias("issue_count"))
        .select(F.lit("invalid_quantities").alias("check"), "issue_count"),
        products.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("product_id").isNull(), F.col("n"))
                              .otherwise(F.col("n") - 1)), F.lit(0)).alias("issue_count"))
        .select(F.lit("duplicate_product_ids").alias("check"), "issue_count"),
    ]
    return _union([p.select("check", F.col("issue_count").cast("bigint")) for p in parts])


# Reference SQL (DuckDB dialect), generated from the same declared model.
def _stored() -> list[model.Table]:
    return [model.TABLES[n] for n in model.STORED_TABLES]


def _from(t: model.Table) -> str:
    if t.name == "wh_country":
        return "(SELECT CAST(1 AS BIGINT) AS country_id, 'United States' AS country_name)"
    return t.name


REQUIRED_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, CAST({t.key} AS VARCHAR) AS row_key, '{c}' AS column_name "
    f"FROM {t.name} WHERE {c} IS NULL"
    for t in _stored() for c in t.required
)

REPEATED_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, CAST({t.key} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t.name} GROUP BY {t.key} "
    f"HAVING {t.key} IS NULL OR count(*) > 1"
    for t in _stored()
)

REPEATED_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, '{','.join(k)}' AS key_columns, "
    f"concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in k)}) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t.name} "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)} GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t in _stored() for k in t.unique
)

MISSING_PARENTS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, CAST(c.{model.TABLES[child].key} AS VARCHAR) AS row_key, "
    f"'{fk.column}' AS column_name, CAST(c.{fk.column} AS VARCHAR) AS missing_value "
    f"FROM {child} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {_from(model.TABLES[fk.parent])} p WHERE p.{fk.parent_column} = c.{fk.column})"
    for child, fk in model.REFERENCES
)

BLANK_NAMES_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, CAST({t.key} AS VARCHAR) AS row_key, '{c}' AS column_name "
    f"FROM {t.name} WHERE trim({c}, ' ') = ''"
    for t in _stored() for c in t.nonblank
)

DISALLOWED_SHIP_MODES_SQL = (
    "SELECT ship_mode_id, ship_mode_name FROM wh_ship_mode WHERE ship_mode_name IS NOT NULL AND "
    "ship_mode_name NOT IN (" + ", ".join(f"'{v}'" for v in model.ALLOWED_SHIP_MODES) + ")"
)

MALFORMED_CODES_SQL = (
    "SELECT product_id, product_name FROM wh_product WHERE product_id IS NOT NULL AND "
    "NOT regexp_full_match(product_id, '[A-Z]{3}-[A-Z]{2}-[0-9]{8}')"
)

EARLY_SHIPMENTS_SQL = "SELECT order_id, order_date, ship_date FROM wh_order WHERE ship_date < order_date"

RANGE_BREAKS_SQL = (
    "SELECT order_product_id, 'quantity' AS rule FROM wh_order_product WHERE quantity <= 0 "
    "UNION ALL SELECT order_product_id, 'sales' AS rule FROM wh_order_product WHERE sales < 0"
)

STORED_MARGIN_SQL = """
WITH m AS (
  SELECT order_product_id,
         CASE WHEN sales > 0 THEN
           CAST(sign(CAST(profit * 10000 AS HUGEINT)) * ((abs(CAST(profit * 10000 AS HUGEINT)) * 20000
                + CAST(sales * 10000 AS HUGEINT)) // (2 * CAST(sales * 10000 AS HUGEINT))) AS DECIMAL(38,0))
         ELSE 0 END AS h
  FROM wh_order_product)
SELECT order_product_id,
       CASE WHEN abs(h) < 100000 THEN CAST(CAST(h AS DECIMAL(36,0)) * 0.01 AS DECIMAL(5,2)) END AS profit_margin,
       coalesce(abs(h) >= 100000, false) AS overflow
FROM m
"""

AUDIT_COUNTS_SQL = """
SELECT 'orphan_products' AS "check", CAST(count(*) AS BIGINT) AS issue_count FROM wh_product p
  WHERE NOT EXISTS (SELECT 1 FROM wh_sub_category s WHERE s.sub_category_id = p.sub_category_id)
UNION ALL
SELECT 'orphan_order_lines', CAST(count(*) AS BIGINT) FROM wh_order_product l
  WHERE NOT EXISTS (SELECT 1 FROM wh_order o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'invalid_quantities', CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) FROM wh_order_product
UNION ALL
SELECT 'duplicate_product_ids', CAST(count(*) - count(DISTINCT product_id) AS BIGINT) FROM wh_product
"""


def _rule_count_sql() -> str:
    parts = []
    for t in _stored():
        for c in t.required:
            parts.append(f"SELECT '{t.name}', 'not_null:{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {t.name}")
        for c in t.nonblank:
            parts.append(f"SELECT '{t.name}', 'nonblank:{c}', count(*) FILTER (WHERE trim({c}, ' ') = '') "
                         f"FROM {t.name}")
        parts.append(f"SELECT '{t.name}', 'primary_key', count(*) - count(DISTINCT {t.key}) FROM {t.name}")
        for k in t.unique:
            cond = " AND ".join(f"{c} IS NOT NULL" for c in k)
            parts.append(f"SELECT '{t.name}', 'unique:{','.join(k)}', count(*) - count(DISTINCT ({', '.join(k)})) "
                         f"FROM {t.name} WHERE {cond}")
        for child, fk in model.REFERENCES:
            if child == t.name:
                parent = _from(model.TABLES[fk.parent])
                parts.append(f"SELECT '{t.name}', 'foreign_key:{fk.column}', count(*) FROM {t.name} c "
                             f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p "
                             f"WHERE p.{fk.parent_column} = c.{fk.column})")
    parts += [
        "SELECT 'wh_ship_mode', 'allowed_values:ship_mode_name', count(*) FROM ("
        + DISALLOWED_SHIP_MODES_SQL + ") x",
        "SELECT 'wh_product', 'pattern:product_id', count(*) FROM (" + MALFORMED_CODES_SQL + ") x",
        "SELECT 'wh_order', 'date_order', count(*) FROM (" + EARLY_SHIPMENTS_SQL + ") x",
        "SELECT 'wh_order_product', 'range:quantity', count(*) FILTER (WHERE quantity <= 0) FROM wh_order_product",
        "SELECT 'wh_order_product', 'range:sales', count(*) FILTER (WHERE sales < 0) FROM wh_order_product",
    ]
    body = " UNION ALL ".join(parts)
    return f"SELECT col0 AS table_name, col1 AS rule, CAST(col2 AS BIGINT) AS violations FROM ({body}) r(col0, col1, col2)"


RULE_VIOLATION_COUNTS_SQL = _rule_count_sql()
