"""Validating, staging and profiling the flat sales feed.

A feed row is valid when its five text fields are present (not NULL and not
empty after stripping U+0020 spaces; a tab is content), its quantity is not 0
or below and its sales are not below 0.  NULL quantity or sales pass and
profit is never checked.  The rule is one ``Column``, also registered as the
SQL function ``is_valid_feed_record`` which Catalyst inlines like any other
expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark import model
from shelfspark.functions.columns import is_blank, is_missing

# Rejection reasons, in the order they are listed.
REASONS = (
    ("region_missing", "region"),
    ("product_id_missing", "product_id"),
    ("category_missing", "category"),
    ("sub_category_missing", "sub_category"),
    ("product_name_missing", "product_name"),
)

STAGING_COLUMNS = ("feed_file", "line_no") + model.FEED_BUSINESS_COLUMNS

VALIDATOR_NAME = "is_valid_feed_record"


def quantity_not_positive(q: str | Column = "quantity") -> Column:
    return F.coalesce(F.col(q) <= 0 if isinstance(q, str) else q <= 0, F.lit(False))


def sales_negative(s: str | Column = "sales") -> Column:
    return F.coalesce(F.col(s) < 0 if isinstance(s, str) else s < 0, F.lit(False))


def valid_record() -> Column:
    """The validation rule over the feed's own column names; never NULL."""
    bad = is_missing("region")
    for c in model.FEED_TEXT_COLUMNS[1:]:
        bad = bad | is_missing(c)
    return ~(bad | quantity_not_positive() | sales_negative())


def rejection_reasons() -> Column:
    """Every rule a row breaks, in a fixed order; empty for a valid row."""
    parts = [F.when(is_missing(c), F.lit(reason)) for reason, c in REASONS]
    parts += [F.when(quantity_not_positive(), F.lit("quantity_not_positive")),
              F.when(sales_negative(), F.lit("sales_negative"))]
    return F.array_compact(F.array(*parts))


def register_validator(spark: SparkSession) -> str:
    """Register the rule as a SQL function of the eight business fields."""
    def missing(a: str) -> str:
        return f"({a} IS NULL OR coalesce(trim(' ' FROM {a}) = '', false))"

    body = " OR ".join(missing(f"p_{c}") for c in model.FEED_TEXT_COLUMNS)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {VALIDATOR_NAME}(
            p_region STRING, p_product_id STRING, p_category STRING, p_sub_category STRING,
            p_product_name STRING, p_sales DECIMAL(10,4), p_quantity INT, p_profit DECIMAL(10,4))
        RETURNS BOOLEAN
        RETURN NOT ({body} OR coalesce(p_quantity <= 0, false) OR coalesce(p_sales < 0, false))
    """)
    return VALIDATOR_NAME


def validate_records(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Every feed row with its validity, computed by the registered SQL function."""
    name = register_validator(spark)
    args = ", ".join(model.FEED_BUSINESS_COLUMNS)
    return feed.select("feed_file", "line_no", F.expr(f"{name}({args})").alias("is_valid"))


def staged(feed: DataFrame) -> DataFrame:
    """The valid rows as the staging set: values untouched, quantity widened to bigint."""
    return to_staging(feed.filter(valid_record()))


def to_staging(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(c).cast("bigint").alias(c) if c == "quantity" else F.col(c)
                         for c in STAGING_COLUMNS])


def rejects(feed: DataFrame) -> DataFrame:
    """The invalid rows, each with the list of rules it breaks."""
    return (feed.filter(~valid_record())
                .select("feed_file", "line_no", rejection_reasons().alias("reasons")))


@dataclass
class FeedImport:
    staging: DataFrame
    quarantine: DataFrame
    valid_records: int
    invalid_records: int


def import_feed(spark: SparkSession, feed: DataFrame, out_dir: str,
                mode: str = "errorifexists") -> FeedImport:
    """Split the feed in one pass into a staging table and a quarantine with reasons.

    Both are written under ``out_dir`` as one dataset partitioned by validity,
    so the feed is read once; the two counts are observed during that write.
    The returned DataFrames read the written files, which cuts the lineage.
    """
    flagged = feed.withColumn("is_valid", valid_record()).withColumn("reasons", rejection_reasons())
    counts = Observation("feed_import")
    observed = flagged.observe(counts,
                               F.count_if(F.col("is_valid")).alias("valid"),
                               F.count_if(~F.col("is_valid")).alias("invalid"))
    observed.write.mode(mode).partitionBy("is_valid").parquet(out_dir)
    written = read_import(spark, out_dir)
    staging = to_staging(written.filter(F.col("is_valid")))
    quarantine = written.filter(~F.col("is_valid")).drop("is_valid")
    metrics = counts.get
    return FeedImport(staging, quarantine, int(metrics.get("valid") or 0),
                      int(metrics.get("invalid") or 0))


def write_counts(spark: SparkSession, result: FeedImport, path: str) -> None:
    """Store how many rows of an import were valid and how many were not."""
    spark.range(1).select(F.lit(result.valid_records).cast("long").alias("valid_records"),
                          F.lit(result.invalid_records).cast("long").alias("invalid_records")).write.parquet(path)


IMPORT_SCHEMA = T.StructType(
    model.FEED_SCHEMA.fields
    + [T.StructField("reasons", T.ArrayType(T.StringType()), True),
       T.StructField("is_valid", T.BooleanType(), True)]
)


def read_import(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written import: every feed row with its reasons and validity flag."""
    return spark.read.schema(IMPORT_SCHEMA).parquet(out_dir)


def feed_quality_profile(feed: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks and out-of-range values per business column, in one scan."""
    aggs = []
    for c in model.FEED_BUSINESS_COLUMNS:
        text = c in model.FEED_TEXT_COLUMNS
        blank = F.count_if(F.coalesce(is_blank(c), F.lit(False))) if text else F.lit(0)
        if c == "quantity":
            bad = F.count_if(quantity_not_positive())
        elif c == "sales":
            bad = F.count_if(sales_negative())
        else:
            bad = F.lit(0)
        aggs.append(F.struct(F.lit(c).alias("column_name"),
                             F.count(F.lit(1)).alias("row_count"),
                             F.count_if(F.col(c).isNull()).alias("null_count"),
                             blank.cast("bigint").alias("blank_count"),
                             bad.cast("bigint").alias("out_of_range_count")))
    one_row = feed.agg(F.array(*aggs).alias("profile"))
    return one_row.select(F.inline("profile"))


def duplicate_feed_rows(feed: DataFrame) -> DataFrame:
    """File lines delivered more than once, with their number of copies."""
    return (feed.groupBy("feed_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1))


def feed_product_conflicts(staging: DataFrame) -> DataFrame:
    """Product codes that staged rows describe in more than one way.

    Rows are first counted per (code, name, category, sub-category), combining
    map-side, so the one very frequent code costs one small row per task.
    """
    variants = (staging.groupBy("product_id", "product_name", "category", "sub_category")
                       .agg(F.count(F.lit(1)).alias("n")))
    return (variants.groupBy("product_id")
                    .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
                    .filter(F.col("variants") > 1))


def file_date(feed_file: str | Column = "feed_file") -> Column:
    """The YYYY-MM-DD path segment after ``inbound/`` in a delivery path."""
    c = F.col(feed_file) if isinstance(feed_file, str) else feed_file
    raw = F.regexp_extract(c, r"inbound/([0-9]{4}-[0-9]{2}-[0-9]{2})(/|\z)", 1)
    return F.when(raw != "", F.try_to_date(raw, "yyyy-MM-dd"))


def late_feed_rows(feed: DataFrame) -> DataFrame:
    """Rows extracted before the date of the file that delivered them."""
    late = F.datediff(file_date(), F.to_date("extracted_at"))
    return (feed.select("feed_file", "line_no", "extracted_at", late.alias("days_late"))
                .filter(F.col("days_late") > 0))


def conform_schema(feed: DataFrame) -> DataFrame:
    """Text values longer than their declared column length, in code points."""
    over = [F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                             F.length(c).alias("char_length")))
            for c, n in model.FEED_TEXT_LENGTHS.items()]
    return (feed.select("feed_file", "line_no", F.explode(F.array_compact(F.array(*over))).alias("o"))
                .select("feed_file", "line_no", "o.column_name", "o.char_length"))


def feed_catalog_mismatches(staging: DataFrame, products: DataFrame, sub_categories: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Staged rows whose code is catalogued under another name or class."""
    catalog = (products
               .join(sub_categories.select("sub_category_id", "sub_category_name", "category_id"),
                     "sub_category_id", "left")
               .join(categories.select("category_id", "category_name"), "category_id", "left")
               .select("product_id", F.col("product_name").alias("cat_product_name"),
                       "sub_category_name", "category_name"))
    j = staging.select("feed_file", "line_no", "product_id", "product_name", "category",
                       "sub_category").join(catalog, "product_id")
    same_class = (F.col("sub_category_name").eqNullSafe(F.col("sub_category"))
                  & F.col("category_name").eqNullSafe(F.col("category")))
    j = j.select("feed_file", "line_no", "product_id",
                 (~F.col("cat_product_name").eqNullSafe(F.col("product_name"))).alias("name_differs"),
                 (~same_class).alias("class_differs"))
    return j.filter(F.col("name_differs") | F.col("class_differs"))


# Reference SQL (DuckDB dialect) over ``sales_feed``.
def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


FEED_VALID_SQL = ("NOT (" + " OR ".join(_missing_sql(c) for c in model.FEED_TEXT_COLUMNS)
                  + " OR coalesce(quantity <= 0, false) OR coalesce(sales < 0, false))")

VALIDITY_SQL = f"SELECT feed_file, line_no, {FEED_VALID_SQL} AS is_valid FROM sales_feed"

STAGED_ROWS_SQL = f"""
SELECT feed_file, line_no, region, product_id, category, sub_category, product_name, sales,
       CAST(quantity AS BIGINT) AS quantity, profit
FROM sales_feed WHERE {FEED_VALID_SQL}
"""

REJECT_REASONS_SQL = (
    "SELECT feed_file, line_no, list_filter(["
    + ", ".join(f"CASE WHEN {_missing_sql(c)} THEN '{r}' END" for r, c in REASONS)
    + ", CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END"
    + ", CASE WHEN sales < 0 THEN 'sales_negative' END], lambda x: x IS NOT NULL) AS reasons"
    + f" FROM sales_feed WHERE NOT ({FEED_VALID_SQL})"
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    + (f"CAST(count(*) FILTER (WHERE trim({c}, ' ') = '') AS BIGINT)" if c in model.FEED_TEXT_COLUMNS
       else "CAST(0 AS BIGINT)") + " AS blank_count, "
    + ({"quantity": "CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT)",
        "sales": "CAST(count(*) FILTER (WHERE sales < 0) AS BIGINT)"}.get(c, "CAST(0 AS BIGINT)"))
    + " AS out_of_range_count FROM sales_feed"
    for c in model.FEED_BUSINESS_COLUMNS
)

REPEATED_LINES_SQL = """
SELECT feed_file, line_no, CAST(count(*) AS BIGINT) AS copies FROM sales_feed
GROUP BY feed_file, line_no HAVING count(*) > 1
"""

PRODUCT_VARIANTS_SQL = f"""
WITH s AS ({STAGED_ROWS_SQL}),
v AS (SELECT product_id, product_name, category, sub_category, count(*) AS n FROM s
      GROUP BY product_id, product_name, category, sub_category)
SELECT product_id, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY product_id HAVING count(*) > 1
"""

LATE_ROWS_SQL = """
SELECT feed_file, line_no, extracted_at, days_late FROM (
  SELECT feed_file, line_no, extracted_at,
         CAST(TRY_CAST(nullif(regexp_extract(feed_file, 'inbound/([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1), '')
                       AS DATE) - CAST(extracted_at AS DATE) AS INTEGER) AS days_late
  FROM sales_feed) t
WHERE days_late > 0
"""

OVERLONG_VALUES_SQL = " UNION ALL ".join(
    f"SELECT feed_file, line_no, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS char_length "
    f"FROM sales_feed WHERE length({c}) > {n}"
    for c, n in model.FEED_TEXT_LENGTHS.items()
)

CATALOG_MISMATCH_SQL = f"""
WITH s AS ({STAGED_ROWS_SQL}),
c AS (SELECT p.product_id, p.product_name AS cat_name, sc.sub_category_name, ca.category_name
      FROM wh_product p LEFT JOIN wh_sub_category sc ON p.sub_category_id = sc.sub_category_id
      LEFT JOIN wh_category ca ON sc.category_id = ca.category_id),
j AS (SELECT s.feed_file, s.line_no, s.product_id,
             c.cat_name IS DISTINCT FROM s.product_name AS name_differs,
             NOT (c.sub_category_name IS NOT DISTINCT FROM s.sub_category
                  AND c.category_name IS NOT DISTINCT FROM s.category) AS class_differs
      FROM s JOIN c ON s.product_id = c.product_id)
SELECT * FROM j WHERE name_differs OR class_differs
"""
