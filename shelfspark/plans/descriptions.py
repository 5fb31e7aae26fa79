"""The descriptions that product codes have had in the feed, one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.keys import number_rows
from shelfspark.operators.neighbours import with_neighbours
from shelfspark.plans import feed

DESCRIPTION = ["product_name", "category", "sub_category"]
ORDER = ["product_id", "extracted_at", "feed_file", "line_no"]


def product_description_history(rows: DataFrame) -> DataFrame:
    """One row per version: a run of valid feed lines in which a product's description stays the same.

    All lines are numbered by product and time, so a version is where a line differs from
    the one before, and its length is the distance to the next version.  A product with a
    third of all lines is spread over tasks like any other.
    """
    lines = rows.where(feed.valid_record()).select(*ORDER, *DESCRIPTION).dropDuplicates(["feed_file", "line_no"])
    described = ["product_id", *DESCRIPTION]
    numbered = number_rows(lines, ORDER, 0, "_line")
    starts = with_neighbours(numbered, "_line", described).where(~F.col("previous").eqNullSafe(F.struct(*described)))
    versions = number_rows(starts.select(*described, "extracted_at", "_line"), ["_line"], 0, "_version")
    firsts = versions.groupBy("product_id").agg(F.min("_version").alias("_first"))
    end = F.coalesce("next._line", numbered.select(F.count("*") + 1).scalar())
    return (with_neighbours(versions, "_version", ["product_id", "extracted_at", "_line"]).join(firsts, "product_id")
            .select("product_id", (F.col("_version") - F.col("_first") + 1).alias("version_no"), *DESCRIPTION,
                    F.col("extracted_at").alias("valid_from"),
                    F.when(F.col("next.product_id") == F.col("product_id"), F.col("next.extracted_at")).alias("valid_to"),
                    (end - F.col("_line")).alias("row_count")))


DESCRIPTION_VERSIONS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (feed_file, line_no) * FROM sales_feed WHERE {feed.FEED_VALID_SQL}),
d AS (SELECT *, (product_name, category, sub_category) IS DISTINCT FROM lag((product_name, category, sub_category)) OVER w AS starts
      FROM l WINDOW w AS (PARTITION BY product_id ORDER BY extracted_at, feed_file, line_no)),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY product_id ORDER BY extracted_at, feed_file, line_no) AS version_no FROM d),
g AS (SELECT product_id, CAST(version_no AS BIGINT) AS version_no, any_value(product_name) AS product_name, any_value(category) AS category,
      any_value(sub_category) AS sub_category, min(extracted_at) AS valid_from, count(*) AS row_count FROM v GROUP BY product_id, version_no)
SELECT product_id, version_no, product_name, category, sub_category, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to, row_count FROM g
"""
