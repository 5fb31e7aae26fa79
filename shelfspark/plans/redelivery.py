"""Feed lines that their source delivered again, some of them corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import model
from shelfspark.plans import feed

LINE = ["feed_file", "line_no"]
VALUES = list(model.FEED_BUSINESS_COLUMNS)


def apply_redeliveries(first: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Each line of either table with the values of its latest delivery, and whether they are valid.

    The values come together from the delivery with the highest number, NULLs included, so
    neither the order of deliveries nor a repeated one matters.  Adds ``redelivered`` and
    ``valid``.
    """
    deliveries = first.select(*LINE, F.lit(0).cast("long").alias("delivery_no"), *VALUES, F.lit(False).alias("redelivered")) \
        .unionByName(redelivered.select(*LINE, "delivery_no", *VALUES, F.lit(True).alias("redelivered")))
    # Re-deliveries come after the first copy, whatever their number.
    latest = F.max(F.struct("redelivered", "delivery_no", *VALUES)).alias("latest")
    lines = deliveries.groupBy(*LINE).agg(latest)
    return (lines.select(*LINE, *[F.col(f"latest.{c}").alias(c) for c in VALUES], F.col("latest.redelivered").alias("redelivered"))
            .withColumn("valid", feed.valid_record()))


def redelivery_changes(first: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Lines with a re-delivery that differs from the first copy: the columns that differ in any, and how many do.

    NULL equals NULL and nothing else.  A change that a later delivery takes back still counts.
    """
    again = redelivered.dropDuplicates([*LINE, "delivery_no"])
    # Few lines are delivered again, so the first copies are cut down to them before repeats are dropped.
    copies = first.join(redelivered.select(*LINE), LINE, "left_semi").dropDuplicates(LINE)
    pairs = again.select(*LINE, F.struct(*VALUES).alias("new")).join(copies.select(*LINE, F.struct(*VALUES).alias("old")), LINE)
    differs = {c: ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in VALUES}
    changes = pairs.select(*LINE, *[d.alias(c) for c, d in differs.items()]).groupBy(*LINE).agg(
        *[F.max(c).alias(c) for c in VALUES],
        F.count_if(F.greatest(*VALUES)).alias("changed_deliveries"))
    names = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in VALUES]))
    return changes.where("changed_deliveries > 0").select(*LINE, names.alias("changed_columns"), "changed_deliveries")


REDELIVERED_FEED_SQL = f"""
WITH all_rows AS (
  SELECT feed_file, line_no, 0 AS again, 0 AS delivery_no, {", ".join(VALUES)} FROM sales_feed
  UNION SELECT feed_file, line_no, 1, delivery_no, {", ".join(VALUES)} FROM feed_redelivery)
SELECT feed_file, line_no, {", ".join(VALUES)}, again = 1 AS redelivered, ({feed.FEED_VALID_SQL}) AS valid
FROM all_rows QUALIFY row_number() OVER (PARTITION BY feed_file, line_no ORDER BY again DESC, delivery_no DESC) = 1
"""

CHANGED_LINES_SQL = f"""
WITH pairs AS (
  SELECT r.feed_file, r.line_no, {", ".join(f"r.{c} IS DISTINCT FROM f.{c} AS {c}" for c in VALUES)}
  FROM (SELECT DISTINCT * EXCLUDE (delivered_at) FROM feed_redelivery) r
  JOIN (SELECT DISTINCT * EXCLUDE (extracted_at) FROM sales_feed) f USING (feed_file, line_no))
SELECT feed_file, line_no,
       [c FOR c IN [{", ".join(f"CASE WHEN bool_or({c}) THEN '{c}' END" for c in VALUES)}] IF c IS NOT NULL] AS changed_columns,
       CAST(count(*) FILTER (WHERE {" OR ".join(VALUES)}) AS BIGINT) AS changed_deliveries
FROM pairs GROUP BY feed_file, line_no HAVING {" OR ".join(f"bool_or({c})" for c in VALUES)}
"""
