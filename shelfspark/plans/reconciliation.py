"""Where the sales of every order line end up between the fact table and the sales view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import model

# The tables that the view follows a line through, in order.
PATH = ("wh_product", "wh_sub_category", "wh_category", "wh_order", "wh_ship_mode", "wh_customer", "wh_segment",
        "wh_city", "wh_state", "wh_country", "wh_region")
OUTCOMES = tuple(name.removeprefix("wh_") for name in PATH)


def _followed(wh: dict[str, DataFrame], name: str) -> DataFrame:
    """A table's rows with the number of ways through all their parents, ``_ways``.

    If there is none, ``_lost`` is the place in ``PATH`` where the row's last way ends.
    Parents are cut to one row per key first, so repeated keys multiply no rows here.
    """
    rows = wh[name].withColumns({"_ways": F.lit(1).cast("long"), "_lost": F.lit(None).cast("int")})
    for fk in sorted(model.TABLES[name].parents, key=lambda fk: PATH.index(fk.parent)):
        parents = _followed(wh, fk.parent).groupBy(F.col(fk.parent_column).alias(fk.column)).agg(
            F.sum("_ways").alias("_more"), F.max("_lost").alias("_later"))
        missing = F.when(F.col("_more").isNull(), PATH.index(fk.parent)).when(F.col("_more") == 0, F.col("_later"))
        rows = (rows.join(parents, fk.column, "left")
                .withColumns({"_ways": F.col("_ways") * F.coalesce("_more", F.lit(0)), "_lost": F.coalesce("_lost", missing)})
                .drop("_more", "_later"))
    return rows


def sales_reconciliation(wh: dict[str, DataFrame]) -> DataFrame:
    """Lines and sales by outcome: left out, lost at a parent table, in the view once or repeatedly."""
    lines = _followed({**wh, "wh_order_product": wh["wh_order_product"].select("order_id", "product_id", "sales")}, "wh_order_product")
    sold = F.coalesce(F.col("sales") > 0, F.lit(False))
    outcome = (F.when(~sold, "not_positive").when(F.col("_ways") == 1, "once").when(F.col("_ways") > 1, "repeated")
               .otherwise(F.get(F.array(*map(F.lit, OUTCOMES)), F.col("_lost"))))
    in_view = F.when(sold, F.col("sales") * F.col("_ways")).otherwise(0)
    return lines.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("line_count"), F.sum("sales").cast("decimal(20,4)").alias("line_sales"),
        F.sum(in_view).cast("decimal(20,4)").alias("view_sales"))


# Follows every way of every line; the country is the seeded one, of id 1.
LINE_OUTCOMES_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS n, order_id, product_id, sales FROM wh_order_product),
ways AS (
  SELECT n, l.sales, CASE
    WHEN p.product_id IS NULL THEN 0 WHEN sc.sub_category_id IS NULL THEN 1 WHEN c.category_id IS NULL THEN 2
    WHEN o.order_id IS NULL THEN 3 WHEN m.ship_mode_id IS NULL THEN 4 WHEN cu.customer_id IS NULL THEN 5
    WHEN g.segment_id IS NULL THEN 6 WHEN ci.city_id IS NULL THEN 7 WHEN s.state_id IS NULL THEN 8
    WHEN s.country_id <> 1 THEN 9 WHEN r.region_id IS NULL THEN 10 ELSE 11 END AS step
  FROM l LEFT JOIN wh_product p USING (product_id) LEFT JOIN wh_sub_category sc USING (sub_category_id)
  LEFT JOIN wh_category c USING (category_id) LEFT JOIN wh_order o ON o.order_id = l.order_id
  LEFT JOIN wh_ship_mode m USING (ship_mode_id) LEFT JOIN wh_customer cu USING (customer_id)
  LEFT JOIN wh_segment g USING (segment_id) LEFT JOIN wh_city ci USING (city_id)
  LEFT JOIN wh_state s USING (state_id) LEFT JOIN wh_region r USING (region_id)),
ends AS (SELECT n, any_value(sales) AS sales, max(step) AS step, count(*) FILTER (WHERE step = 11) AS times FROM ways GROUP BY n)
SELECT CASE WHEN sales > 0 IS NOT TRUE THEN 'not_positive' WHEN times = 1 THEN 'once' WHEN times > 1 THEN 'repeated'
       ELSE {list(OUTCOMES)}[step + 1] END AS outcome,
       count(*) AS line_count, CAST(sum(sales) AS DECIMAL(20,4)) AS line_sales,
       CAST(sum(CASE WHEN sales > 0 THEN sales * times ELSE 0 END) AS DECIMAL(20,4)) AS view_sales
FROM ends GROUP BY outcome
"""
