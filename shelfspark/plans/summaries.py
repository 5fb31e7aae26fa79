"""Reports straight over the order and order-line tables.

Lines are first combined per order (or per product and order) so that only
one partial row per key and task is shuffled; a product or customer holding a
large share of all rows therefore never lands whole in one task.  Distinct
order counts are taken as the number of (key, order) groups of a first
aggregation instead of a per-key set of order ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.functions.columns import days_between, exact_percent

EXACT = T.DecimalType(20, 4)


def _per_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order: lines, quantity, sales, profit and the order's margin."""
    t = _per_order(lines)
    return t.select(
        "order_id", "line_count", "total_quantity",
        F.col("total_sales").cast(EXACT).alias("total_sales"),
        F.col("total_profit").cast(EXACT).alias("total_profit"),
        F.when(F.col("total_sales") > 0, exact_percent("total_profit", "total_sales", precision=24))
         .alias("margin_percent"),
    )


def product_sales_summary(lines: DataFrame) -> DataFrame:
    """Per product: lines, distinct orders, quantity, sales and profit."""
    per_pair = lines.groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity").alias("q"),
        F.sum("sales").alias("s"),
        F.sum("profit").alias("p"),
    )
    return per_pair.groupBy("product_id").agg(
        F.sum("n").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("q").cast("bigint").alias("total_quantity"),
        F.sum("s").cast(EXACT).alias("total_sales"),
        F.sum("p").cast(EXACT).alias("total_profit"),
    )


def loss_making_products(lines: DataFrame) -> DataFrame:
    """Products whose positive-sales lines lose money in total, worst first."""
    t = (lines.filter(F.col("sales") > 0)
              .groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("line_count"),
                   F.sum("sales").cast(EXACT).alias("total_sales"),
                   F.sum("profit").cast(EXACT).alias("total_profit")))
    return t.filter(F.col("total_profit") < 0).orderBy("total_profit", "product_id")


def top_customers_by_sales(lines: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest sales on positive-sales lines, ranked 1..k."""
    per_order = (lines.filter(F.col("sales") > 0)
                      .groupBy("order_id")
                      .agg(F.sum("sales").alias("s"), F.sum("profit").alias("p")))
    per_customer = (per_order.join(orders.filter(F.col("customer_id").isNotNull())
                                         .select("order_id", "customer_id"), "order_id")
                             .groupBy("customer_id")
                             .agg(F.sum("s").cast(EXACT).alias("total_sales"),
                                  F.sum("p").cast(EXACT).alias("total_profit"),
                                  F.count(F.lit(1)).alias("order_count")))
    top = per_customer.orderBy(F.col("total_sales").desc(), F.col("customer_id")).limit(k)
    # At most k rows reach this window, so one partition is fine.
    rank = F.row_number().over(Window.orderBy(F.col("total_sales").desc(), F.col("customer_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "total_sales",
                      "total_profit", "order_count")


def customer_order_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer id of the orders: orders, first/last dates, unshipped, lines and sales."""
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.sum("sales").alias("s"))
    o = orders.filter(F.col("customer_id").isNotNull()).join(per_order, "order_id", "left")
    return o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("ship_date").isNull()).alias("unshipped_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("line_count"),
        F.sum("s").cast(EXACT).alias("total_sales"),
    )


def unshipped_orders(orders: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Open orders with a date and no ship date: days open and the value of their lines."""
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.sum("sales").alias("s"))
    open_orders = orders.filter(F.col("ship_date").isNull() & F.col("order_date").isNotNull())
    j = open_orders.join(per_order, "order_id", "left")
    return j.select(
        "order_id", "order_date", "customer_id",
        days_between(F.lit(as_of), "order_date").alias("days_open"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("line_count"),
        F.col("s").cast(EXACT).alias("total_sales"),
    )


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders no line points at: the rows a restricted delete could remove."""
    return (orders.join(lines.select("order_id"), "order_id", "left_anti")
                  .select("order_id", "order_date", "customer_id"))


def shipping_time_by_mode(orders: DataFrame, ship_modes: DataFrame) -> DataFrame:
    """Per ship mode name: orders, unshipped, mean and max days to ship, early shipments."""
    days = days_between("ship_date", "order_date")
    o = orders.join(ship_modes, "ship_mode_id").withColumn("days", days)
    return o.groupBy("ship_mode_name").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("ship_date").isNull()).alias("unshipped_count"),
        F.avg("days").cast("double").alias("avg_days_to_ship"),
        F.max("days").cast("int").alias("max_days_to_ship"),
        F.count_if(F.col("days") < 0).alias("early_ship_count"),
    )


# Reference SQL (DuckDB dialect) for the reports above.
def _exact_pct_sql(p: str, s: str, precision: int) -> str:
    pi, si = f"CAST(({p}) * 10000 AS HUGEINT)", f"CAST(({s}) * 10000 AS HUGEINT)"
    return (f"CAST(CAST(sign({pi}) * sign({si}) * ((abs({pi}) * 20000 + abs({si})) // (2 * abs({si})))"
            f" AS DECIMAL(36,0)) * 0.01 AS DECIMAL({precision},2))")


ORDER_TOTALS_SQL = f"""
SELECT order_id, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales) AS DECIMAL(20,4)) AS total_sales, CAST(sum(profit) AS DECIMAL(20,4)) AS total_profit,
       CASE WHEN sum(sales) > 0 THEN {_exact_pct_sql('sum(profit)', 'sum(sales)', 24)} END AS margin_percent
FROM wh_order_product GROUP BY order_id
"""

PRODUCT_TOTALS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(sales) AS DECIMAL(20,4)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(20,4)) AS total_profit
FROM wh_order_product GROUP BY product_id
"""

LOSS_MAKING_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(sales) AS DECIMAL(20,4)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(20,4)) AS total_profit
FROM wh_order_product WHERE sales > 0 GROUP BY product_id HAVING sum(profit) < 0
ORDER BY total_profit, product_id
"""

TOP_CUSTOMERS_SQL = """
WITH c AS (
  SELECT o.customer_id, CAST(sum(l.sales) AS DECIMAL(20,4)) AS total_sales,
         CAST(sum(l.profit) AS DECIMAL(20,4)) AS total_profit,
         CAST(count(DISTINCT l.order_id) AS BIGINT) AS order_count
  FROM wh_order_product l JOIN wh_order o ON l.order_id = o.order_id
  WHERE l.sales > 0 AND o.customer_id IS NOT NULL GROUP BY o.customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_sales, total_profit, order_count
FROM c ORDER BY total_sales DESC, customer_id LIMIT 10
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
WITH l AS (SELECT order_id, count(*) AS n, sum(sales) AS s FROM wh_order_product GROUP BY order_id)
SELECT o.customer_id, CAST(count(*) AS BIGINT) AS order_count, min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date,
       CAST(count(*) FILTER (WHERE o.ship_date IS NULL) AS BIGINT) AS unshipped_count,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS line_count, CAST(sum(l.s) AS DECIMAL(20,4)) AS total_sales
FROM wh_order o LEFT JOIN l ON o.order_id = l.order_id
WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id
"""


def unshipped_orders_sql(as_of: dt.date) -> str:
    return f"""
WITH l AS (SELECT order_id, count(*) AS n, sum(sales) AS s FROM wh_order_product GROUP BY order_id)
SELECT o.order_id, o.order_date, o.customer_id,
       CAST(DATE '{as_of.isoformat()}' - o.order_date AS INTEGER) AS days_open,
       CAST(coalesce(l.n, 0) AS BIGINT) AS line_count, CAST(l.s AS DECIMAL(20,4)) AS total_sales
FROM wh_order o LEFT JOIN l ON o.order_id = l.order_id
WHERE o.ship_date IS NULL AND o.order_date IS NOT NULL
"""


ORDERS_WITHOUT_LINES_SQL = """
SELECT o.order_id, o.order_date, o.customer_id FROM wh_order o
WHERE NOT EXISTS (SELECT 1 FROM wh_order_product l WHERE l.order_id = o.order_id)
"""

SHIPPING_TIME_SQL = """
WITH o AS (SELECT sm.ship_mode_name, o.ship_date, CAST(o.ship_date - o.order_date AS INTEGER) AS days
           FROM wh_order o JOIN wh_ship_mode sm ON o.ship_mode_id = sm.ship_mode_id)
SELECT ship_mode_name, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE ship_date IS NULL) AS BIGINT) AS unshipped_count,
       CAST(avg(days) AS DOUBLE) AS avg_days_to_ship, CAST(max(days) AS INTEGER) AS max_days_to_ship,
       CAST(count(*) FILTER (WHERE days < 0) AS BIGINT) AS early_ship_count
FROM o GROUP BY ship_mode_name
"""
