"""What customers buy together, whether they come back, where their sales arise, and what they are worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import exact_percent, round2
from shelfspark.operators.keys import number_rows
from shelfspark.plans import analytics, summaries
from shelfspark.session import written


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products found in the same order, with their lift over chance.

    An order's products are paired within the order, and pairs are summed in every task
    before they are shuffled, so a product that is in a tenth of all lines is spread like
    any other.
    """
    baskets = lines.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (baskets.withColumnRenamed("product_id", "product_a").join(other, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    all_orders = lines.select(F.count_distinct("order_id")).scalar()
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order, the share of its customers who order in each later month.

    Orders are cut to one row per customer and month first, so the largest account is a
    few rows like everyone else.
    """
    active = (orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months = F.months_between("month", "cohort_month").cast("int")
    counts = cohorts.groupBy("cohort_month", months.alias("months_since")).agg(F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


def category_margin_trend(view: DataFrame) -> DataFrame:
    """Monthly margin per category and its change since the category's last month with sales."""
    months = view.groupBy("category_name", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit"))
    margins = months.withColumn("profit_margin", exact_percent("_profit", "_sales"))
    # A category has a row per month, so its window stays short.  Undated sales come last and have no change.
    by_month = Window.partitionBy("category_name").orderBy(F.col("month").asc_nulls_last())
    change = F.when(F.col("month").isNotNull(), F.col("profit_margin") - F.lag("profit_margin").over(by_month))
    return margins.select("category_name", "month", round2("_sales").alias("total_sales"), round2("_profit").alias("total_profit"),
                          "profit_margin", change.cast("decimal(20,2)").alias("margin_change"))


def customer_region_mix(wh: dict[str, DataFrame]) -> DataFrame:
    """Each customer's sales by region and segment, as shares of the customer's and of the group's sales."""
    group = ["region_name", "segment_name"]
    sales = (analytics.sold_lines(wh).groupBy("customer_id", *group).agg(F.sum("sales").cast("decimal(20,4)").alias("total_sales")))
    # A group holds most customers, so its total is summed and joined rather than taken over a window.
    groups = sales.groupBy(*group).agg(F.sum("total_sales").alias("_group"))
    own = F.sum("total_sales").over(Window.partitionBy("customer_id"))
    share = lambda part, whole: part.cast("double") / whole.cast("double")
    return (sales.withColumn("_own", own).join(groups, group)
            .select("customer_id", *group, "total_sales", share(F.col("total_sales"), F.col("_own")).alias("customer_share"),
                    share(F.col("total_sales"), F.col("_group")).alias("group_share")))


def _fifth(customers: DataFrame, value: str, count: int) -> Column:
    """1 to 5 by the share of customers with a strictly lower value; NULL is the lowest.

    A customer is in fifth k + 1 or above if k fifths of all values are lower, that is, if the
    value exceeds the last of these in order.  So four values of the sorted column decide.
    """
    places = [-(-count * k // 5) for k in range(1, 5)]
    ordered = number_rows(customers.select(value), [value], 0, "_rank").where(F.col("_rank").isin(places))
    at = {r["_rank"]: r[value] for r in ordered.collect()}
    score = F.lit(1)
    for limit in (at.get(place) for place in places):
        above = F.col(value).isNotNull() if limit is None else F.col(value) > F.lit(limit)
        score = score + F.when(above, 1).otherwise(0)
    return score


def customer_value_scores(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each customer's last order, number of orders and sales, each scored from 1 to 5 against all customers."""
    customers = written(summaries.customer_order_summary(orders, lines)
                        .select("customer_id", "last_order_date", "order_count", "total_sales"), "customer-values")
    count = customers.count()
    return customers.select("*", _fifth(customers, "last_order_date", count).alias("recency_score"),
                            _fifth(customers, "order_count", count).alias("frequency_score"),
                            _fifth(customers, "total_sales", count).alias("sales_score"))


PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM wh_order_product),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""

RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM wh_order WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month
"""

CUSTOMER_SCORES_SQL = f"""
WITH c AS ({summaries.CUSTOMER_ORDER_SUMMARY_SQL})
SELECT customer_id, last_order_date, order_count, total_sales,
       {", ".join(f"CAST(1 + 5 * (rank() OVER (ORDER BY {value} NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS {score}_score"
                  for value, score in (("last_order_date", "recency"), ("order_count", "frequency"), ("total_sales", "sales")))}
FROM c
"""
