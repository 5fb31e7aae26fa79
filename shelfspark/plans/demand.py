"""Forecast of the units that customers will order of each product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import written


def _months(first, last) -> int:
    return 0 if last is None else (last.year - first.year) * 12 + last.month - first.month + 1


def _expected(monthly: DataFrame, last, years: int) -> tuple[DataFrame, list]:
    """Per product its level, yearly growth and seasons, and from them the demand of the coming twelve months.

    Only whole years up to the last month count, so every calendar month is seen equally
    often.  Growth is the slope of the yearly totals.  Growth and seasons are drawn towards
    none by the share of them that chance alone would explain: regular demand is
    continued as it is, and a product sold now and then is forecast by its average.
    """
    middle = (years - 1) / 2
    spread = years * (years**2 - 1) / 12  # sum of the squared distances of years from the middle
    age = F.months_between(F.lit(last), "month").cast("int")
    year = years - 1 - F.floor(age / 12)
    counted = F.when(age < 12 * years, F.col("demand")).otherwise(0.0)
    # Season 0 is the calendar month after the last one.
    seasons = [F.sum(F.when(age % 12 == 11 - m, counted).otherwise(0.0)) / years for m in range(12)]
    sums = monthly.groupBy("product_id").agg(
        F.array(*seasons).alias("seasons"), F.sum(counted * counted).alias("squares"),
        (F.sum(counted * (year - middle)) / (12 * spread)).alias("slope"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    unexplained = F.col("squares") - years * total(F.transform("seasons", lambda s: s * s)) - 12 * spread * F.col("slope") ** 2
    share = lambda chance, found: F.when(found > chance, 1 - chance / found).otherwise(0.0)
    fitted = (sums.withColumn("noise", F.greatest(F.lit(0.0), unexplained) / (12 * (years - 1) - 1))
              .withColumn("growth", F.col("slope") * share(F.col("noise") / (12 * spread), F.col("slope") ** 2))
              .withColumn("level", total(F.col("seasons")) / 12)
              .withColumn("swings", F.transform("seasons", lambda s, m: s - F.col("level") - F.col("growth") * (m - 5.5) / 12))
              .withColumn("seasonal", share(F.col("noise") / years, total(F.transform("swings", lambda s: s * s)) / 11)))
    return fitted, [F.col("level") + F.col("growth") * ((m - 5.5) / 12 + years - middle) + F.col("seasonal") * F.get("swings", F.lit(m))
                    for m in range(12)]


def product_demand_forecast(orders: DataFrame, lines: DataFrame, months: int = 3) -> DataFrame:
    """Expected units of every product in each of the next ``months`` (up to 12) months after the last with orders.

    Months without lines count as zero demand.  With less than two years of history no season
    or growth can be told, and the average month is continued.
    """
    dated = orders.where("order_date IS NOT NULL").select("order_id", F.trunc("order_date", "month").alias("month"))
    sold = lines.where("quantity > 0").select("order_id", "product_id", "quantity").join(dated, "order_id")
    monthly = written(sold.groupBy("product_id", "month").agg(F.sum("quantity").cast("double").alias("demand")), "monthly-demand")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    history = _months(first, last)
    if history >= 24:
        products, coming = _expected(monthly, last, history // 12)
    else:
        products = monthly.groupBy("product_id").agg((F.sum("demand") / max(history, 1)).alias("average"))
        coming = [F.col("average")] * 12
    ahead = [F.struct(F.add_months(F.lit(last).cast("date"), m + 1).alias("month"), F.greatest(F.lit(0.0), coming[m]).alias("forecast_quantity"))
             for m in range(months)]
    return products.select("product_id", F.inline(F.array(*ahead)))
