"""The whole load: validate the feed, load every table, audit, publish.

Each step writes its table under the run's folder.  A restarted run with the
same folder reads the finished steps' output instead of recomputing it, and
recomputes (overwriting) any step that had not finished; every step is deterministic, so a stopped and restarted
run ends with the same warehouse as an uninterrupted one.  Written step
outputs also cut the lineage between steps, so a lost executor only costs the
current step's tasks.

The run's folder is the new warehouse, in the layout that every job reads.  It is
handed over once all tables are written and audited; nothing is copied.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import model
from shelfspark.plans import feed, load, quality
from shelfspark.sources.warehouse import is_written, table_path

METRICS = ("valid_records", "invalid_records", "orphan_products", "orphan_order_lines",
           "invalid_quantities", "duplicate_product_ids")


class LoadRun:
    """Step outputs of one load run under ``run_root``.

    A step counts as done once its output carries Spark's ``_SUCCESS`` marker;
    a step stopped half-way has none and is recomputed, overwriting it.
    """

    def __init__(self, spark: SparkSession, run_root: str):
        self.spark = spark
        self.root = run_root.rstrip("/")
        self.set_asides: list[DataFrame] = []

    def path(self, step: str) -> str:
        return table_path(self.root, step)

    def done(self, step: str) -> bool:
        return is_written(self.spark, self.path(step))

    def step(self, name: str, compute) -> DataFrame:
        """The output of a step, computed and written unless already written."""
        if not self.done(name):
            compute().write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def table_step(self, name: str, result_fn) -> DataFrame:
        """A step returning a ``StepResult``; its set-aside rows are kept for one write."""
        held = {}

        def compute():
            held["r"] = result_fn()
            return held["r"].table
        out = self.step(name, compute)
        result = held.get("r") or result_fn()
        if result.set_aside is not None:
            self.set_asides.append(result.set_aside.select(F.lit(name).alias("step"), "row", "reason"))
        return out

    def write_set_asides(self) -> None:
        if self.set_asides:
            self.step("set_aside", lambda: reduce(lambda a, b: a.unionByName(b), self.set_asides))


def full_load(spark: SparkSession, feed_df: DataFrame, wh: dict[str, DataFrame], folder: str,
              as_of: dt.date = load.DEFAULT_AS_OF, seed: str = load.DEFAULT_SEED, p: float = 0.2,
              cap: int | None = 50, k: int = 3) -> DataFrame:
    """Run every load step in order into ``folder``; returns one row per metric.

    ``p``, ``cap`` and ``k`` are the share of order candidates kept, the most new orders
    and the products drawn for every order.
    """
    run = LoadRun(spark, folder)
    if not run.done("import"):
        feed.import_feed(spark, feed_df, run.path("import"), mode="overwrite")
    written = feed.read_import(spark, run.path("import"))
    staging = feed.to_staging(written.filter(F.col("is_valid")))
    counts = written.agg(F.count_if(F.col("is_valid")).alias("valid"),
                         F.count_if(~F.col("is_valid")).alias("invalid"))

    regions = run.table_step("wh_region", lambda: load.load_region(staging, wh["wh_region"]))
    seeded = load.load_seed_dimensions(load.empty_country(spark), wh["wh_segment"], wh["wh_ship_mode"])
    countries = run.step("wh_country", lambda: seeded["wh_country"])
    segments = run.step("wh_segment", lambda: seeded["wh_segment"])
    ship_modes = run.step("wh_ship_mode", lambda: seeded["wh_ship_mode"])
    categories = run.table_step("wh_category", lambda: load.load_category(staging, wh["wh_category"]))
    sub_categories = run.table_step("wh_sub_category", lambda: load.load_sub_category(
        staging, categories, wh["wh_sub_category"]))
    states = run.table_step("wh_state", lambda: load.load_state(staging, regions, countries,
                                                                wh["wh_state"]))
    cities = run.table_step("wh_city", lambda: load.load_city(states, wh["wh_city"]))
    customers = run.table_step("wh_customer", lambda: load.load_customer(segments, cities,
                                                                         wh["wh_customer"]))

    def products_result():
        r = load.load_product(staging, categories, sub_categories, wh["wh_product"])
        return load.StepResult(wh["wh_product"].unionByName(r.table), r.set_aside)
    products = run.table_step("wh_product", products_result)

    def orders_result():
        cand = load.order_candidates(customers, as_of)
        new = load.generate_orders(cand, wh["wh_order"], ship_modes, seed, p, cap)
        return load.StepResult(wh["wh_order"].unionByName(new))
    orders = run.table_step("wh_order", orders_result)

    new_lines = run.table_step("new_lines", lambda: load.generate_order_lines(
        orders, products, wh["wh_order_product"], seed, k))
    lines = wh["wh_order_product"].unionByName(new_lines)
    # Measures that would break the margin rule stay out of the table and are reported.
    fits = ~quality.margin_overflows()
    run.set_asides.append(load.refused_actuals(staging.filter(~fits), products, orders, lines)
                          .select(F.lit("wh_order_product").alias("step"), "row", "reason"))
    lines = run.step("wh_order_product", lambda: load.backfill_actuals(staging.filter(fits), products, orders, lines))
    run.write_set_asides()
    audit = run.step("audit", lambda: quality.integrity_report(products, sub_categories, lines, orders))

    metrics = counts.select(F.inline(F.array(
        F.struct(F.lit("valid_records").alias("metric"), F.col("valid").alias("value")),
        F.struct(F.lit("invalid_records").alias("metric"), F.col("invalid").alias("value")))))
    audit_rows = audit.select(F.col("check").alias("metric"), F.col("issue_count").alias("value"))
    return metrics.unionByName(audit_rows).select("metric", F.col("value").cast("bigint"))

