"""Runnable jobs: each reads the tables under a folder and returns its result.

Every job takes ``(spark, tables_dir)`` and optional parameters.  The folder
holds one Parquet dataset per table: ``sales_feed`` and the eleven ``wh_``
tables.  In its place a job takes the name of a catalog database that
``open_warehouse`` made; changes to that warehouse stay in it, and every later
job on it sees them.  On a folder, which is only read, a change goes to a new
database.  Files are written under the shared folder that
``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import model
from shelfspark.operators.sampling import bernoulli_sample as _bernoulli
from shelfspark.plans import (analytics, behaviour, cleanup, demand, descriptions, feed, load, quality, reconciliation, redelivery,
                              repair, summaries)
from shelfspark.session import run_dir
from shelfspark.sources.catalog import append_rows, open_warehouse, replace_table, replace_tables
from shelfspark.sources.warehouse import (feed_path, is_database, read_feed, read_table, read_warehouse, table_path,
                                          write_table, write_warehouse)

SEED = load.DEFAULT_SEED
AS_OF = load.DEFAULT_AS_OF


def _wh(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_warehouse(spark, tables_dir)


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sales_view(_wh(spark, tables_dir))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    if is_database(spark, tables_dir):
        return spark.table(f"{tables_dir}.sales_feed")
    return read_feed(spark, feed_path(tables_dir))


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.staged(_feed(spark, tables_dir))


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _stored(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Make ``df`` the table's content in the warehouse of ``tables_dir``."""
    return replace_table(open_warehouse(spark, tables_dir), name, df)


def _added(spark: SparkSession, job: str, tables_dir: str, name: str, result: load.StepResult) -> DataFrame:
    """Append the rows a step adds to the stored table, and write those it refused as ``set_aside``."""
    if result.set_aside is not None:
        result.set_aside.write.parquet(f"{run_dir(spark, job)}/set_aside")
    return append_rows(open_warehouse(spark, tables_dir), name, result.table)


# -- the flattened view and its reports ---------------------------------------

def sales_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sales_analytics(_wh(spark, tables_dir))


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sales_by_region(_view(spark, tables_dir))


def margin_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.margin_by_category(_view(spark, tables_dir))


def sales_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sales_by_segment(_view(spark, tables_dir))


def sales_by_ship_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sales_by_ship_mode(_view(spark, tables_dir))


def sales_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sales_by_state(_view(spark, tables_dir))


def monthly_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_sales_by_region(_view(spark, tables_dir))


def profit_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.profit_status_summary(_view(spark, tables_dir))


def approx_distinct_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_products_by_region(_view(spark, tables_dir))


def approx_margin_median_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_margin_median_by_category(_view(spark, tables_dir))


# -- order and line reports ----------------------------------------------------

def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.order_totals(_t(spark, tables_dir, "wh_order_product"))


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.product_sales_summary(_t(spark, tables_dir, "wh_order_product"))


def loss_making_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.loss_making_products(_t(spark, tables_dir, "wh_order_product"))


def top_customers_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.top_customers_by_sales(_t(spark, tables_dir, "wh_order_product"),
                                            _t(spark, tables_dir, "wh_order"))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.customer_order_summary(_t(spark, tables_dir, "wh_order"),
                                            _t(spark, tables_dir, "wh_order_product"))


def unshipped_orders(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return summaries.unshipped_orders(_t(spark, tables_dir, "wh_order"),
                                      _t(spark, tables_dir, "wh_order_product"), as_of)


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.orders_without_lines(_t(spark, tables_dir, "wh_order"),
                                          _t(spark, tables_dir, "wh_order_product"))


def shipping_time_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.shipping_time_by_mode(_t(spark, tables_dir, "wh_order"),
                                           _t(spark, tables_dir, "wh_ship_mode"))


def category_margin_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.category_margin_trend(_view(spark, tables_dir))


def customer_region_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.customer_region_mix(_wh(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.products_bought_together(_t(spark, tables_dir, "wh_order_product"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.customer_retention(_t(spark, tables_dir, "wh_order"))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.customer_value_scores(_t(spark, tables_dir, "wh_order"), _t(spark, tables_dir, "wh_order_product"))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.product_demand_forecast(_t(spark, tables_dir, "wh_order"), _t(spark, tables_dir, "wh_order_product"))


def sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.sales_reconciliation(_wh(spark, tables_dir))


# -- the feed -------------------------------------------------------------------

def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.validate_records(spark, _feed(spark, tables_dir))


def feed_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the valid rows and quarantine the rest; returns the written staging set.

    The numbers of valid and invalid rows are written beside it, as ``counts``.
    """
    folder = run_dir(spark, "feed_import")
    result = feed.import_feed(spark, _feed(spark, tables_dir), f"{folder}/rows")
    feed.write_counts(spark, result, f"{folder}/counts")
    return result.staging


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.rejects(_feed(spark, tables_dir))


def feed_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_quality_profile(_feed(spark, tables_dir))


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.duplicate_feed_rows(_feed(spark, tables_dir))


def feed_product_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_product_conflicts(_staging(spark, tables_dir))


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_feed_rows(_feed(spark, tables_dir))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.conform_schema(_feed(spark, tables_dir))


def feed_catalog_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_catalog_mismatches(_staging(spark, tables_dir), _t(spark, tables_dir, "wh_product"),
                                        _t(spark, tables_dir, "wh_sub_category"),
                                        _t(spark, tables_dir, "wh_category"))


def product_description_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return descriptions.product_description_history(_feed(spark, tables_dir))


def _redelivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(model.REDELIVERY_SCHEMA).parquet(table_path(tables_dir, "feed_redelivery"))


def apply_feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed after all re-deliveries, written as a new feed table."""
    lines = redelivery.apply_redeliveries(_feed(spark, tables_dir), _redelivery(spark, tables_dir))
    return write_table(run_dir(spark, "apply_feed_redeliveries"), "sales_feed", lines)


def feed_redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery.redelivery_changes(_feed(spark, tables_dir), _redelivery(spark, tables_dir))


# -- declared rules ---------------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_wh(spark, tables_dir))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_key(_wh(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_wh(spark, tables_dir))


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_key(_wh(spark, tables_dir))


def check_nonblank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_nonblank(_wh(spark, tables_dir))


def check_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_allowed_values(_t(spark, tables_dir, "wh_ship_mode"))


def check_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_pattern(_t(spark, tables_dir, "wh_product"))


def check_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_date_order(_t(spark, tables_dir, "wh_order"))


def check_numeric_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_numeric_range(_t(spark, tables_dir, "wh_order_product"))


def constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.constraint_report(_wh(spark, tables_dir))


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return quality.integrity_report(wh["wh_product"], wh["wh_sub_category"], wh["wh_order_product"],
                                    wh["wh_order"])


def generated_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.generated_margin(_t(spark, tables_dir, "wh_order_product"))


# -- load steps -------------------------------------------------------------------

def _regions(spark, tables_dir, staging):
    return load.load_region(staging, _t(spark, tables_dir, "wh_region")).table


def _seeded(spark, tables_dir):
    return load.load_seed_dimensions(load.empty_country(spark), _t(spark, tables_dir, "wh_segment"),
                                     _t(spark, tables_dir, "wh_ship_mode"))


def _states(spark, tables_dir, staging):
    seeded = _seeded(spark, tables_dir)
    return load.load_state(staging, _regions(spark, tables_dir, staging), seeded["wh_country"],
                           _t(spark, tables_dir, "wh_state")).table


def _cities(spark, tables_dir, staging):
    return load.load_city(_states(spark, tables_dir, staging), _t(spark, tables_dir, "wh_city")).table


def load_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = _regions(spark, tables_dir, _staging(spark, tables_dir))
    return _stored(spark, tables_dir, "wh_region", new)


def load_seed_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    seeded = _seeded(spark, tables_dir)
    return load.seed_dimension_rows(write_warehouse(seeded, run_dir(spark, "load_seed_dimensions")))


def load_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = load.load_category(_staging(spark, tables_dir), _t(spark, tables_dir, "wh_category")).table
    return _stored(spark, tables_dir, "wh_category", new)


def load_sub_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging = _staging(spark, tables_dir)
    categories = load.load_category(staging, _t(spark, tables_dir, "wh_category")).table
    new = load.load_sub_category(staging, categories, _t(spark, tables_dir, "wh_sub_category")).table
    return _stored(spark, tables_dir, "wh_sub_category", new)


def load_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = _states(spark, tables_dir, _staging(spark, tables_dir))
    return _stored(spark, tables_dir, "wh_state", new)


def load_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = _cities(spark, tables_dir, _staging(spark, tables_dir))
    return _stored(spark, tables_dir, "wh_city", new)


def load_customer(spark: SparkSession, tables_dir: str, cap: int = 20) -> DataFrame:
    staging = _staging(spark, tables_dir)
    segments = _seeded(spark, tables_dir)["wh_segment"]
    new = load.load_customer(segments, _cities(spark, tables_dir, staging),
                             _t(spark, tables_dir, "wh_customer"), cap).table
    return _stored(spark, tables_dir, "wh_customer", new)


def load_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging = _staging(spark, tables_dir)
    categories = load.load_category(staging, _t(spark, tables_dir, "wh_category")).table
    sub_categories = load.load_sub_category(staging, categories,
                                            _t(spark, tables_dir, "wh_sub_category")).table
    products = _t(spark, tables_dir, "wh_product")
    return _added(spark, "load_product", tables_dir, "wh_product",
                  load.load_product(staging, categories, sub_categories, products))


def order_candidates(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return load.order_candidates(_t(spark, tables_dir, "wh_customer"), as_of)


def _new_orders(spark, tables_dir, as_of, seed, p, cap):
    cand = load.order_candidates(_t(spark, tables_dir, "wh_customer"), as_of)
    return load.generate_orders(cand, _t(spark, tables_dir, "wh_order"),
                                _t(spark, tables_dir, "wh_ship_mode"), seed, p, cap)


def generate_orders(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, seed: str = SEED,
                    p: float = 0.2, cap: int | None = 50) -> DataFrame:
    """New orders from a share ``p`` of the candidates, at most ``cap`` (None: all)."""
    new = _new_orders(spark, tables_dir, as_of, seed, p, cap)
    return _added(spark, "generate_orders", tables_dir, "wh_order", load.StepResult(new))


def generate_order_lines(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, seed: str = SEED,
                         k: int = 3, p: float = 0.2, cap: int | None = 50) -> DataFrame:
    """Lines for ``k`` drawn products on every order, the newly generated ones included."""
    orders = _t(spark, tables_dir, "wh_order").unionByName(_new_orders(spark, tables_dir, as_of, seed, p, cap))
    return _added(spark, "generate_order_lines", tables_dir, "wh_order_product", load.generate_order_lines(
        orders, _t(spark, tables_dir, "wh_product"), _t(spark, tables_dir, "wh_order_product"), seed, k))


def backfill_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = load.backfill_actuals(_staging(spark, tables_dir), _t(spark, tables_dir, "wh_product"),
                                _t(spark, tables_dir, "wh_order"), _t(spark, tables_dir, "wh_order_product"))
    return _stored(spark, tables_dir, "wh_order_product", new)


def bernoulli_sample(spark: SparkSession, tables_dir: str, seed: str = SEED, p: float = 0.2) -> DataFrame:
    return _bernoulli(_t(spark, tables_dir, "wh_order_product"), seed, "order_product_id", p)


# -- whole load, changes and publishing -----------------------------------------------

def full_load(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, seed: str = SEED,
              out_dir: str | None = None, p: float = 0.2, cap: int | None = 50, k: int = 3) -> DataFrame:
    """Validate and load the feed into a new warehouse; one row per metric.

    ``out_dir`` names the run's folder; rerunning with the same folder resumes
    a stopped run.  By default a fresh folder under the shared folder is used.
    """
    from shelfspark.plans.full_load import full_load as run_full_load
    return run_full_load(spark, _feed(spark, tables_dir), _wh(spark, tables_dir),
                         out_dir or run_dir(spark, "full_load"), as_of, seed, p, cap, k)


UPDATE_EXAMPLE = ("wh_order_product", "order_product_id", "1", "quantity", "5")


def update_by_key(spark: SparkSession, tables_dir: str, table_name: str | None = UPDATE_EXAMPLE[0],
                  key_column: str | None = UPDATE_EXAMPLE[1], key_value: str | None = UPDATE_EXAMPLE[2],
                  column_to_update: str | None = UPDATE_EXAMPLE[3],
                  new_value: str | None = UPDATE_EXAMPLE[4]) -> DataFrame:
    """Set one column of a table by key; writes the changed table as a new version."""
    from shelfspark.plans.maintenance import resolve_table, update_by_key as run_update
    result = run_update(_wh(spark, tables_dir), table_name, key_column, key_value, column_to_update,
                        new_value)
    if result.table is not None and result.rows_changed:
        _stored(spark, tables_dir, resolve_table(table_name), result.table)
    return result.as_frame(spark)


def territory_reassignment(spark: SparkSession, tables_dir: str, state_id: int = 1, region_id: int = 2) -> DataFrame:
    """Move a state to another region in the stored warehouse; each region's sales before and after."""
    database = open_warehouse(spark, tables_dir)
    before = sales_by_region(spark, database)
    update_by_key(spark, database, "wh_state", "state_id", str(state_id), "region_id", str(region_id))
    return analytics.totals_before_and_after(before, sales_by_region(spark, database))


def repair_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mend unclean text keys in the stored warehouse; returns the values replaced."""
    database = open_warehouse(spark, tables_dir)
    changed, repairs = repair.repair_references(_wh(spark, database))
    replace_tables(database, changed)
    return repairs


def warehouse_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a warehouse that keeps every declared rule; returns the rows set aside, with reasons."""
    return cleanup.clean_warehouse(_wh(spark, tables_dir), run_dir(spark, "warehouse_cleanup"))[1]


DELETE_EXAMPLE = ("wh_order", "ship_date < order_date")


def restricted_delete(spark: SparkSession, tables_dir: str, table_name: str = DELETE_EXAMPLE[0],
                      predicate: str = DELETE_EXAMPLE[1]) -> DataFrame:
    """Delete the chosen rows only when none is referenced; writes the table when deleting."""
    from shelfspark.plans.maintenance import restricted_delete as run_delete
    result = run_delete(_wh(spark, tables_dir), table_name, predicate)
    if result.deleted_rows:
        _stored(spark, tables_dir, table_name, result.table)
    return spark.createDataFrame([(result.chosen_rows, result.blocking_rows, result.deleted_rows)],
                                 "chosen_rows bigint, blocking_rows bigint, deleted_rows bigint")


def validated_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all tables as one new version only if every declared rule holds."""
    from shelfspark.plans.maintenance import validated_publish as run_publish
    published, violations = run_publish(_wh(spark, tables_dir), run_dir(spark, "validated_publish"))
    return spark.createDataFrame([(published, violations)], "published boolean, violations bigint")


def clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact and large dimensions bucketed by their join keys, as tables of a new database."""
    from shelfspark.plans.maintenance import clustered_write as run_clustered
    folder = run_dir(spark, "clustered_write")
    return run_clustered(_wh(spark, tables_dir), folder, f"clustered_{folder.rpartition('/')[2]}")


# -- older load variants ----------------------------------------------------------------

def load_placeholder_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older naming rules for states, cities, customers and products; rows added per table."""
    from shelfspark.plans import legacy_load
    wh = _wh(spark, tables_dir)
    wh["wh_country"] = load.empty_country(spark)
    after = legacy_load.load_placeholder_dimensions(_staging(spark, tables_dir), wh)
    root = run_dir(spark, "load_placeholder_dimensions")
    return legacy_load.added_rows(wh, write_warehouse(after, root))


def load_order_per_record(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                          seed: str = SEED) -> DataFrame:
    """One order per staged row with one line carrying its real measures."""
    from shelfspark.plans import legacy_load
    wh = _wh(spark, tables_dir)
    new_orders, new_lines = legacy_load.load_order_per_record(
        _staging(spark, tables_dir), wh["wh_customer"], wh["wh_ship_mode"], wh["wh_product"], wh["wh_order"],
        wh["wh_order_product"], as_of, seed)
    database = open_warehouse(spark, tables_dir)
    new_orders = append_rows(database, "wh_order", new_orders)
    new_lines = append_rows(database, "wh_order_product", new_lines)
    return new_orders.join(new_lines.drop("order_product_id"), "order_id")
