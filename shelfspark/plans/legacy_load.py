"""Older load variants, kept as options of the same steps.

``load_placeholder_dimensions`` names each state after its region alone, gives
every state a ``Default City <state id>``, adds one ``Customer <segment
id>-<city id>`` per segment and city without a cap, and resolves products by
sub-category name only; a name used in two categories takes the smaller id, so
every product code has one row.  ``load_order_per_record`` turns every staged row
of a known product into its own order with seeded dates, ship mode and customer,
and one line carrying the row's real quantity, sales and profit; ship dates are
never before order dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import model
from shelfspark.functions.columns import formatted_key, seeded_uniform
from shelfspark.operators.changes import absent_rows, first_per_key
from shelfspark.operators.keys import identity_keys, max_id, max_key_number, number_rows
from shelfspark.plans import load
from shelfspark.plans.quality import margin_overflows


def load_placeholder_dimensions(staging: DataFrame, wh: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """States, cities, customers, ship modes and products under the older naming rules."""
    seeded = load.load_seed_dimensions(load.empty_country(staging.sparkSession), wh["wh_segment"],
                                       wh["wh_ship_mode"])
    country = seeded["wh_country"].filter(F.col("country_name") == model.SEED_COUNTRY) \
        .select(F.min("country_id")).scalar()
    cand = (staging.select(F.col("region").alias("region_name")).distinct()
                   .join(wh["wh_region"].select("region_id", "region_name"), "region_name")
                   .filter(F.length("region_name") <= 50)
                   .groupBy("region_name").agg(F.min("region_id").alias("region_id"))
                   .select(F.col("region_name").alias("state_name"), country.alias("country_id"), "region_id"))
    new_states = absent_rows(wh["wh_state"], cand, [("state_name", "state_name"), ("country_id", "country_id")])
    states = wh["wh_state"].unionByName(
        identity_keys(wh["wh_state"], new_states, "state_id", ["state_name", "country_id"])
        .select(*model.STATE.column_names))

    city_cand = states.select(F.concat(F.lit("Default City "), F.col("state_id").cast("string"))
                              .alias("city_name"), "state_id")
    new_cities = absent_rows(wh["wh_city"], city_cand, [("city_name", "city_name"), ("state_id", "state_id")])
    cities = wh["wh_city"].unionByName(
        identity_keys(wh["wh_city"], new_cities, "city_id", ["city_name", "state_id"])
        .select(*model.CITY.column_names))

    customers = load.load_customer(seeded["wh_segment"], cities, wh["wh_customer"], cap=None,
                                   name_rule="ids").table

    by_name = (staging.join(wh["wh_sub_category"].select("sub_category_id",
                                                         F.col("sub_category_name").alias("sub_category")),
                            "sub_category")
                      .filter(F.col("product_id").rlike(model.PRODUCT_CODE_PATTERN)
                              & (F.length("product_name") <= 255))
                      .join(wh["wh_product"].select("product_id"), "product_id", "left_anti"))
    new_products = first_per_key(by_name, ["product_id"], ["feed_file", "line_no", "sub_category_id"], ["product_name"],
                                 with_order=True).select(*model.PRODUCT.column_names)
    return {"wh_country": seeded["wh_country"], "wh_segment": seeded["wh_segment"],
            "wh_ship_mode": seeded["wh_ship_mode"], "wh_state": states, "wh_city": cities,
            "wh_customer": customers, "wh_product": wh["wh_product"].unionByName(new_products)}


def added_rows(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows each table gained, as (table_name, added_rows), from one count per table."""
    parts = [after[n].select(F.lit(1).alias("d")).unionByName(before[n].select(F.lit(-1).alias("d")))
             .agg(F.sum("d").cast("bigint").alias("added_rows"))
             .select(F.lit(n).alias("table_name"), "added_rows")
             for n in after if n in before]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_order_per_record(staging: DataFrame, customers: DataFrame, ship_modes: DataFrame, products: DataFrame,
                          orders: DataFrame, lines: DataFrame, as_of: dt.date,
                          seed: str) -> tuple[DataFrame, DataFrame]:
    """One new order and one line per staged row, numbered in product order.

    Rows of unknown products, or without one of their measures, get none, as the order
    line table refuses both.

    The customer of each order is drawn among the existing customer ids by
    numbering them (no global sort) and joining the drawn number, so
    every order names a real customer.
    """
    keys = ["product_id", "feed_file", "line_no"]
    rows = (staging.select(*keys, "quantity", "sales", "profit").dropna().distinct()
            .where(~margin_overflows()).join(products.select("product_id"), "product_id", "left_semi"))
    start = max_key_number(orders, "order_id", model.ORDER_ID_PREFIX)
    rows = number_rows(rows, keys, start, "_num")
    ids = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    ids = number_rows(ids, ["customer_id"], 0, "_cust")
    n_customers = ids.select(F.max("_cust")).scalar()
    modes = ship_modes.select("ship_mode_id").distinct()
    modes = number_rows(modes, ["ship_mode_id"], 0, "_mode")
    n_modes = modes.select(F.max("_mode")).scalar()

    def u(salt: str):
        return seeded_uniform(seed, F.lit(salt), *keys)

    d = F.lit(as_of)
    drawn = rows.select(
        "*",
        F.date_sub(d, F.floor(u("order_date") * 365).cast("int")).alias("order_date"),
        F.date_sub(d, F.floor(u("ship_date") * 180).cast("int")).alias("_ship"),
        (F.floor(u("customer") * n_customers) + 1).cast("long").alias("_cust"),
        (F.floor(u("ship_mode") * n_modes) + 1).cast("long").alias("_mode"),
    )
    drawn = drawn.join(ids, "_cust").join(modes, "_mode")
    new_orders = drawn.select(
        formatted_key(model.ORDER_ID_PREFIX, "_num").alias("order_id"), "order_date",
        F.greatest("_ship", "order_date").alias("ship_date"), "ship_mode_id", "customer_id")
    new_lines = drawn.select(formatted_key(model.ORDER_ID_PREFIX, "_num").alias("order_id"), "product_id",
                             "quantity", "sales", "profit")
    new_lines = number_rows(new_lines, ["order_id", "product_id"], max_id(lines, "order_product_id"),
                            "order_product_id").select(*model.ORDER_PRODUCT.column_names)
    return new_orders, new_lines
