"""Loading flat order lines into the normalised warehouse, and flattening it again.

A flat row names everything about one order line: the order and its dates, the customer
and where they live, the product and its categories, and the measures.  The load gives
each distinct thing one row in its table, parents first, and leaves out what the
warehouse already has, so loading a file twice adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import model
from shelfspark.operators.changes import first_per_key
from shelfspark.operators.keys import identity_keys
from shelfspark.session import written
from shelfspark.sources.catalog import append_rows

FLAT_COLUMNS = (
    "order_id", "order_date", "ship_date", "ship_mode_name", "customer_id", "customer_name", "segment_name",
    "city_name", "state_name", "country_name", "region_name", "product_id", "product_name", "sub_category_name",
    "category_name", "quantity", "sales", "profit",
)
MAY_BE_NULL = {"ship_date"}


def flatten_orders(wh: dict[str, DataFrame]) -> DataFrame:
    """One flat row per order line whose parents are all there, whatever its sales."""
    products = wh["wh_product"].join(wh["wh_sub_category"], "sub_category_id").join(wh["wh_category"], "category_id")
    customers = (wh["wh_customer"].join(wh["wh_segment"], "segment_id").join(wh["wh_city"], "city_id")
                 .join(wh["wh_state"], "state_id").join(wh["wh_country"], "country_id").join(wh["wh_region"], "region_id"))
    orders = wh["wh_order"].join(wh["wh_ship_mode"], "ship_mode_id").join(customers, "customer_id")
    # An order has many names, so it joins last: lines that carried them would be wide to shuffle.
    return wh["wh_order_product"].join(products, "product_id").join(orders, "order_id").select(*FLAT_COLUMNS)


def load_flat_orders(flat: DataFrame, database: str) -> dict[str, int]:
    """Add what the flat rows name to the warehouse in ``database``; returns the rows added per table.

    Names compare exactly.  Sub-categories are told apart within their category, states
    within their country and cities within their state.  What the warehouse has under a key
    stays as it is; among rows that describe one key differently the smallest description
    counts.  Rows without a required value name no order line and are left out.
    """
    spark = flat.sparkSession
    rows = flat.dropna(subset=[c for c in FLAT_COLUMNS if c not in MAY_BE_NULL])
    added = {}

    def grow(name: str, key: list[str], candidates: DataFrame) -> DataFrame:
        """Append the candidates, one per key, that the table lacks; returns the whole table."""
        table, stored = model.TABLES[name], spark.table(f"{database}.{name}")
        others = [c for c in table.column_names if c in candidates.columns and c not in key]
        new = candidates.join(stored.select(*key), key, "left_anti")
        new = first_per_key(new, key, [], others) if others else new.select(*key).distinct()
        # Numbering stores the rows itself.
        new = identity_keys(stored, new, table.key, key) if table.identity else written(new, f"new-{name}")
        added[name] = new.count()
        if added[name]:
            append_rows(database, name, new.select(*table.column_names))
        return spark.table(f"{database}.{name}")

    # Places and kinds of goods are few; they are taken off the lines once.
    places = written(rows.select("country_name", "region_name", "state_name", "city_name").distinct(), "places")
    goods = written(rows.select("category_name", "sub_category_name").distinct(), "goods")
    countries = grow("wh_country", ["country_name"], places)
    regions = grow("wh_region", ["region_name"], places)
    states = grow("wh_state", ["state_name", "country_id"],
                  places.join(countries, "country_name").join(regions, "region_name"))
    cities = grow("wh_city", ["city_name", "state_id"],
                  places.join(countries, "country_name").join(states.drop("region_id"), ["country_id", "state_name"]))
    categories = grow("wh_category", ["category_name"], goods)
    sub_categories = grow("wh_sub_category", ["sub_category_name", "category_id"], goods.join(categories, "category_name"))
    segments = grow("wh_segment", ["segment_name"], rows.select("segment_name"))
    ship_modes = grow("wh_ship_mode", ["ship_mode_name"], rows.select("ship_mode_name"))

    named_cities = (cities.join(states.drop("region_id"), "state_id").join(countries, "country_id")
                    .select("city_id", "city_name", "state_name", "country_name"))
    customers = first_per_key(rows, ["customer_id"], [], ["customer_name", "segment_name", "city_name", "state_name", "country_name"])
    grow("wh_customer", ["customer_id"], customers.join(segments, "segment_name")
         .join(named_cities, ["city_name", "state_name", "country_name"]))
    kinds = sub_categories.join(categories, "category_id").select("sub_category_id", "sub_category_name", "category_name")
    products = first_per_key(rows, ["product_id"], [], ["product_name", "sub_category_name", "category_name"])
    grow("wh_product", ["product_id"], products.join(kinds, ["sub_category_name", "category_name"]))
    grow("wh_order", ["order_id"], rows.select("order_id", "order_date", "ship_date", "ship_mode_name", "customer_id")
         .join(ship_modes, "ship_mode_name"))
    grow("wh_order_product", ["order_id", "product_id"], rows.select("order_id", "product_id", "quantity", "sales", "profit"))
    return added
