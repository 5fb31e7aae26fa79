"""Loading the staged feed into the warehouse, one step per table.

Each step takes the staging set and the current tables and returns the new
content of its table (or the rows it adds), plus the rows it set aside
because they would break the table's declared rules.  Matching is exact:
case, spaces and Unicode matter.  Existing rows are never changed or
re-keyed; new rows get keys above the largest existing one, and every step is
idempotent: rerun on its own output it adds nothing.

Random choices (which candidates become orders, ship dates, the drawn
products and their measures) are seeded draws over each row's own key, so a
step gives the same rows at any partitioning and after any retry or restart.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark import model
from shelfspark.functions.columns import formatted_key, seeded_uniform
from shelfspark.operators.changes import absent_rows, first_per_key
from shelfspark.operators.keys import formatted_keys, identity_keys, max_id, max_key_number, number_rows
from shelfspark.operators.sampling import draw_values
from shelfspark.plans.quality import margin_overflows
from shelfspark.session import written

DEFAULT_SEED = "42"
DEFAULT_AS_OF = dt.date(2025, 12, 31)


@dataclass
class StepResult:
    """New table content (or new rows) and the rows set aside with a reason."""
    table: DataFrame
    set_aside: DataFrame | None = None


def _too_long(c: str, n: int):
    return F.length(F.col(c)) > n


def _set_aside(rows: DataFrame, reason: str) -> DataFrame:
    return rows.select(F.to_json(F.struct(*rows.columns)).alias("row"), F.lit(reason).alias("reason"))


def _name_dimension(staging: DataFrame, target: DataFrame, staged_col: str, id_col: str,
                    name_col: str, max_len: int) -> StepResult:
    values = staging.select(F.col(staged_col).alias(name_col))
    long_rows = values.filter(_too_long(name_col, max_len)).distinct()
    new = absent_rows(target, values.filter(~_too_long(name_col, max_len)), [(name_col, name_col)])
    new = identity_keys(target, new, id_col, [name_col]).select(id_col, name_col)
    return StepResult(target.unionByName(new), _set_aside(long_rows, f"{name_col} longer than {max_len}"))


def load_region(staging: DataFrame, regions: DataFrame) -> StepResult:
    """Regions named by staged rows that the table lacks, added with new ids."""
    return _name_dimension(staging, regions, "region", "region_id", "region_name", 50)


def load_category(staging: DataFrame, categories: DataFrame) -> StepResult:
    """Categories named by staged rows that the table lacks, added with new ids."""
    return _name_dimension(staging, categories, "category", "category_id", "category_name", 50)


def seed_rows(spark, names: tuple[str, ...]) -> DataFrame:
    """Literal seed names with their listed position."""
    values = ", ".join(f"({i}, :n{i})" for i in range(len(names)))
    return spark.sql(f"SELECT * FROM VALUES {values} AS seed(pos, name)",
                     args={f"n{i}": n for i, n in enumerate(names)})


def _insert_seeds(target: DataFrame, id_col: str, name_col: str, names: tuple[str, ...]) -> DataFrame:
    seeds = seed_rows(target.sparkSession, names)
    new = seeds.join(target.select(F.col(name_col).alias("name")).distinct(), "name", "left_anti")
    # At most len(names) rows, so numbering them in one partition is fine.
    rank = F.row_number().over(Window.orderBy("pos"))
    new = new.select((max_id(target, id_col) + rank).cast("long").alias(id_col),
                     F.col("name").alias(name_col))
    return target.unionByName(new)


def empty_country(spark) -> DataFrame:
    return spark.createDataFrame([], model.COUNTRY.schema)


def load_seed_dimensions(countries: DataFrame, segments: DataFrame,
                         ship_modes: DataFrame) -> dict[str, DataFrame]:
    """The fixed seed rows where absent: the country, three segments, four ship modes."""
    return {
        "wh_country": _insert_seeds(countries, "country_id", "country_name", (model.SEED_COUNTRY,)),
        "wh_segment": _insert_seeds(segments, "segment_id", "segment_name", model.SEED_SEGMENTS),
        "wh_ship_mode": _insert_seeds(ship_modes, "ship_mode_id", "ship_mode_name",
                                      model.ALLOWED_SHIP_MODES),
    }


def seed_dimension_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The three seeded tables as (table_name, id, name) rows."""
    parts = []
    for name, tag, id_col, name_col in (("wh_country", "country", "country_id", "country_name"),
                                        ("wh_segment", "segment", "segment_id", "segment_name"),
                                        ("wh_ship_mode", "ship_mode", "ship_mode_id", "ship_mode_name")):
        parts.append(tables[name].select(F.lit(tag).alias("table_name"), F.col(id_col).alias("id"),
                                         F.col(name_col).alias("name")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_sub_category(staging: DataFrame, categories: DataFrame, sub_categories: DataFrame) -> StepResult:
    """Staged sub-categories under their resolved category; one name may sit in two categories."""
    resolved = (staging.select("sub_category", "category")
                       .join(categories.select("category_id", F.col("category_name").alias("category")),
                             "category")
                       .select(F.col("sub_category").alias("sub_category_name"), "category_id"))
    long_rows = resolved.filter(_too_long("sub_category_name", 50)).distinct()
    new = absent_rows(sub_categories, resolved.filter(~_too_long("sub_category_name", 50)),
                      [("sub_category_name", "sub_category_name"), ("category_id", "category_id")])
    new = identity_keys(sub_categories, new, "sub_category_id", ["sub_category_name", "category_id"]).select("sub_category_id", "sub_category_name", "category_id")
    return StepResult(sub_categories.unionByName(new),
                      _set_aside(long_rows, "sub_category_name longer than 50"))


def _country_id(countries: DataFrame):
    return (countries.filter(F.col("country_name") == model.SEED_COUNTRY)
                     .select(F.min("country_id")).scalar())


def load_state(staging: DataFrame, regions: DataFrame, countries: DataFrame, states: DataFrame) -> StepResult:
    """One stand-in state per staged region, named '<region> State', in the seeded country."""
    cand = (staging.select(F.col("region").alias("region_name")).distinct()
                   .join(regions.select("region_id", "region_name"), "region_name")
                   .select(F.concat(F.col("region_name"), F.lit(" State")).alias("state_name"),
                           _country_id(countries).alias("country_id"), "region_id")
                   .filter(F.col("country_id").isNotNull()))
    long_rows = cand.filter(_too_long("state_name", 50))
    # A name reached from two region rows collapses to one state, the smaller region id.
    cand = (cand.filter(~_too_long("state_name", 50))
                .groupBy("state_name", "country_id").agg(F.min("region_id").alias("region_id")))
    new = absent_rows(states, cand, [("state_name", "state_name"), ("country_id", "country_id")])
    new = identity_keys(states, new, "state_id", ["state_name", "country_id"])
    return StepResult(states.unionByName(new.select(*states.columns)),
                      _set_aside(long_rows, "state_name longer than 50"))


def load_city(states: DataFrame, cities: DataFrame) -> StepResult:
    """One stand-in city per state, named '<state> City', wherever it is missing."""
    cand = states.select(F.concat(F.col("state_name"), F.lit(" City")).alias("city_name"), "state_id")
    long_rows = cand.filter(_too_long("city_name", 100))
    new = absent_rows(cities, cand.filter(~_too_long("city_name", 100)),
                      [("city_name", "city_name"), ("state_id", "state_id")])
    new = identity_keys(cities, new, "city_id", ["city_name", "state_id"])
    return StepResult(cities.unionByName(new.select(*cities.columns)),
                      _set_aside(long_rows, "city_name longer than 100"))


def representatives(segments: DataFrame, cities: DataFrame, name_rule: str = "from") -> DataFrame:
    """Each city with its possible customers, one per segment, as an array.

    The segments are the few customer groups of the business, so they travel with each
    city and the cities are neither shuffled nor copied.
    """
    groups = segments.select(F.sort_array(F.collect_set(F.struct("segment_id", "segment_name")))).scalar()

    def customer(segment):
        if name_rule == "from":
            name = F.concat(F.lit("Customer from "), F.col("city_name"), F.lit(" - "), segment["segment_name"])
        else:
            name = F.concat(F.lit("Customer "), segment["segment_id"].cast("string"), F.lit("-"),
                            F.col("city_id").cast("string"))
        return F.struct(name.alias("customer_name"), segment["segment_id"].alias("segment_id"))

    return (cities.where("city_id IS NOT NULL AND city_name IS NOT NULL").select("city_id", "city_name", groups.alias("_groups"))
            .select("city_id", F.transform("_groups", customer).alias("possible")))


def load_customer(segments: DataFrame, cities: DataFrame, customers: DataFrame, cap: int | None = 20,
                  name_rule: str = "from") -> StepResult:
    """Representative customers, one per segment and city, at most ``cap`` new ones.

    Existing ones are taken off each city's array, so a cap only ever expands the first
    ``cap`` cities that lack a customer.
    """
    possible = representatives(segments, cities, name_rule)
    fits = F.filter("possible", lambda c: F.length(c["customer_name"]) <= 100)
    existing = (customers.where(F.col("customer_name").startswith("Customer "))
                .groupBy("city_id").agg(F.collect_set(F.struct("customer_name", "segment_id")).alias("existing")))
    missing = possible.select("city_id", fits.alias("possible")).join(existing, "city_id", "left").select(
        "city_id", F.when(F.col("existing").isNull(), F.col("possible"))
        .otherwise(F.array_except("possible", "existing")).alias("missing")).where(F.size("missing") > 0)
    if cap is not None:
        missing = missing.orderBy("city_id").limit(cap)
    new = missing.select("city_id", F.inline("missing")).distinct()
    order = ["city_id", "segment_id", "customer_name"]
    if cap is not None:
        new = new.orderBy(*order).limit(cap)
    new = formatted_keys(customers, new, "customer_id", model.CUSTOMER_ID_PREFIX, order)
    too_long = possible.select("city_id", F.inline(F.filter("possible", lambda c: F.length(c["customer_name"]) > 100)))
    return StepResult(customers.unionByName(new.select(*customers.columns)),
                      _set_aside(too_long, "customer_name longer than 100"))


def resolve_products(staging: DataFrame, categories: DataFrame, sub_categories: DataFrame) -> DataFrame:
    """Staged rows with the sub-category id whose name and category name both match."""
    sc = (sub_categories.select("sub_category_id", F.col("sub_category_name").alias("sub_category"),
                                "category_id")
                        .join(categories.select("category_id", F.col("category_name").alias("category")),
                              "category_id"))
    return staging.join(sc, ["sub_category", "category"])


def load_product(staging: DataFrame, categories: DataFrame, sub_categories: DataFrame,
                 products: DataFrame) -> StepResult:
    """New products from staged rows; each code takes its first resolving row by file and line."""
    resolved = resolve_products(staging, categories, sub_categories)
    bad = ~F.col("product_id").rlike(model.PRODUCT_CODE_PATTERN) | _too_long("product_name", 255)
    set_aside = resolved.filter(bad).select("feed_file", "line_no", "product_id", "product_name")
    good = resolved.filter(~bad)
    absent = good.join(products.select("product_id"), "product_id", "left_anti")
    new = first_per_key(absent, ["product_id"], ["feed_file", "line_no"],
                        ["product_name", "sub_category_id"])
    return StepResult(new.select("product_id", "product_name", "sub_category_id"),
                      _set_aside(set_aside, "product code or name breaks the product rules"))


def date_spine(as_of: dt.date) -> DataFrame:
    """One row per day from a calendar year before ``as_of`` through ``as_of``."""
    spark = SparkSession.getActiveSession()
    d = F.lit(as_of)
    return spark.range(1).select(F.explode(F.sequence(F.add_months(d, -12), d)).alias("order_date"))


def order_candidates(customers: DataFrame, as_of: dt.date, first_customers: int = 5) -> DataFrame:
    """Each weekday of the last year for each of the first customers by id."""
    ids = (customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
                    .orderBy("customer_id").limit(first_customers))
    first = ids.select(F.array_sort(F.collect_list("customer_id"))).scalar()
    days = date_spine(as_of).filter(F.dayofweek("order_date").between(2, 6))
    return days.select("order_date", F.explode(first).alias("customer_id"))


def generate_orders(candidates: DataFrame, orders: DataFrame, ship_modes: DataFrame, seed: str,
                    p: float = 0.2, cap: int | None = 50) -> DataFrame:
    """A seeded sample of candidates as new orders, ids continuing the ORD- numbers."""
    keep = seeded_uniform(seed, F.lit("order"), "order_date", "customer_id") < F.lit(p)
    kept = candidates.filter(keep)
    taken = orders.select("order_date", "customer_id").join(kept, ["order_date", "customer_id"],
                                                            "left_semi")
    kept = kept.join(taken.distinct(), ["order_date", "customer_id"], "left_anti")
    start = max_key_number(orders, "order_id", model.ORDER_ID_PREFIX)
    if cap is not None:
        kept = kept.orderBy("order_date", "customer_id").limit(cap)
    kept = number_rows(kept, ["order_date", "customer_id"], start, "_num")
    mode = draw_values(ship_modes, "ship_mode_id", seed, "ship_mode", 1)
    days = F.floor(seeded_uniform(seed, F.lit("ship"), "order_date", "customer_id") * 5).cast("int") + 1
    return kept.select(
        formatted_key(model.ORDER_ID_PREFIX, "_num").alias("order_id"),
        "order_date",
        F.date_add("order_date", days).alias("ship_date"),
        F.element_at(mode, 1).alias("ship_mode_id"),
        "customer_id",
    )


def _draw_int(seed: str, salt: str, *keys: str):
    """The 32-bit integer behind a seeded draw: u = n / 2^32."""
    u = seeded_uniform(seed, F.lit(salt), *keys)
    return (u * F.lit(4294967296.0)).cast("long")


def generate_order_lines(orders: DataFrame, products: DataFrame, lines: DataFrame, seed: str,
                         k: int = 3) -> StepResult:
    """Lines for k drawn products on every order, with seeded quantity, sales and profit.

    quantity = max(1, floor(5u)); sales = 1000u and profit = 200u - 50, each
    rounded half away from zero to cents, computed in integers so the result
    is exact.  Pairs already present are skipped and margin overflows set aside.  The drawn
    lines are stored once, since both results are taken from them.
    """
    drawn = draw_values(products, "product_id", seed, "product", k)
    pairs = orders.select("order_id").distinct().select("order_id", F.explode(drawn).alias("product_id"))
    pairs = pairs.join(lines.select("order_id", "product_id"), ["order_id", "product_id"], "left_anti")
    keys = ("order_id", "product_id")
    nq, ns, np_ = _draw_int(seed, "quantity", *keys), _draw_int(seed, "sales", *keys), \
        _draw_int(seed, "profit", *keys)
    two32, two33 = F.lit(4294967296), F.lit(8589934592)
    quantity = F.greatest(F.lit(1), F.floor(nq * 5 / two32)).cast("long")
    sales_cents = F.floor((ns * 200000 + two32) / two33)
    profit_raw = np_ * 20000 - F.lit(5000) * two32
    profit_cents = F.signum(profit_raw) * F.floor((F.abs(profit_raw) * 2 + two32) / two33)
    cents = T.DecimalType(12, 0)
    money = model.MONEY
    new = pairs.select(
        "order_id", "product_id", quantity.alias("quantity"),
        (sales_cents.cast(cents) / 100).cast(money).alias("sales"),
        (profit_cents.cast(cents) / 100).cast(money).alias("profit"),
    )
    new = written(new, "drawn-lines")
    overflow = margin_overflows()
    set_aside = new.filter(overflow)
    new = identity_keys(lines, new.filter(~overflow), "order_product_id", ["order_id", "product_id"])
    return StepResult(new.select(*model.ORDER_PRODUCT.column_names),
                      _set_aside(set_aside, "stored margin overflows decimal(5,2)"))


def _first_order_actuals(staging: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Complete staged measures for the products on the lines of the first order by id."""
    first_lines = lines.filter(F.col("order_id") == orders.select(F.min("order_id")).scalar())
    return (staging.dropna(subset=["quantity", "sales", "profit"])
            .join(first_lines.select("product_id"), "product_id", "left_semi")
            .join(products.select("product_id"), "product_id", "left_semi")
            .select("product_id", "quantity", "sales", "profit"))


def refused_actuals(refused: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Of staged rows that may not be stored, those the first order's lines would have taken, with the reason."""
    return _set_aside(_first_order_actuals(refused, products, orders, lines).distinct(),
                      "stored margin overflows decimal(5,2)")


def backfill_actuals(staging: DataFrame, products: DataFrame, orders: DataFrame,
                     lines: DataFrame) -> DataFrame:
    """Staged measures copied onto the lines of the first order by id; nothing else changes.

    Only the first order's lines are joined with the staged tuples; every other
    line passes through untouched, so the fact is never shuffled for the update.
    """
    first_order = orders.select(F.min("order_id")).scalar()
    is_first = F.coalesce(F.col("order_id") == first_order, F.lit(False))
    source = (_first_order_actuals(staging, products, orders, lines).groupBy("product_id")
              .agg(F.min(F.struct("quantity", "sales", "profit")).alias("_new")))
    updated = lines.filter(is_first).join(source, "product_id", "left").select(
        "order_product_id", "order_id", "product_id",
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).cast(lines.schema[c].dataType).alias(c)
          for c in ("quantity", "sales", "profit")])
    return lines.filter(~is_first).unionByName(updated)


def fill_order_defaults(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Order rows in the table's layout; an omitted order date takes ``as_of``.

    Only an absent column is filled: a supplied order date, even NULL, is kept.
    """
    if "order_date" not in rows.columns:
        rows = rows.withColumn("order_date", F.lit(as_of))
    return rows.select(*[F.col(c.name).cast(c.dtype) for c in model.ORDER.columns])


def order_candidates_sql(as_of: dt.date, first_customers: int = 5) -> str:
    """Reference SQL (DuckDB) of ``order_candidates``."""
    d = as_of.isoformat()
    return f"""
WITH days AS (SELECT CAST(g AS DATE) AS order_date
              FROM generate_series(DATE '{d}' - INTERVAL 1 YEAR, DATE '{d}', INTERVAL 1 DAY) t(g)),
c AS (SELECT DISTINCT customer_id FROM wh_customer WHERE customer_id IS NOT NULL
      ORDER BY customer_id LIMIT {first_customers})
SELECT d.order_date, c.customer_id FROM days d, c WHERE dayofweek(d.order_date) BETWEEN 1 AND 5
"""
