"""Declared model of the retail sales warehouse.

Parquet enforces no keys or checks, so the rules a relational warehouse would
enforce on every write are held here as data.  Loading, checking and updating
all read the same definitions: the column types, primary and unique keys,
parent references, non-blank names, allowed values, code patterns and ranges.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 4)
MARGIN = T.DecimalType(5, 2)

# Names of the allowed shipping classes, compared exactly.
ALLOWED_SHIP_MODES = ("Standard Class", "Second Class", "First Class", "Same Day")

# Product code: three capitals, two capitals and eight digits joined by hyphens,
# with nothing before or after (\z also refuses a trailing line break).
PRODUCT_CODE_PATTERN = r"^[A-Z]{3}-[A-Z]{2}-[0-9]{8}\z"

# The single seeded country of the warehouse.
SEED_COUNTRY = "United States"
# Seeded customer segments, in insertion order.
SEED_SEGMENTS = ("Consumer", "Corporate", "Home Office")

CUSTOMER_ID_PREFIX = "CUST-"
ORDER_ID_PREFIX = "ORD-"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    parents: tuple[ForeignKey, ...] = ()
    nonblank: tuple[str, ...] = ()
    identity: bool = False
    allowed_values: dict[str, tuple[str, ...]] = field(default_factory=dict)
    patterns: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key is always the first column."""
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _id(name: str) -> Column:
    return Column(name, T.LongType())


def _text(name: str, n: int, nullable: bool = False) -> Column:
    return Column(name, T.StringType(), nullable, n)


REGION = Table(
    "wh_region",
    (_id("region_id"), _text("region_name", 50)),
    unique=(("region_name",),),
    nonblank=("region_name",),
    identity=True,
)
COUNTRY = Table(
    "wh_country",
    (_id("country_id"), _text("country_name", 100)),
    unique=(("country_name",),),
    nonblank=("country_name",),
    identity=True,
)
CATEGORY = Table(
    "wh_category",
    (_id("category_id"), _text("category_name", 50)),
    unique=(("category_name",),),
    nonblank=("category_name",),
    identity=True,
)
SUB_CATEGORY = Table(
    "wh_sub_category",
    (_id("sub_category_id"), _text("sub_category_name", 50), _id("category_id")),
    unique=(("sub_category_name", "category_id"),),
    parents=(ForeignKey("category_id", "wh_category", "category_id"),),
    nonblank=("sub_category_name",),
    identity=True,
)
SEGMENT = Table(
    "wh_segment",
    (_id("segment_id"), _text("segment_name", 50)),
    unique=(("segment_name",),),
    nonblank=("segment_name",),
    identity=True,
)
SHIP_MODE = Table(
    "wh_ship_mode",
    (_id("ship_mode_id"), _text("ship_mode_name", 50)),
    unique=(("ship_mode_name",),),
    identity=True,
    allowed_values={"ship_mode_name": ALLOWED_SHIP_MODES},
)
STATE = Table(
    "wh_state",
    (_id("state_id"), _text("state_name", 50), _id("country_id"), _id("region_id")),
    unique=(("state_name", "country_id"),),
    parents=(
        ForeignKey("country_id", "wh_country", "country_id"),
        ForeignKey("region_id", "wh_region", "region_id"),
    ),
    identity=True,
)
CITY = Table(
    "wh_city",
    (_id("city_id"), _text("city_name", 100), _id("state_id")),
    unique=(("city_name", "state_id"),),
    parents=(ForeignKey("state_id", "wh_state", "state_id"),),
    nonblank=("city_name",),
    identity=True,
)
CUSTOMER = Table(
    "wh_customer",
    (_text("customer_id", 50), _text("customer_name", 100), _id("segment_id"), _id("city_id")),
    parents=(
        ForeignKey("segment_id", "wh_segment", "segment_id"),
        ForeignKey("city_id", "wh_city", "city_id"),
    ),
    nonblank=("customer_name",),
)
PRODUCT = Table(
    "wh_product",
    (_text("product_id", 50), _text("product_name", 255), _id("sub_category_id")),
    parents=(ForeignKey("sub_category_id", "wh_sub_category", "sub_category_id"),),
    nonblank=("product_name",),
    patterns={"product_id": PRODUCT_CODE_PATTERN},
)
ORDER = Table(
    "wh_order",
    (
        _text("order_id", 50),
        Column("order_date", T.DateType()),
        Column("ship_date", T.DateType(), nullable=True),
        _id("ship_mode_id"),
        _text("customer_id", 50),
    ),
    parents=(
        ForeignKey("ship_mode_id", "wh_ship_mode", "ship_mode_id"),
        ForeignKey("customer_id", "wh_customer", "customer_id"),
    ),
)
ORDER_PRODUCT = Table(
    "wh_order_product",
    (
        _id("order_product_id"),
        _text("order_id", 50),
        _text("product_id", 50),
        Column("quantity", T.LongType()),
        Column("sales", MONEY),
        Column("profit", MONEY),
    ),
    unique=(("order_id", "product_id"),),
    parents=(
        ForeignKey("order_id", "wh_order", "order_id"),
        ForeignKey("product_id", "wh_product", "product_id"),
    ),
    identity=True,
)

# Every table in parent-before-child order.
ALL_TABLES: tuple[Table, ...] = (
    REGION, COUNTRY, CATEGORY, SUB_CATEGORY, SEGMENT, STATE, CITY, SHIP_MODE,
    CUSTOMER, PRODUCT, ORDER, ORDER_PRODUCT,
)
TABLES: dict[str, Table] = {t.name: t for t in ALL_TABLES}

# The eleven tables that are stored as files; the country is seeded, not stored.
STORED_TABLES: tuple[str, ...] = tuple(t.name for t in ALL_TABLES if t.name != "wh_country")

# References that a child row holds to a parent, in parent-before-child order.
REFERENCES: tuple[tuple[str, ForeignKey], ...] = tuple(
    (t.name, fk) for t in ALL_TABLES for fk in t.parents
)


# The flat feed: business columns with their declared types and lengths.
FEED_TEXT_LENGTHS = {
    "region": 50,
    "product_id": 50,
    "category": 50,
    "sub_category": 50,
    "product_name": 255,
}
FEED_TEXT_COLUMNS = tuple(FEED_TEXT_LENGTHS)
FEED_BUSINESS_COLUMNS = FEED_TEXT_COLUMNS + ("sales", "quantity", "profit")

FEED_BUSINESS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FEED_TEXT_COLUMNS]
    + [
        T.StructField("sales", MONEY, True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("profit", MONEY, True),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("extracted_at", T.TimestampNTZType(), True),
    ]
    + FEED_BUSINESS_SCHEMA.fields
)

# Feed lines that were delivered again.
REDELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("delivery_no", T.LongType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
    ]
    + FEED_BUSINESS_SCHEMA.fields
)
