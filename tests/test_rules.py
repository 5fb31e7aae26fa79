"""Hand-built rows for the validation rule, margins, statuses and row checks."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shelfspark import model
from shelfspark.functions.columns import margin_percent, profit_status, seeded_uniform
from shelfspark.plans import feed, quality

TS = dt.datetime(2024, 5, 1, 12, 0)


def feed_rows(spark, rows):
    full = [("inbound/2024-05-02/sales_s00_00000.csv", i + 2, TS) + r for i, r in enumerate(rows)]
    return spark.createDataFrame(full, model.FEED_SCHEMA)


GOOD = ("North Coast", "GAR-TL-20300417", "Garden", "Tools", "Pruning shears, red", D("18.50"), 3, D("4.25"))


def test_validation_edge_cases(spark):
    def with_(i, v):
        r = list(GOOD)
        r[i] = v
        return tuple(r)
    rows = [GOOD]                                   # valid
    rows += [with_(i, v) for i in range(5) for v in (None, "", "   ")]  # 15 invalid text cases
    rows += [with_(0, "\t")]                        # a lone tab is content: valid
    rows += [with_(6, 0), with_(6, -1), with_(5, D("-0.0001"))]     # invalid numbers
    rows += [with_(6, None)]                        # NULL quantity, positive sales: valid
    rows += [tuple(list(with_(6, None))[:5] + [D("-1"), None, D("1")])]  # NULL quantity, sales -1
    rows += [with_(7, None)]                        # profit is never checked: valid
    df = feed_rows(spark, rows)
    got = [r["is_valid"] for r in feed.validate_records(spark, df).orderBy("line_no").collect()]
    expected = [True] + [False] * 15 + [True] + [False] * 3 + [True, False, True]
    assert got == expected
    reasons = {r["line_no"]: r["reasons"] for r in feed.rejects(df).collect()}
    assert reasons[3] == ["region_missing"]
    assert reasons[19] == ["quantity_not_positive"]
    assert reasons[21] == ["sales_negative"]
    assert feed.staged(df).count() + feed.rejects(df).count() == df.count()


def test_margin_rounding_and_status(spark):
    df = spark.createDataFrame(
        [(D("96"), D("3")), (D("96"), D("-3")), (D("0"), D("5")), (D("2"), None), (D("1"), D("0.00005"))],
        "sales decimal(10,4), profit decimal(10,4)")
    got = [r[0] for r in df.select(margin_percent()).collect()]
    assert got == [D("3.13"), D("-3.13"), None, None, D("0.01")]
    st = spark.createDataFrame([(D("-1"),), (D("0"),), (D("1"),), (None,)], "profit decimal(10,4)")
    assert [r[0] for r in st.select(profit_status()).collect()] == ["Loss", "Break-even", "Profit", "Profit"]


def test_generated_margin_zero_sales_and_overflow(spark):
    lines = spark.createDataFrame(
        [(1, "o", "p", 1, D("0"), D("5")), (2, "o", "q", 1, D("1"), D("10")), (3, "o", "r", 1, D("96"), D("3")),
         (4, "o", "s", 1, D("-2"), D("1")), (5, "o", "t", 1, D("4"), None)],
        model.ORDER_PRODUCT.schema)
    got = {r[0]: (r[1], r[2]) for r in quality.generated_margin(lines).collect()}
    assert got == {1: (D("0.00"), False), 2: (None, True), 3: (D("3.13"), False),
                   4: (D("0.00"), False), 5: (None, False)}


def test_pattern_and_date_order(spark):
    products = spark.createDataFrame(
        [("GAR-TL-20300417", "a", 1), ("gar-tl-20300417", "b", 1), ("GAR-TL-2030", "c", 1),
         ("GAR-TL-20300417\n", "d", 1), (" GAR-TL-20300417", "e", 1)], model.PRODUCT.schema)
    bad = {r["product_name"] for r in quality.check_pattern(products).collect()}
    assert bad == {"b", "c", "d", "e"}
    d = dt.date(2024, 1, 10)
    orders = spark.createDataFrame(
        [("ORD-1", d, None, 1, "C"), ("ORD-2", d, d, 1, "C"), ("ORD-3", d, d - dt.timedelta(days=1), 1, "C")],
        model.ORDER.schema)
    assert [r["order_id"] for r in quality.check_date_order(orders).collect()] == ["ORD-3"]


def test_nonblank_treats_tab_as_content(spark):
    regions = spark.createDataFrame([(1, " "), (2, "\t"), (3, ""), (4, "North")], model.REGION.schema)
    got = {r["row_key"] for r in quality.check_nonblank({"wh_region": regions}).collect()}
    assert got == {"1", "3"}


def test_seeded_uniform_matches_md5_rule(spark):
    import hashlib
    df = spark.range(0, 50).select(F.col("id").alias("k"))
    got = {r["k"]: r["u"] for r in df.select("k", seeded_uniform("7", "k").alias("u")).collect()}
    for k, u in got.items():
        n = int(hashlib.md5(f"7|{k}".encode()).hexdigest()[:8], 16)
        assert u == n / 2 ** 32
