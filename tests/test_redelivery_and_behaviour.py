"""Re-delivered feed lines and customer reports on a few made-up rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

from conftest import as_bag
from shelfspark import model
from shelfspark.plans import behaviour, redelivery
from small_warehouse import make_warehouse

AT = dt.datetime(2025, 1, 1)
GOOD = ("North", "GAR-TL-00000001", "Garden", "Tools", "Shears", Decimal("10"), 1, Decimal("2"))


def changed(**values):
    return tuple(values.get(c, v) for c, v in zip(model.FEED_BUSINESS_COLUMNS, GOOD))


def deliveries(spark):
    first = [("a", n, AT, *GOOD) for n in (2, 3, 4, 5)] + [("a", 2, AT, *GOOD), ("a", 6, AT, *changed(region=""))]
    again = [("a", 3, 2, AT, *changed(region=None)),
             ("a", 4, 2, AT, *changed(sales=Decimal("11"))), ("a", 4, 3, AT, *GOOD),
             ("a", 5, 2, AT, *GOOD),
             ("a", 6, 2, AT, *changed(region=None)), ("a", 6, 3, AT, *changed(region="North ", profit=None)),
             ("a", 7, 2, AT, *GOOD)]
    return spark.createDataFrame(first, model.FEED_SCHEMA), spark.createDataFrame(again, model.REDELIVERY_SCHEMA)


def test_latest_delivery_counts_whatever_the_order(spark):
    first, again = deliveries(spark)
    once = redelivery.apply_redeliveries(first, again)
    expected = {2: (GOOD, False), 3: (changed(region=None), True), 4: (GOOD, True), 5: (GOOD, True),
                6: (changed(region="North ", profit=None), True), 7: (GOOD, True)}
    assert {r["line_no"]: (tuple(r)[2:10], r["redelivered"]) for r in once.collect()} == expected
    assert {r["line_no"] for r in once.where("NOT valid").collect()} == {3}
    shuffled = again.orderBy("delivery_no", "line_no", ascending=False)
    twice = redelivery.apply_redeliveries(once.withColumn("extracted_at", first.select("extracted_at").limit(1).scalar()), shuffled)
    assert as_bag(twice.drop("redelivered").collect()) == as_bag(once.drop("redelivered").collect())


def test_changes_tell_null_from_empty_and_count_those_taken_back(spark):
    rows = redelivery.redelivery_changes(*deliveries(spark)).collect()
    assert {r["line_no"]: (r["changed_columns"], r["changed_deliveries"]) for r in rows} == {
        3: (["region"], 1), 4: (["sales"], 1), 6: (["region", "profit"], 2)}


def test_pairs_equal_counting_every_basket(spark):
    lines = [(o, p) for o in range(40) for p in ["hot"] + [f"p{o % k}" for k in range(2, 6)]] + [(1, "hot"), (99, "alone")]
    pairs = behaviour.products_bought_together(spark.createDataFrame([(str(o), p) for o, p in lines], "order_id string, product_id string"))
    baskets = {o: {p for x, p in lines if x == o} for o, _ in lines}
    single = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    assert as_bag(pairs.collect()) == as_bag([(a, b, n, single[a], single[b], n * len(baskets) / (single[a] * single[b]))
                                              for (a, b), n in both.items()])


def test_retention_follows_each_cohort(spark):
    day = lambda month, d=5: dt.date(2024 + month // 12, month % 12 + 1, d)
    orders = [("a", day(0)), ("a", day(0, 9)), ("a", day(2)), ("b", day(0, 31)), ("b", day(13)), ("c", day(1)), ("C", day(1)), (None, day(1)), ("d", None)]
    rows = behaviour.customer_retention(spark.createDataFrame(orders, "customer_id string, order_date date")).collect()
    assert as_bag(rows) == as_bag([(day(0, 1), 0, 2, 2, 1.0), (day(0, 1), 2, 1, 2, 0.5), (day(0, 1), 13, 1, 2, 0.5), (day(1, 1), 0, 2, 2, 1.0)])


def test_margin_trend_over_gaps_and_unknown_profits(spark):
    sales = [("A", dt.date(2025, 1, 3), "100", "10"), ("A", dt.date(2025, 1, 30), "100", None), ("A", dt.date(2025, 4, 1), "50", "10"),
             ("A", dt.date(2025, 5, 1), "50", None), ("A", dt.date(2025, 6, 1), "50", "5"), ("A", None, "10", "1"), ("B", None, "10", "1")]
    view = spark.createDataFrame([(c, d, Decimal(s), p and Decimal(p)) for c, d, s, p in sales],
                                 "category_name string, order_date date, sales decimal(10,4), profit decimal(10,4)")
    rows = behaviour.category_margin_trend(view).orderBy("category_name", "month").collect()
    assert [(r["month"] and r["month"].month, r["profit_margin"] and float(r["profit_margin"]),
             r["margin_change"] and float(r["margin_change"])) for r in rows] == [
        (None, 10.0, None), (1, 5.0, None), (4, 20.0, 15.0), (5, None, None), (6, 10.0, None), (None, 10.0, None)]


def test_shares_add_up_per_customer_and_group(spark):
    rows = behaviour.customer_region_mix(make_warehouse(spark)).collect()
    assert {(r["customer_id"], r["region_name"]): (float(r["total_sales"]), r["customer_share"], r["group_share"]) for r in rows} == {
        ("CUST-000001", "North"): (100.0, 1.0, 1.0), ("CUST-000002", "South"): (50.5, 1.0, 1.0), ("CUST-000003", "South"): (8.0, 1.0, 1.0)}
