"""Lost sales, mended keys, description versions, scores and forecasts on a few made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import as_bag
from shelfspark import jobs, model
from shelfspark.operators.neighbours import with_neighbours
from shelfspark.plans import behaviour, demand, descriptions, reconciliation
from shelfspark.sources import catalog
from small_warehouse import DAY, line, make_warehouse, store_warehouse


def test_every_line_has_one_outcome(spark):
    wh = make_warehouse(spark, {
        "wh_product": [("TWICE", "One", 1), ("TWICE", "Two", 1), ("HALF", "Found", 1), ("HALF", "Lost", 99), ("DEEP", "Further", 4), ("DEEP", "Near", 99)],
        "wh_sub_category": [(4, "Adrift", 77)],
        "wh_state": [(3, "Nowhere", 9, 9), (4, "Unruled", 1, 9)], "wh_city": [(4, "Far", 3), (5, "Off", 4)],
        "wh_customer": [("C-COUNTRY", "Ed", 1, 4), ("C-REGION", "Flo", 1, 5), ("C-SEGMENT", "Gus", 9, 99)],
        "wh_order": [(f"O-{c}", DAY, None, 1, f"C-{c}") for c in ("COUNTRY", "REGION", "SEGMENT", "NOBODY")] + [("O-MODE", DAY, None, 9, "C-NOBODY")],
        "wh_order_product": [line(n, order, product, sales=sales) for n, (order, product, sales) in enumerate([
            ("ORD-000001", "TWICE", "3"), ("ORD-000001", "HALF", "4"), ("none", "DEEP", "5"), ("none", "none", "6"), ("none", "TWICE", "7"),
            ("O-COUNTRY", "HALF", "8"), ("O-REGION", "HALF", "9"), ("O-SEGMENT", "HALF", "10"), ("O-NOBODY", "HALF", "11"), ("O-MODE", "HALF", "12"),
            ("none", "none", None), ("ORD-000001", "TWICE", "-1")], 10)]})
    rows = {r["outcome"]: (r["line_count"], float(r["line_sales"]), float(r["view_sales"])) for r in reconciliation.sales_reconciliation(wh).collect()}
    assert rows == {"once": (4, 162.5, 162.5), "repeated": (1, 3.0, 6.0), "category": (1, 5.0, 0.0), "product": (1, 6.0, 0.0), "order": (1, 7.0, 0.0),
                    "country": (1, 8.0, 0.0), "region": (1, 9.0, 0.0), "segment": (1, 10.0, 0.0), "customer": (1, 11.0, 0.0),
                    "ship_mode": (1, 12.0, 0.0), "not_positive": (3, -1.0, 0.0)}


def test_repaired_keys_bring_lines_back_and_stay(spark, scratch_dir):
    database = catalog.open_warehouse(spark, store_warehouse(spark, scratch_dir + "/wh", {
        "wh_customer": [(" cust-000009\n", "Di", 1, 1), ("dup", "Ed", 1, 1), ("DUP", "Flo", 1, 1), ("é ", "Gus", 1, 1)],
        "wh_order": [("ord-000004", DAY, None, 1, "CUST-000009"), ("ORD-000005", DAY, None, 1, "dup"), ("ORD-000006", DAY, None, 1, "gone "),
                     ("ORD-000007", DAY, None, 1, None)],
        "wh_order_product": [line(5, "ORD-000004\t", "gar-tl-00000001"), line(6, "ORD-000005", "GAR-TL-00000001 "), line(7, "ORD-000005", "GAR-TL-00000001 ")]}))
    before = as_bag(jobs.sales_analytics(spark, database).collect())
    orders = spark.table(f"{database}.wh_order").count()
    repairs = {tuple(r) for r in jobs.repair_references(spark, database).collect()}
    assert repairs == {("wh_customer", "customer_id", " cust-000009\n", "CUST-000009", 1), ("wh_customer", "customer_id", "é ", "é", 1),
                       ("wh_order", "order_id", "ord-000004", "ORD-000004", 1), ("wh_order_product", "order_id", "ORD-000004\t", "ORD-000004", 1),
                       ("wh_order_product", "product_id", "gar-tl-00000001", "GAR-TL-00000001", 1),
                       ("wh_order_product", "product_id", "GAR-TL-00000001 ", "GAR-TL-00000001", 2)}
    after = as_bag(jobs.sales_analytics(spark, database).collect())
    assert before <= after and sum(after.values()) == sum(before.values()) + 3
    assert spark.table(f"{database}.wh_order").count() == orders
    assert jobs.repair_references(spark, database).isEmpty()


def test_tables_are_replaced_together_or_not_at_all(spark, scratch_dir, monkeypatch):
    database = catalog.open_warehouse(spark, store_warehouse(spark, scratch_dir + "/wh"))
    define, calls = catalog._define, []

    def failing(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("catalog is away")
        define(*args)

    monkeypatch.setattr(catalog, "_define", failing)
    with pytest.raises(RuntimeError):
        catalog.replace_tables(database, {n: spark.table(f"{database}.{n}").limit(0) for n in ("wh_region", "wh_segment")})
    assert spark.table(f"{database}.wh_region").count() == spark.table(f"{database}.wh_segment").count() == 2


@pytest.mark.parametrize("block_rows", [1, 2, 3, 100])
def test_neighbours_across_blocks(spark, block_rows):
    rows = with_neighbours(spark.range(1, 8).repartition(3), "id", ["id"], block_rows).collect()
    assert sorted((r["id"], r["previous"] and r["previous"][0], r["next"] and r["next"][0]) for r in rows) == [
        (n, n - 1 if n > 1 else None, n + 1 if n < 7 else None) for n in range(1, 8)]


def test_returning_description_is_a_new_version(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    row = lambda file, n, day, product, name, quantity=1: (file, n, at(day), "North", product, "Garden", "Tools", name, Decimal(1), quantity, Decimal(0))
    feed = [row("b", 1, 2, "P", "Old"), row("a", 9, 2, "P", "Old"), row("a", 10, 2, "P", "New"), row("a", 10, 2, "P", "New"), row("c", 1, 5, "P", "Old"),
            row("c", 2, 5, "P", "Bad", 0), row("c", 3, 6, "p", "Old"), row("c", 4, 7, "P", "Old ")]
    rows = descriptions.product_description_history(spark.createDataFrame(feed, model.FEED_SCHEMA)).collect()
    assert sorted((r["product_id"], r["version_no"], r["product_name"], r["valid_from"], r["valid_to"], r["row_count"]) for r in rows) == [
        ("P", 1, "Old", at(2), at(2), 1), ("P", 2, "New", at(2), at(2), 1), ("P", 3, "Old", at(2), at(7), 2), ("P", 4, "Old ", at(7), None, 1),
        ("p", 1, "Old", at(6), None, 1)]


@pytest.mark.parametrize("customers", [0, 1, 4, 5, 11])
def test_scores_count_the_customers_below(spark, customers):
    sales = {f"c{n}": [None, None, 5, 5, 1, 9, 9, 9, 20, 30, 2][n] for n in range(customers)}
    orders = spark.createDataFrame([(c, DAY + dt.timedelta(n // 3), None, 1, c) for n, c in enumerate(sales)], model.TABLES["wh_order"].schema)
    lines = spark.createDataFrame([line(n, c, "P", sales=s and str(s)) for n, (c, s) in enumerate(sales.items())], model.TABLES["wh_order_product"].schema)
    rows = behaviour.customer_value_scores(orders, lines).collect()
    below = lambda c: sum((s or 0) < (sales[c] or 0) for s in sales.values())
    assert {r["customer_id"]: r["sales_score"] for r in rows} == {c: 1 + 5 * below(c) // customers for c in sales}
    assert {r["customer_id"]: r["recency_score"] for r in rows} == {c: 1 + 5 * (n // 3 * 3) // customers for n, c in enumerate(sales)}
    assert {r["frequency_score"] for r in rows} <= {1}


@pytest.mark.parametrize("history", [24, 31, 60])
def test_regular_demand_is_continued(spark, history):
    demands = {"flat": lambda t: 7, "growing": lambda t: 3 + 2 * t, "shrinking": lambda t: 200 - 3 * t, "yearly": lambda t: [0, 0, 90, 5, 1, 0, 0, 40, 0, 2, 3, 300][t % 12]}
    month = lambda t: dt.date(2020 + (t + 4) // 12, (t + 4) % 12 + 1, 1)
    orders = spark.createDataFrame([(str(t), month(t) + dt.timedelta(t % 27), None, 1, "c") for t in range(history)], model.TABLES["wh_order"].schema)
    lines = spark.createDataFrame([line(t, str(t), p, f(t)) for p, f in demands.items() for t in range(history)] + [line(0, "none", "never", 5)],
                                  model.TABLES["wh_order_product"].schema)
    rows = {(r["product_id"], r["month"]): r["forecast_quantity"] for r in demand.product_demand_forecast(orders, lines).collect()}
    assert set(rows) == {(p, month(history + h)) for p in demands for h in range(3)}
    for p, f in demands.items():
        average = sum(map(f, range(history))) / history
        for h in range(3):
            assert abs(rows[p, month(history + h)] - f(history + h)) < 0.001 * average, (p, h)


def test_short_or_irregular_demand_is_forecast_by_its_average(spark):
    orders = spark.createDataFrame([("a", DAY, None, 1, "c"), ("b", DAY + dt.timedelta(90), None, 1, "c"), ("c", None, None, 1, "c")], model.TABLES["wh_order"].schema)
    lines = spark.createDataFrame([line(1, "a", "P", 6), line(2, "b", "P", 2), line(3, "b", "Q", 1), line(4, "c", "Q", 9)], model.TABLES["wh_order_product"].schema)
    rows = demand.product_demand_forecast(orders, lines).collect()
    assert as_bag(rows) == as_bag([(p, dt.date(2025, m, 1), q) for p, q in (("P", 2.0), ("Q", 0.25)) for m in (7, 8, 9)])
    assert demand.product_demand_forecast(orders, lines.limit(0)).isEmpty()
