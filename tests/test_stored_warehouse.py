"""Cleaning, flattening, loading and changing a stored warehouse of a few made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import as_bag
from shelfspark import jobs
from shelfspark.plans import cleanup, flat_load, load, quality
from shelfspark.sources import catalog
from shelfspark.sources.warehouse import read_warehouse
from small_warehouse import DAY, SOUND_ROWS, line, make_warehouse, store_warehouse

# Rows that can't stay, each with the reason; later ones fall with their parents.
FAULTY = {
    "wh_region": [((3, "  "), "rule"), ((4, "South"), "repeat")],
    "wh_ship_mode": [((3, "Rocket"), "rule")],
    "wh_state": [((3, "Cedar", 1, 3), "parent"), ((4, "Elm", 7, 1), "parent"), ((5, "Birch", 1, 1), "repeat")],
    "wh_city": [((4, "Lost", 3), "parent"), ((5, "x" * 101, 1), "rule")],
    "wh_customer": [(("CUST-000002", "bo's boxes", 2, 2), "repeat"), (("CUST-000004", "Di", 1, 4), "parent"),
                    (("CUST-000001", "Ann Alder", 1, 1), "repeat"), (("CUST-000001", "Ann Alder", 1, 1), "repeat")],
    "wh_product": [(("gar-tl-00000001", "Shears", 1), "rule"), (("GAR-TL-00000001\n", "Shears", 1), "rule")],
    "wh_order": [(("ORD-000004", DAY, DAY - dt.timedelta(1), 1, "CUST-000001"), "rule"),
                 (("ORD-000005", DAY, None, 3, "CUST-000001"), "parent"), (("ORD-000006", None, None, 1, "CUST-000001"), "rule")],
    "wh_order_product": [(line(5, "ORD-000004", "GAR-TL-00000001"), "parent"), (line(6, "ORD-000002", "GAR-TL-00000001", 0), "rule"),
                         (line(7, "ORD-000002", "GAR-TL-00000001", sales="1", profit="11"), "rule"),
                         (line(8, "ORD-000001", "GAR-TL-00000001"), "repeat")],
}


def test_cleanup_sets_aside_what_breaks_rules_and_what_hangs_on_it(spark, scratch_dir):
    wh = make_warehouse(spark, {n: [row for row, _ in rows] for n, rows in FAULTY.items()})
    kept, aside = cleanup.clean_warehouse(wh, f"{scratch_dir}/clean")
    assert as_bag(aside.collect()) == as_bag([(n, str(row[0]), reason) for n, rows in FAULTY.items() for row, reason in rows])
    for name, rows in SOUND_ROWS.items():
        assert as_bag(kept[name].collect()) == as_bag(rows), name
    stored = read_warehouse(spark, f"{scratch_dir}/clean")
    assert quality.constraint_report(stored).where("violations > 0").isEmpty()
    assert cleanup.clean_warehouse(stored, f"{scratch_dir}/again")[1].isEmpty()


def test_flat_rows_come_back_and_load_once(spark):
    flat = flat_load.flatten_orders(make_warehouse(spark))
    rows = as_bag(flat.collect())
    assert sum(rows.values()) == len(SOUND_ROWS["wh_order_product"])
    database = catalog.new_warehouse(spark)
    added = flat_load.load_flat_orders(flat, database)
    loaded = read_warehouse(spark, database)
    assert as_bag(flat_load.flatten_orders(loaded).collect()) == rows
    assert quality.constraint_report(loaded).where("violations > 0").isEmpty()
    # One category has no sold line, so it isn't named by any flat row.
    assert added["wh_sub_category"] == 3 and added["wh_state"] == 2 and added["wh_country"] == 1
    assert set(flat_load.load_flat_orders(flat.unionByName(flat), database).values()) == {0}
    more = flat.where("order_id = 'ORD-000001'").replace("ORD-000001", "ORD-000009", "order_id")
    assert {n for n, count in flat_load.load_flat_orders(more, database).items() if count} == {"wh_order", "wh_order_product"}


def test_flat_lines_meet_the_many_names_of_their_orders_last(spark):
    plan = flat_load.flatten_orders(make_warehouse(spark))._jdf.queryExecution().analyzed().toString()
    last_join = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "order_id#" in last_join and "product_id#" not in last_join


def test_later_jobs_see_changes_of_a_stored_warehouse(spark, scratch_dir):
    folder = store_warehouse(spark, scratch_dir + "/wh")
    database = catalog.open_warehouse(spark, folder)
    report = {r["region_name"]: tuple(r)[1:] for r in jobs.territory_reassignment(spark, database, 1, 2).collect()}
    assert report == {"North": (Decimal("100.00"), Decimal("10.00"), None, None),
                      "South": (Decimal("58.50"), Decimal("-5.00"), Decimal("158.50"), Decimal("5.00"))}
    assert [r["region_name"] for r in jobs.sales_by_region(spark, database).collect()] == ["South"]
    # The folder itself, an unknown region and an unknown state change nothing.
    assert jobs.sales_by_region(spark, folder).count() == 2
    for state, region in ((1, 99), (99, 1)):
        assert all(r[1:3] == r[3:5] for r in jobs.territory_reassignment(spark, database, state, region).collect())


def test_generated_rows_are_appended(spark, scratch_dir):
    database = catalog.open_warehouse(spark, store_warehouse(spark, scratch_dir + "/wh"))
    orders = jobs.generate_orders(spark, database, cap=5)
    assert [r["order_id"] for r in orders.orderBy("order_date", "customer_id").collect()] == [f"ORD-{n:06d}" for n in range(4, 9)]
    stored = spark.table(f"{database}.wh_order")
    assert as_bag(stored.collect()) == as_bag(SOUND_ROWS["wh_order"] + orders.collect())
    every = jobs.generate_orders(spark, database, cap=None).orderBy("order_id").collect()
    assert [r["order_date"] for r in every] == sorted(r["order_date"] for r in every) and len(every) > 50
    lines = jobs.generate_order_lines(spark, database, k=2, cap=0).collect()
    assert spark.table(f"{database}.wh_order_product").count() == 4 + len(lines)
    assert min(r["order_product_id"] for r in lines) == 5 and len({r["order_product_id"] for r in lines}) == len(lines)


def test_representative_customers_fill_the_first_cities(spark):
    wh = make_warehouse(spark, {"wh_city": [(4, "y" * 99, 1)], "wh_segment": [(3, "Home Office")]})

    def new(customers, cap):
        return load.load_customer(wh["wh_segment"], wh["wh_city"], customers, cap).table

    first = new(wh["wh_customer"], 4)
    rows = first.where("customer_id > 'CUST-000003'").orderBy("customer_id").collect()
    assert tuple(rows[0]) == ("CUST-000004", "Customer from Springfield - Consumer", 1, 1)
    assert [r["city_id"] for r in rows] == [1, 1, 1, 2]
    # Three segments in three cities; the fourth city's name is too long.
    assert new(first, 20).count() == new(first, None).count() == 3 + 9
