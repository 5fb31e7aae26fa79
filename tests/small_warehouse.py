"""A warehouse of a few rows, made up for the tests."""

import datetime as dt
from decimal import Decimal

from shelfspark import model
from shelfspark.sources.warehouse import seed_country, write_warehouse

DAY = dt.date(2025, 3, 3)


def line(line_id, order, product, quantity=2, sales="100", profit="10"):
    return (line_id, order, product, quantity, None if sales is None else Decimal(sales), None if profit is None else Decimal(profit))


SOUND_ROWS = {
    "wh_region": [(1, "North"), (2, "South")],
    "wh_category": [(1, "Garden"), (2, "Office")],
    "wh_sub_category": [(1, "Tools", 1), (2, "Storage", 1), (3, "Storage", 2)],
    "wh_segment": [(1, "Consumer"), (2, "Corporate")],
    "wh_ship_mode": [(1, "Standard Class"), (2, "Same Day")],
    "wh_state": [(1, "Alder", 1, 1), (2, "Birch", 1, 2)],
    "wh_city": [(1, "Springfield", 1), (2, "Springfield", 2), (3, "Übertal", 2)],
    "wh_customer": [("CUST-000001", "Ann Alder", 1, 1), ("CUST-000002", "Bo's Boxes", 2, 2), ("CUST-000003", "Cy", 1, 3)],
    "wh_product": [("GAR-TL-00000001", "Shears", 1), ("GAR-ST-00000002", "Shed", 2), ("OFF-ST-00000003", "Shelf", 3)],
    "wh_order": [("ORD-000001", DAY, DAY, 1, "CUST-000001"), ("ORD-000002", DAY, None, 2, "CUST-000002"),
                 ("ORD-000003", DAY, DAY, 1, "CUST-000003")],
    "wh_order_product": [line(1, "ORD-000001", "GAR-TL-00000001"), line(2, "ORD-000001", "GAR-ST-00000002", sales="0", profit="0"),
                         line(3, "ORD-000002", "OFF-ST-00000003", sales="50.5", profit="-5"),
                         line(4, "ORD-000003", "GAR-TL-00000001", sales="8", profit="0")],
}


def make_warehouse(spark, more: dict | None = None):
    tables = {n: spark.createDataFrame(rows + (more or {}).get(n, []), model.TABLES[n].schema) for n, rows in SOUND_ROWS.items()}
    return {**tables, "wh_country": seed_country(spark)}


def store_warehouse(spark, folder, more: dict | None = None) -> str:
    wh = make_warehouse(spark, more)
    write_warehouse({n: wh[n] for n in model.STORED_TABLES}, folder)
    return folder
