"""Keyed updates (every outcome), restricted deletes and the load laws."""

import pytest
from pyspark.sql import functions as F

from shelfspark.plans import load
from shelfspark.plans import full_load as full
from shelfspark.plans import feed
from shelfspark.sources.warehouse import feed_path, read_feed, read_warehouse


@pytest.fixture(scope="module")
def wh(spark, odd_dir):
    return read_warehouse(spark, odd_dir)


def status(r):
    return r.status_message, r.rows_changed


def test_dimension_steps_are_idempotent(spark, wh, odd_dir):
    staging = feed.staged(read_feed(spark, feed_path(odd_dir)))
    once = load.load_region(staging, wh["wh_region"]).table.cache()
    twice = load.load_region(staging, once).table
    assert twice.count() == once.count()
    assert once.select("region_id").distinct().count() == once.count()
    base_max = wh["wh_region"].agg(F.max("region_id")).first()[0]
    new_ids = [r[0] for r in once.join(wh["wh_region"], "region_id", "left_anti").select("region_id").collect()]
    assert all(i > base_max for i in new_ids)


def _load(spark, odd_dir, root, wh_tables=None):
    return {r["metric"]: r["value"] for r in full.full_load(
        spark, read_feed(spark, feed_path(odd_dir)), wh_tables or read_warehouse(spark, odd_dir),
        root).collect()}


def test_full_load_laws(spark, odd_dir, scratch_dir):
    metrics = _load(spark, odd_dir, scratch_dir)
    assert metrics["valid_records"] + metrics["invalid_records"] == read_feed(spark, feed_path(odd_dir)).count()
    loaded = read_warehouse(spark, scratch_dir)
    # A second run of the same feed over the new warehouse adds no dimension or product rows.
    second = f"{scratch_dir}-again"
    _load(spark, odd_dir, second, loaded)
    again = read_warehouse(spark, second)
    for n in ("wh_region", "wh_category", "wh_sub_category", "wh_product"):
        assert again[n].count() == loaded[n].count(), n


def test_full_load_restart_equals_uninterrupted(spark, odd_dir, scratch_dir, monkeypatch):
    straight = f"{scratch_dir}/straight"
    _load(spark, odd_dir, straight)
    stopped = f"{scratch_dir}/stopped"
    real = load.generate_order_lines

    def stop(*a, **k):
        raise RuntimeError("stopped for the test")
    monkeypatch.setattr(load, "generate_order_lines", stop)
    with pytest.raises(RuntimeError):
        _load(spark, odd_dir, stopped)
    monkeypatch.setattr(load, "generate_order_lines", real)
    _load(spark, odd_dir, stopped)
    a, b = read_warehouse(spark, straight), read_warehouse(spark, stopped)
    for n in a:
        x, y = a[n], b[n]
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, n
