"""Keyed upserts, stored versions and watermarks."""

from __future__ import annotations

import datetime as dt

from mercato.operators.incremental import high_water_mark, new_line_details, new_rows, upsert
from mercato.plans.models import Models
from mercato.plans.store import TableStore

from .builders import history_tables, ts
from .conftest import normalise

SCHEMA = "order_id string, order_item_id int, v int, loaded_at timestamp_ntz"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_replaces_inserts_and_keeps(spark):
    t = _df(spark, [("a", 1, 1, None), ("b", 1, 2, None), (None, 1, 3, None), ("c", None, 4, None)])
    d = _df(spark, [("a", 1, 10, None), ("a", 1, 11, None), ("d", 1, 5, None), (None, 1, 6, None), ("c", None, 7, None)])
    single = normalise(upsert(t, d, ["order_id"]).collect())
    assert single == normalise(
        [("b", 1, 2, None), (None, 1, 3, None), ("a", 1, 10, None), ("a", 1, 11, None),
         ("d", 1, 5, None), (None, 1, 6, None), ("c", None, 7, None)]
    )
    pair = normalise(upsert(t, d, ["order_id", "order_item_id"]).collect())
    # A key with a NULL part never matches, so ("c", NULL) and (NULL, 1) target rows stay.
    assert pair == normalise(
        [("b", 1, 2, None), (None, 1, 3, None), ("c", None, 4, None), ("a", 1, 10, None),
         ("a", 1, 11, None), ("d", 1, 5, None), (None, 1, 6, None), ("c", None, 7, None)]
    )


def test_upsert_laws(spark):
    t = _df(spark, [("a", 1, 1, None), ("b", 2, 2, None)])
    d = _df(spark, [("a", 1, 9, None), ("c", 3, 3, None)])
    once = upsert(t, d, ["order_id"])
    twice = upsert(once, d, ["order_id"])
    assert normalise(once.collect()) == normalise(twice.collect())
    assert normalise(upsert(t, d.limit(0), ["order_id"]).collect()) == normalise(t.collect())


def test_store_versions_and_watermark(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "fact"))
    assert store.current() is None
    assert high_water_mark(store.current()) == dt.datetime(1900, 1, 1)
    first = _df(spark, [("a", 1, 1, dt.datetime(2024, 1, 1, 2)), ("b", 1, 1, None)])
    assert store.commit(first) == 1
    assert high_water_mark(store.current()) == dt.datetime(2024, 1, 1, 2)
    # The next version reads the current one while it is written elsewhere.
    merged = upsert(store.current(), _df(spark, [("a", 1, 5, dt.datetime(2024, 1, 2, 2))]), ["order_id"])
    assert store.commit(merged) == 2
    assert sorted(r["v"] for r in store.current().collect()) == [1, 5]
    assert len(store.versions()) == 2
    empty = store.current().limit(0)
    assert high_water_mark(empty) == dt.datetime(1900, 1, 1)
    newer = new_rows(store.current(), dt.datetime(2024, 1, 1, 2))
    assert [r["order_id"] for r in newer.collect()] == ["a"]


def test_month_laid_out_merge_equals_a_full_upsert(spark, tmp_path):
    m = lambda d: dt.datetime(2024, d, 3, 10)
    schema = "order_id string, order_item_id int, v int, order_purchased_at timestamp_ntz"
    t = spark.createDataFrame(
        [("a", 1, 1, m(1)), ("b", 1, 2, m(2)), ("c", 1, 3, None), (None, 1, 4, m(3)), ("e", 1, 5, m(5))], schema
    )
    # "b" moves to another month, "c" leaves the NULL month, "d" is new, the NULL key never matches.
    d = spark.createDataFrame(
        [("b", 1, 20, m(4)), ("c", 1, 30, m(1)), ("d", 1, 40, None), (None, 1, 50, m(3))], schema
    )
    store = TableStore(spark, str(tmp_path / "laid_out"), month_of="order_purchased_at")
    store.commit(t)
    store.merge(d, ["order_id"])
    expected = upsert(t, d, ["order_id"])
    assert normalise(store.current().collect()) == normalise(expected.collect())
    # Months without a replaced key or new rows keep the previous version's folder.
    versions = store.versions()
    import json

    before, after = json.loads(versions[0]["parts_json"]), json.loads(versions[1]["parts_json"])
    assert after["2024-05-01"] == before["2024-05-01"]
    assert "2024-02-01" not in after and "2024-04-01" not in before
    assert after["2024-01-01"] != before["2024-01-01"]
    # An empty delta changes nothing.
    store.merge(d.limit(0), ["order_id"])
    assert normalise(store.current().collect()) == normalise(expected.collect())


def test_a_refresh_joins_only_the_new_orders(spark):
    m = Models(history_tables(spark))
    for mark in ("1900-01-01", "2024-01-01 02:00:00", "2024-01-02 02:00:00", "2024-01-04 02:00:00"):
        found = new_line_details(m.stg_order_items, m.stg_orders, m.stg_customers, ts(mark))
        assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
        assert normalise(found.collect()) == normalise(new_rows(m.line_details, ts(mark)).collect())
