"""The one-pass replay equals running the incremental refresh once per load day."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mercato.operators.incremental import refresh_fct_orders
from mercato.operators.replay import replay_order_fact
from mercato.operators.staging import stg_customers, stg_order_items, stg_orders
from mercato.plans.facts import first_load_day
from mercato.plans.models import Models
from mercato.plans.store import TableStore

from .builders import history_tables
from .conftest import normalise


def _day_by_day(spark, tables, folder):
    days = sorted(
        {r["d"] for df in tables.values() for r in df.select(F.to_date("loaded_at").alias("d")).collect()}
    )
    store = TableStore(spark, folder)
    for d in days:
        upto = {
            n: df.where(F.to_date("loaded_at") <= F.lit(d)) for n, df in tables.items()
        }
        refresh_fct_orders(store, Models(upto).line_details)
    return store.current()


def _replayed(tables):
    four = {n: tables[n] for n in ("raw_orders", "raw_order_items", "raw_customers", "raw_payments")}
    return replay_order_fact(
        stg_orders(tables["raw_orders"]),
        stg_order_items(tables["raw_order_items"], keep_loaded_at=True),
        stg_customers(tables["raw_customers"], keep_loaded_at=True),
        first_load_day(four),
    )


def test_replay_equals_daily_runs(spark, tmp_path):
    tables = history_tables(spark)
    expected = _day_by_day(spark, tables, str(tmp_path / "fact"))
    got = _replayed(tables)
    assert normalise(got.collect()) == normalise(expected.select(*got.columns).collect())


def test_replay_continues_from_a_stored_target(spark, tmp_path):
    tables = history_tables(spark)
    expected = _day_by_day(spark, tables, str(tmp_path / "fact"))
    # Run the first two days literally, then replay the rest from that target.
    first_two = {n: df.where(F.to_date("loaded_at") <= F.lit("2024-01-02")) for n, df in tables.items()}
    start = _day_by_day(spark, first_two, str(tmp_path / "start"))
    import datetime as dt

    got = replay_order_fact(
        stg_orders(tables["raw_orders"]),
        stg_order_items(tables["raw_order_items"], keep_loaded_at=True),
        stg_customers(tables["raw_customers"], keep_loaded_at=True),
        dt.date(2024, 1, 3),
        target=start,
    )
    assert normalise(got.collect()) == normalise(expected.select(*got.columns).collect())


def test_replay_differs_from_a_full_build(spark):
    tables = history_tables(spark)
    full = {r["order_id"]: r for r in Models(tables).fct_orders.collect()}
    replay = {r["order_id"]: r for r in _replayed(tables).collect()}
    # The line added to o1 on day 4 is missed by the daily runs.
    assert replay["o1"]["total_items"] == 2
    assert full["o1"]["total_items"] == 6
    assert os.environ["TEST_DATA_DIR"]


def test_line_fact_replay_equals_daily_runs(spark, tmp_path):
    from mercato.operators.incremental import refresh_fct_order_items
    from mercato.operators.replay import replay_line_fact

    tables = history_tables(spark)
    days = sorted(
        {r["d"] for df in tables.values() for r in df.select(F.to_date("loaded_at").alias("d")).collect()}
    )
    store = TableStore(spark, str(tmp_path / "lines"))
    for d in days:
        upto = {n: df.where(F.to_date("loaded_at") <= F.lit(d)) for n, df in tables.items()}
        refresh_fct_order_items(store, Models(upto).line_details)
    expected = store.current()
    four = {n: tables[n] for n in ("raw_orders", "raw_order_items", "raw_customers", "raw_payments")}
    got = replay_line_fact(
        stg_orders(tables["raw_orders"]),
        stg_order_items(tables["raw_order_items"], keep_loaded_at=True),
        stg_customers(tables["raw_customers"], keep_loaded_at=True),
        first_load_day(four),
    )
    assert normalise(got.collect()) == normalise(expected.select(*got.columns).collect())
