"""Loads and streams that lose, repeat or change nothing; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.functions.parsing import parse_money, parse_timestamp
from mercato.operators.audits import changed_orders
from mercato.operators.graph import connected_components
from mercato.operators.incremental import refresh_dim_customers
from mercato.operators.reports import orders_with_state
from mercato.plans import jobs
from mercato.plans.models import Models
from mercato.plans.pipeline import DailyJob
from mercato.plans.store import TableStore, read_if_written
from mercato.schemas import ALL_TABLES, CUSTOMERS, ORDER_ITEMS, ORDERS
from mercato.sources.ingest import land_drops
from mercato.sources.raw import typed_rows
from mercato.sources.raw_store import LOAD, RawStore
from mercato.streaming import jobs as streams
from mercato.streaming.jobs import daily_order_counts, dedup_order_items, ingest_new_files, land_stream_files, overdue_orders
from tests.builders import frame, history_tables, ts
from tests.conftest import data_dir


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([((i * 617) % 1009, ((i + 1) * 617) % 1009) for i in range(1000)], "a long, b long")
    found = connected_components(links, "a", "b")
    assert found.count() == 1001 and found.select("component").distinct().count() == 1


def test_values_that_end_in_a_line_break_do_not_parse(spark):
    row = spark.range(1).select(parse_money(F.lit("12.50\n")).alias("m"), parse_timestamp(F.lit("2024-01-01 10:00:00\n")).alias("t")).first()
    assert (row.m, row.t) == (None, None)


def test_text_comes_through_a_load_unchanged_and_is_logged(spark, tmp_path):
    t, landing = ts("2024-01-01 02:00:00"), str(tmp_path / "landing")
    rows = [("c1", "\\N", "01001", "two\nlines", "SP", t), ("c2", None, "", "a,b", "RJ", t)]
    land_drops(frame(spark, "raw_customers", rows), CUSTOMERS, landing)
    store = RawStore(spark, str(tmp_path / "store"))
    assert store.load(landing) and not store.load(landing)
    again = RawStore(spark, str(tmp_path / "store"))
    assert not again.load(landing)
    assert sorted(map(tuple, again.read("raw_customers").collect())) == rows
    assert list(map(tuple, again.load_log().collect())) == [("raw_customers", t, 2, 0, 2)]


def test_a_failed_load_shows_no_rows_and_can_be_repeated(spark, tmp_path, monkeypatch):
    rows = [(f"c{i}", "p", "01001", "natal", "RN", ts(f"2024-01-0{i} 02:00:00")) for i in (1, 2)]
    landing, store = str(tmp_path / "landing"), RawStore(spark, str(tmp_path / "store"))
    land_drops(frame(spark, "raw_customers", rows), CUSTOMERS, landing)
    with monkeypatch.context() as broken:
        broken.setattr(RawStore, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load(landing)
    assert RawStore(spark, store.root).read("raw_customers").count() == 0
    store.load(landing)
    assert sorted(map(tuple, store.read("raw_customers").collect())) == rows
    assert [(r.accepted_rows, r.total_rows) for r in store.load_log().orderBy("loaded_at").collect()] == [(1, 1), (1, 2)]


def test_late_files_add_rows_and_files_delivered_anew_replace_theirs(spark, tmp_path):
    one, two = ts("2024-01-01 02:00:00"), ts("2024-01-02 02:00:00")
    customers = lambda t, *ids: frame(spark, "raw_customers", [(i, "p", None, None, None, t) for i in ids]).coalesce(1)
    landing, store = tmp_path / "landing", RawStore(spark, str(tmp_path / "store"))
    ids = lambda: sorted(r[0] for r in RawStore(spark, store.root).read("raw_customers").select("customer_id").collect())

    def arrives(rows):
        land_drops(rows, CUSTOMERS, str(landing))
        store.load(str(landing))
        return ids()

    assert arrives(customers(one, "a", "b").union(customers(two, "c"))) == ["a", "b", "c"]
    assert arrives(customers(two, "d")) == ["a", "b", "c", "d"]  # a second file under a known stamp
    folder = next((landing / "raw_customers").glob("loaded_at=2024-01-01*"))
    for file in folder.iterdir():
        os.rename(file, tmp_path / file.name)
    assert arrives(customers(one, "b", "e")) == ["b", "c", "d", "e"]  # the first drop, delivered anew
    file = next(f for f in folder.glob("*.csv"))
    crc = folder / f".{file.name}.crc"
    os.rename(crc, tmp_path / crc.name)
    file.write_text(file.read_text().replace("e,p", "longer,p"))
    store.load(str(landing))
    assert ids() == ["b", "c", "d", "longer"]
    assert {r.loaded_at: (r.accepted_rows, r.total_rows) for r in store.load_log().collect()} == {one: (2, 4), two: (2, 4)}


def _same_facts(job, tables):
    models = Models(tables)
    for fact, expected in ((job.orders_fact, models.fct_orders), (job.lines_fact, models.fct_order_items)):
        assert sorted(map(str, fact.current().collect())) == sorted(map(str, expected.select(*fact.current().columns).collect()))


@pytest.mark.parametrize(("day", "by_files"), [(1, True), (2, False), (3, True), (4, False)])
def test_a_load_taken_back_and_loaded_again(spark, tmp_path, monkeypatch, day, by_files):
    tables = history_tables(spark)
    job = DailyJob(spark, str(tmp_path / "landing"), str(tmp_path / "store"))
    if by_files:
        for spec in ALL_TABLES:
            land_drops(tables[spec.name], spec, job.landing)
        job.load(until=dt.date(2024, 1, 4))
    else:
        job.store.add(tables)
    job.refresh_facts(job.models(), full_refresh=True)
    faulty, stamp = dt.date(2024, 1, day), F.lit(f"2024-01-0{day}").cast("date")
    with monkeypatch.context() as broken:
        broken.setattr(RawStore, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job.retract(faulty)  # stopped after the facts and before the raw tables
    job.retract(faulty)
    rest = {name: df.where(F.to_date("loaded_at") != stamp) for name, df in tables.items()}
    _same_facts(job, rest)
    assert job.store.row_counts() == {s.name: typed_rows(rest[s.name], s).count() for s in ALL_TABLES}
    job.retract(faulty)
    if by_files:
        job.load(on=faulty)
    else:
        job.store.add({name: df.where(F.to_date("loaded_at") == stamp) for name, df in tables.items()})
    job.refresh_facts(job.models(), full_refresh=True)
    _same_facts(job, tables)


def test_a_corrected_file_replaces_its_day_only(spark, tmp_path):
    tables = history_tables(spark)
    job = DailyJob(spark, str(tmp_path / "landing"), str(tmp_path / "store"))
    job.store.add(tables)
    job.refresh_facts(job.models(), full_refresh=True)
    items, second = tables["raw_order_items"], F.to_date("loaded_at") == F.lit("2024-01-02").cast("date")
    corrected = items.where(second & (F.col("order_item_id") == "1")).withColumn("freight_value", F.lit("0.00"))
    land_drops(corrected, ORDER_ITEMS, job.landing)
    for _ in range(2):
        job.replace(dt.date(2024, 1, 2))
        _same_facts(job, tables | {"raw_order_items": items.where(~second).unionByName(corrected)})


def test_persons_follow_each_load_and_unchanged_ones_are_not_reported(spark, tmp_path):
    tables = history_tables(spark)
    dimension = TableStore(spark, str(tmp_path / "persons"), month_of="first_order_at")
    rows = lambda df, *names: {r.customer_unique_id: tuple(r[n] for n in names) for r in df.collect()}
    stored: dict = {}
    for day in range(1, 5):
        loaded = F.to_date("loaded_at")
        on = F.lit(f"2024-01-0{day}").cast("date")
        raw, new = ({n: df.where(c) for n, df in tables.items()} for c in (loaded <= on, loaded == on))
        changes = refresh_dim_customers(dimension, raw, new)
        columns = [c for c in changes.columns if c != "change"]
        expected = rows(Models(raw).dim_customers, *columns)
        assert rows(dimension.current(), *columns) == expected
        kinds = {id: "changed" if id in stored else "added" for id, row in expected.items() if stored.get(id) != row}
        assert {id: c for id, (c,) in rows(changes, "change").items()} == kinds
        assert refresh_dim_customers(dimension, raw, new).count() == 0
        stored = expected
    # Taking the last load back again restores the state before it.
    raw = {n: df.where(F.to_date("loaded_at") < on) for n, df in tables.items()}
    refresh_dim_customers(dimension, raw, new)
    assert rows(dimension.current(), *columns) == rows(Models(raw).dim_customers, *columns)


def test_overdue_orders_are_reported_once_also_after_a_restart(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    order = lambda id, status, estimate, delivered, loaded: (id, "c", status, "2024-01-01 10:00:00", None, None, delivered, estimate, ts(loaded))
    loads = [
        [order("late", "shipped", "2024-01-02 00:00:00", None, "2024-01-01 02:00:00"), order("moved", "b", "2024-01-02 00:00:00", None, "2024-01-01 02:00:00"),
         order("kept", "shipped", "2024-01-03 00:00:00", None, "2024-01-01 02:00:00"), order("open", "shipped", None, None, "2024-01-01 02:00:00")],
        [order("moved", "a", "2024-02-10 00:00:00", None, "2024-01-01 03:00:00"), order("bad", "x", "never", None, "2024-01-02 00:00:00"),
         order("kept", "delivered", "2024-01-03 00:00:00", "2024-01-02 09:00:00", "2024-01-02 10:00:00")],
        [order("late", "delivered", "2024-01-02 00:00:00", "2024-01-05 09:00:00", "2024-01-05 10:00:00")],
        [order("moved", None, "2024-01-02 00:00:00", None, "2024-02-11 00:00:00"), order("moved", "c", None, None, "2024-02-11 00:00:00")],
    ]
    seen = []
    for rows in loads:
        land_stream_files(frame(spark, "raw_orders", rows), ORDERS, source)
        seen.append(sorted((r.order_id, str(r.reported_at), str(r.estimated_delivery_at), r.order_status) for r in overdue_orders(spark, source, work).collect()))
    late = ("late", "2024-01-02 10:00:00", "2024-01-02 00:00:00", "shipped")
    assert seen == [[], [late], [late], [late, ("moved", "2024-02-11 00:00:00", "2024-02-10 00:00:00", "c")]]


def test_merged_files_hold_the_same_rows(spark, tmp_path):
    tables = history_tables(spark)
    store = RawStore(spark, str(tmp_path / "store"))
    store.add(tables, by=LOAD)

    def rows():
        reader = RawStore(spark, store.root)
        return [{name: sorted(map(str, read(name).collect())) for name in reader.specs} for read in (reader.read, reader.rejected)]

    files = lambda: {n: store.files(n).count() for n in store.specs}
    before, many = rows(), files()  # of orders, one month's accepted lines and one that did not fit
    assert many["raw_orders"] >= 3 and store.compact()
    assert rows() == before and files()["raw_orders"] == 2 and all(n <= many[t] for t, n in files().items())
    assert not store.compact() and rows() == before
    assert len(list((tmp_path / "store" / "raw_orders").glob("*/period=*"))) == 1  # superseded files are gone


def test_changed_orders_are_those_whose_rows_differ(spark):
    rows = lambda *r: spark.createDataFrame(r, "order_id string, order_revenue decimal(21,2), total_items long")
    one, two = Decimal("1.00"), Decimal("2.00")
    before = rows(("same", one, 1), ("twice", one, 1), ("more", None, 1))
    after = rows(("same", one, 1), ("twice", one, 1), ("twice", one, 1), ("more", two, 2), ("new", one, 1))
    assert sorted(map(tuple, changed_orders(before, after).collect())) == [
        ("more", "changed", None, two, 1, 2), ("new", "added", None, one, 0, 1), ("twice", "changed", one, two, 1, 2),
    ]


def test_a_new_file_with_an_old_time_is_loaded_once(spark, tmp_path):
    landing, rows = str(tmp_path / "landing"), []
    for i, days_old in enumerate((0, 30)):
        t = ts(f"2024-01-0{i + 1} 02:00:00")
        land_drops(frame(spark, "raw_order_items", [(f"o{i}", "1", "p", "s", None, "1.00", "0.00", t)]), ORDER_ITEMS, landing)
        for folder, _, names in os.walk(f"{landing}/raw_order_items/loaded_at={t}"):
            for name in names:
                os.utime(os.path.join(folder, name), (time.time() - days_old * 86400,) * 2)
        loaded = ingest_new_files(spark, f"{landing}/raw_order_items", ORDER_ITEMS, str(tmp_path / "table"), str(tmp_path / "progress"))
        rows.append(loaded.count())
    assert rows == [1, 2]


def test_lines_without_a_whole_key_are_never_repeats(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    for day in (1, 2):
        t = ts(f"2024-01-0{day} 02:00:00")
        lines = [(order, "1", "p", "s", None, f"{day}.00", "0.00", t) for order in ("o", None, None)]
        land_stream_files(frame(spark, "raw_order_items", lines), ORDER_ITEMS, source)
        found = dedup_order_items(spark, source, work)
    assert sorted((r.order_id or "", int(r.price)) for r in found.collect()) == [("", 1), ("", 1), ("", 2), ("", 2), ("o", 1)]


def test_a_replayed_micro_batch_counts_late_orders_once(spark, tmp_path, monkeypatch):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    order = lambda id, loaded: (id, "c", "shipped", "2024-01-01 10:00:00", None, None, None, None, ts(loaded))
    rows = [order("on time", "2024-01-04 23:00:00"), order("late", "2024-01-05 00:00:00")]
    land_stream_files(frame(spark, "raw_orders", rows), ORDERS, source)
    with monkeypatch.context() as broken:
        broken.setattr(TableStore, "commit", lambda *_, **__: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            daily_order_counts(spark, source, work)
    assert [r.order_rows for r in daily_order_counts(spark, source, work).collect()] == [1]
    assert [(r.batch_id, r.late_rows) for r in spark.read.parquet(f"{work}/late_rows").collect()] == [(0, 1)]


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"no table")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        read_if_written(spark, str(tmp_path / "broken")).count()


def test_backfilled_and_repaired_days_can_run_again(spark, tmp_path):
    tables = history_tables(spark)
    for spec in ALL_TABLES:
        land_drops(tables[spec.name], spec, str(tmp_path / "landing"))
    job = DailyJob(spark, str(tmp_path / "landing"), str(tmp_path / "store"))
    days = sorted({r[0] for r in tables["raw_orders"].select(F.to_date("loaded_at")).collect()})
    loaded = job.backfill(days[-1])
    assert job.run(days[-1], strict=False).row_counts == loaded
    before = sorted(map(str, job.orders_fact.current().collect()))
    report = job.run(days[-1], strict=False, full_refresh=True)
    assert report.row_counts == loaded and len(job.orders_fact.current().collect()) >= len(before)
    checks = spark.read.parquet(str(tmp_path / "store" / "reports" / "checks"))
    failed = checks.where(~F.col("passed")).groupBy("run_id").agg(F.count_distinct("seq").alias("n"))
    assert report.failed_checks in {r.n for r in failed.collect()} | {0}


def test_rows_of_several_tables_share_a_stream_without_being_encoded(spark):
    rows = [("o1", None, ' "shipped"\n', "", None, None, None, None, dt.datetime(2024, 1, 1))]
    table = spark.createDataFrame(rows, ORDERS.text_schema(with_stamp=True))
    opened = streams._open_envelope(streams._envelope(table, ORDERS), ORDERS)
    assert opened.columns == table.columns and [tuple(r) for r in opened.collect()] == rows
    assert "json" not in opened._jdf.queryExecution().analyzed().toString()


def test_a_backfill_joins_the_lines_of_both_facts_once(spark, tmp_path, monkeypatch):
    job = DailyJob(spark, str(tmp_path / "landing"), str(tmp_path / "store"))
    job.store.add(history_tables(spark))
    plans, commit = [], TableStore.commit

    def watched(store, rows, note=None):
        if "/facts/" in store.path:
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return commit(store, rows, note)

    monkeypatch.setattr(TableStore, "commit", watched)
    job.build_history("all loads")
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)


def test_delta_is_computed_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"), month_of="at")
    make = lambda ids: spark.createDataFrame([(i, dt.datetime(2024, 1 + i % 3, 1)) for i in ids], "id long, at timestamp_ntz")
    store.commit(make(range(6)))
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    delta = make([1, 7]).mapInArrow(count, "id long, at timestamp_ntz")
    store.merge(delta, ["id"])
    assert store.current().count() == 7 and seen.value == 2


def test_delivery_quantiles_have_the_right_ranks(spark):
    root = data_dir("sf0.001")
    orders = orders_with_state(jobs.fct_orders(spark, root), jobs.dim_customers(spark, root))
    delivered = orders.where("is_delivered and days_to_deliver_actual is not null")
    days: dict = {}
    for r in delivered.select("customer_state", "days_to_deliver_actual").collect():
        days.setdefault(r[0], []).append(r[1])
    found = jobs.approx_delivery_quantiles_by_state(spark, root).collect()
    assert {r.customer_state: r.delivered for r in found} == {s: len(v) for s, v in days.items()}
    for r in found:
        own = days[r.customer_state]
        for value, share in ((r.p50_days, 0.5), (r.p90_days, 0.9)):
            assert sum(x < value for x in own) <= share * len(own) + 1 and sum(x <= value for x in own) >= share * len(own) - 1


def test_each_person_with_orders_has_one_segment(spark):
    root = data_dir("sf0.001")
    people = {r[0] for r in jobs.customer_orders(spark, root).where("lifetime_order_count >= 1").select("customer_unique_id").collect()} - {None}
    found = jobs.customer_segments_clustering(spark, root).collect()
    assert len(found) == len(people) and {r.customer_unique_id for r in found} == people
    assert all(r.segment is not None for r in found)


def test_a_large_month_is_landed_in_files_that_tasks_can_share(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "FILE_ROWS", 2)
    lines = [(f"o{i}", "1", "p1", f"s{i % 2}", None, "1.50", "0.00", ts("2024-01-01 02:00:00")) for i in range(5)]
    land_stream_files(frame(spark, "raw_order_items", lines), ORDER_ITEMS, f"{tmp_path}/waiting")
    waiting = spark.read.parquet(f"{tmp_path}/waiting/raw_order_items")
    assert len(waiting.inputFiles()) == 3
    land_stream_files(waiting, ORDER_ITEMS, f"{tmp_path}/source", by_month=True)
    totals = streams.seller_running_totals(spark, f"{tmp_path}/source", f"{tmp_path}/job")
    assert {(r.seller_id, r.lines, str(r.product_revenue)) for r in totals.collect()} == {("s0", 3, "4.50"), ("s1", 2, "3.00")}


def test_a_load_parses_each_field_once(spark, tmp_path):
    orders = frame(spark, "raw_orders", [("o1", "c1", "shipped", "2024-01-01T10:00:00", "no date", None, None, None, ts("2024-01-02 02:00:00"))])
    parsed = RawStore(spark, str(tmp_path))._parsed("raw_orders", orders)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 5  # one for each of its times
    row = parsed.first()
    assert row.order_purchase_timestamp == dt.datetime(2024, 1, 1, 10)
    assert not row.fits and row._line.order_approved_at == "no date"


def test_drops_and_stored_tables_are_compressed(spark, tmp_path):
    orders = frame(spark, "raw_orders", [("o1", "c1", "shipped", "2024-01-01 10:00:00", None, None, None, None, ts("2024-01-02 02:00:00"))])
    land_drops(orders, ORDERS, f"{tmp_path}/landing", "gzip")
    store = RawStore(spark, f"{tmp_path}/store", [ORDERS])
    store.load(f"{tmp_path}/landing")
    fact = TableStore(spark, f"{tmp_path}/fact")
    fact.commit(store.read("raw_orders"))
    endings = [rows.inputFiles()[0].partition(".")[2] for rows in (spark.read.text(f"{tmp_path}/landing/raw_orders"), store.read("raw_orders"), fact.current())]
    assert endings[0].endswith("csv.gz") and all("zstd" in e for e in endings[1:])
    assert fact.current().first().order_id == "o1"
