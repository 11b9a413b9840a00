"""CSV round trips, typed loads with rejects, and day-partitioned landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercato.schemas import CUSTOMERS, ORDERS
from mercato.sources.csv import read_csv, write_csv
from mercato.sources.ingest import land_drops, land_partitioned, read_landed
from mercato.sources.raw_store import RawStore

from .builders import frame, ts


def _odd_customers(spark):
    # Made-up customer rows with quoting, line breaks, spaces, Unicode, NULL and empty text.
    t = ts("2024-01-01 02:00:00")
    return frame(
        spark,
        "raw_customers",
        [
            ("c1", "u1", "01001", ' São "Paulo", SP ', " sp", t),
            ("c2", None, "", "line\r\nbreak\rhere\n", "\tRJ", t),
            ("c3", "u3", None, "emoji 😀", "", t),
        ],
    )


def test_csv_round_trip_is_exact(spark, tmp_path):
    df = _odd_customers(spark).select(*CUSTOMERS.columns)
    write_csv(df.repartition(2), str(tmp_path / "c"))
    back = read_csv(spark, str(tmp_path / "c"), CUSTOMERS, multiline=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_typed_load_keeps_rejects_apart(spark, tmp_path):
    t1, t2 = ts("2024-01-01 02:00:00"), ts("2024-01-02 02:00:00")
    raw = frame(
        spark,
        "raw_orders",
        [
            ("o1", "c1", "shipped", "2023-12-30 10:00:00", None, None, None, None, t1),
            ("o2", "c2", "created", "not-a-date", None, None, None, None, t1),
            ("o3", "c3", "created", "", None, None, None, None, t2),
            ("o1", "c1", "delivered", "2023-12-30T10:00:00", None, None, "2024-01-01 09:00:00", None, t2),
        ],
    )
    land_drops(raw, ORDERS, str(tmp_path / "landing"))
    store = RawStore(spark, str(tmp_path / "store"))
    store.load(str(tmp_path / "landing"))
    accepted = sorted((r["order_id"], r["order_status"], r["loaded_at"]) for r in store.read("raw_orders").collect())
    assert accepted == [("o1", "delivered", t2), ("o1", "shipped", t1)]
    rejected = {r["order_id"]: (r["order_purchase_timestamp"], r["loaded_at"]) for r in store.rejected("raw_orders").collect()}
    assert rejected == {"o2": ("not-a-date", t1), "o3": ("", t2)}
    counts = {r["loaded_at"]: (r["accepted_rows"], r["rejected_rows"], r["total_rows"]) for r in store.load_log().collect()}
    assert counts == {t1: (1, 1, 1), t2: (1, 1, 2)}


def test_landing_a_day_again_replaces_only_that_day(spark, tmp_path):
    raw = _odd_customers(spark)
    root = str(tmp_path / "landed")
    two_days = raw.withColumn("load_date", F.lit("2024-01-01").cast("date")).unionByName(
        raw.withColumn("load_date", F.lit("2024-01-02").cast("date"))
    )
    land_partitioned(two_days, CUSTOMERS, root)
    land_partitioned(raw.limit(1), CUSTOMERS, root, dt.date(2024, 1, 2))
    back = read_landed(spark, CUSTOMERS, root)
    per_day = {r["load_date"]: r["n"] for r in back.groupBy("load_date").agg(F.count("*").alias("n")).collect()}
    assert per_day == {dt.date(2024, 1, 1): 3, dt.date(2024, 1, 2): 1}
