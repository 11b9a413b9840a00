"""Strict parsing of raw text and the delivery flags."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions.metrics import calendar_days, is_late
from mercato.functions.parsing import fits, parse_integer, parse_money, parse_timestamp


def test_parse_timestamp(spark):
    rows = [
        ("2022-02-03 10:00:00", dt.datetime(2022, 2, 3, 10)),
        (" 2022-02-03T10:00:00 ", dt.datetime(2022, 2, 3, 10)),
        ("2022-02-30 10:00:00", None),
        ("not-a-date", None),
        ("", None),
        ("2022-02-03", None),
        ("\t2022-02-03 10:00:00", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows] + [(None,)], "s string")
    got = df.select("s", parse_timestamp("s").alias("t"), fits("s", parse_timestamp("s")).alias("ok")).collect()
    expected = {r[0]: r[1] for r in rows}
    for row in got:
        if row["s"] is None:
            assert row["t"] is None and row["ok"]
        else:
            assert row["t"] == expected[row["s"]], row["s"]
            assert row["ok"] == (expected[row["s"]] is not None)


def test_parse_numbers(spark):
    df = spark.createDataFrame(
        [("4.0",), (" 5",), ("4.5",), ("-4.5",), ("12,50",), ("",), ("2.005",), ("123456789.00",), ("1e3",)],
        "s string",
    )
    got = {r["s"]: (r["i"], r["m"]) for r in df.select("s", parse_integer("s").alias("i"), parse_money("s").alias("m")).collect()}
    assert got["4.0"] == (4, Decimal("4.00"))
    assert got[" 5"] == (5, Decimal("5.00"))
    assert got["4.5"] == (5, Decimal("4.50"))
    assert got["-4.5"] == (-5, Decimal("-4.50"))
    assert got["12,50"] == (None, None)
    assert got[""] == (None, None)
    assert got["2.005"] == (2, Decimal("2.01"))
    assert got["123456789.00"][1] is None
    assert got["1e3"] == (None, None)


def test_calendar_days_and_lateness(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 2, 1), dt.datetime(2018, 1, 2, 0))],
        "a timestamp_ntz, b timestamp_ntz, e timestamp_ntz",
    )
    row = df.select(calendar_days("a", "b").alias("d"), is_late("b", "e").alias("late"),
                    is_late(F.lit(None).cast("timestamp_ntz"), "e").alias("none")).first()
    assert row["d"] == 1
    assert row["late"] is True
    assert row["none"] is False
