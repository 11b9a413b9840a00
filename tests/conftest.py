"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_TABLES = (
    "raw_orders",
    "raw_customers",
    "raw_order_items",
    "raw_payments",
    "raw_reviews",
    "raw_products",
    "raw_sellers",
    "raw_category_names",
)


def data_dir(name: str) -> str:
    """A folder of the test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("mercato-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        text = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return ("time", text)
    return ("text", str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    got_cols = rel.columns
    idx = [got_cols.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str):
    cols = spark_df.columns
    left = normalise(tuple(r) for r in spark_df.collect())
    right = normalise(duck_rows(con, sql, cols))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    diff = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
