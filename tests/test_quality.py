"""Each check passes on clean rows and reports the violating ones."""

from __future__ import annotations

from mercato.operators import quality
from mercato.operators.staging import stg_orders
from mercato.plans.jobs import quality_tables
from mercato.plans.models import Models
from mercato.schemas import ORDERS
from mercato.sources.raw import typed_rows

from .builders import edge_fixture, frame, ts


def test_row_checks(spark):
    df = spark.createDataFrame(
        [("a", 1, True, 3), ("a", -2, True, None), (None, 0, False, None), ("b", None, True, 1)],
        "k string, v int, flag boolean, days int",
    )
    assert quality.not_null(df, "k").count() == 1
    assert {tuple(r) for r in quality.unique(df, "k").collect()} == {("a", 2)}
    assert quality.non_negative(df, "v").count() == 1
    assert quality.required_when(df, "days", "flag").count() == 1
    assert {tuple(r) for r in quality.accepted_values(df, "k", ["a"]).collect()} == {("b", 1)}
    combo = quality.unique_combination(df.select("k", "flag"), ["k", "flag"])
    assert {tuple(r) for r in combo.collect()} == {("a", True, 2)}
    parent = spark.createDataFrame([("a",)], "key string")
    assert {r["k"] for r in quality.relationships(df, "k", parent, "key").collect()} == {"b"}


def test_suite_on_edge_fixture(spark):
    # Six declared checks fail on the made-up edge fixture, one violation each.
    m = Models(edge_fixture(spark))
    report = quality.run_checks(quality_tables(m), quality.declared_checks())
    rows = report.collect()
    assert len(rows) == 59
    failed = {(r["table_name"], r["check_name"], r["column_name"]): r["failures"] for r in rows if not r["passed"]}
    assert failed == {
        ("raw_orders", "accepted_values", "order_status"): 1,
        ("fct_orders", "not_null", "customer_unique_id"): 1,
        ("fct_orders", "not_null", "order_purchased_at"): 1,
        ("fct_orders", "non_negative", "order_revenue"): 1,
        ("fct_order_items", "relationships", "product_id"): 1,
        ("fct_order_items", "relationships", "seller_id"): 1,
    }


def test_raw_and_staged_keys_are_counted_from_one_shuffle(spark, tmp_path):
    rows = [("o1", "c1", "shipped", "2024-01-01 10:00:00", None, None, None, None, ts("2024-01-02 02:00:00"))] * 2
    typed_rows(frame(spark, "raw_orders", rows), ORDERS).write.parquet(f"{tmp_path}/orders")
    raw = spark.read.parquet(f"{tmp_path}/orders")
    checks = [quality.Check(name, "unique", "order_id") for name in ("raw_orders", "stg_orders")]
    report = quality.run_checks({"raw_orders": raw, "stg_orders": stg_orders(raw)}, checks)
    assert [(r.failures, r.passed) for r in report.collect()] == [(1, False), (1, False)]
    assert "ReusedExchange" in report._jdf.queryExecution().executedPlan().toString()
