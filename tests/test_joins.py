"""Broadcasts happen only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato.operators.joins import broadcast_if_small, join_dimension, merged_if_large, row_count_at_most
from mercato.plans.store import computed_once


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(5).withColumnRenamed("id", "k")
        assert row_count_at_most(small, 5) and not row_count_at_most(small, 4)
        joined = big.join(broadcast_if_small(small, 10), "k")
        assert "BroadcastHashJoin" in _plan(joined)
        not_marked = big.join(broadcast_if_small(big.select("k"), 10), "k")
        assert "BroadcastHashJoin" not in _plan(not_marked)
        assert joined.count() == 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_large_dimension_joins_alike(spark):
    facts = spark.range(100).selectExpr("id", "if(id < 60, 0, id) as k")  # one key holds most rows
    names = spark.range(90).selectExpr("id as k", "concat('n', id) as name")
    rows = lambda df: sorted((r.id, r.name or "") for r in df.collect())
    assert rows(join_dimension(facts, names, "k", max_rows=5)) == rows(join_dimension(facts, names, "k"))


def test_a_large_dimension_is_never_broadcast(spark):
    # By its columns Spark takes the repeated rows for a few bytes, far below its own broadcast limit.
    facts = spark.range(100).selectExpr("id", "id % 7 as k")
    names = spark.range(3).selectExpr("explode(sequence(id * 30, id * 30 + 29)) as k").selectExpr("k", "concat('n', k) as name")
    assert "BroadcastHashJoin" not in _plan(join_dimension(facts, names, "k", max_rows=5))


def test_large_stored_changes_are_not_broadcast(spark):
    stored = computed_once(spark.range(100).withColumn("v", F.lit(1)), "changes")
    target = computed_once(spark.range(50, 1_000), "target")
    for how, found in (("left_semi", 50), ("left_anti", 900)):
        for most, broadcast in ((100, True), (99, False)):
            joined = target.join(merged_if_large(stored, most).select("id"), "id", how)
            assert ("BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()) == broadcast
            assert joined.count() == found
