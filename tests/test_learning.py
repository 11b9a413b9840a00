"""What the models read: persons are computed once, and examples are spread over tasks."""

from __future__ import annotations

from mercato.operators.learning import customer_segments, spread
from mercato.plans.models import Models

from .builders import edge_fixture


def test_segments_compute_the_persons_once(spark):
    segments = customer_segments(Models(edge_fixture(spark)).customer_orders, k=2)
    assert "Aggregate" not in segments._jdf.queryExecution().optimizedPlan().toString()
    assert {r.customer_unique_id for r in segments.collect()} == {"u1", "u2", "u4"}


def test_examples_are_spread_over_as_many_partitions_as_they_need(spark):
    examples = spark.range(0, 1000, 1, 2)
    assert spread(examples, per_task=100).rdd.getNumPartitions() == 10
    assert spread(examples, per_task=1000).rdd.getNumPartitions() == 2
