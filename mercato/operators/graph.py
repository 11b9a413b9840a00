"""Connected components of any graph, and orders grouped by shared reviews.

``connected_components`` replaces the links of a graph, step by step, by
links to ever smaller nodes, until each node is linked to the smallest one of
its component alone.  Every round halves long chains, so a chain of a
thousand nodes needs about ten rounds, and no number of rounds is set.  A
round is grouped minimums (combined before the shuffle) and equi-joins, which
Spark can split where a node has very many links.  The links are checkpointed
to the shared folder after each round, so the lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """(node, target) with the smallest target of each node."""
    return links.groupBy("node").agg(F.min("target").alias("least"))


def _round(links: DataFrame) -> DataFrame:
    """Links node > target, after each node's neighbours were linked to the smallest of them."""
    both = links.unionByName(links.select(F.col("target").alias("node"), F.col("node").alias("target")))
    least = _to_smallest(both).select("node", F.least("node", "least").alias("least"))
    larger = both.join(least, "node").where("target > node").select(F.col("target").alias("node"), F.col("least").alias("target"))
    larger = larger.distinct()
    least = _to_smallest(larger)
    others = larger.join(least, "node").where("target > least").select(F.col("target").alias("node"), F.col("least").alias("target"))
    return others.unionByName(least.select("node", F.col("least").alias("target"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges``: the smallest node that it reaches.

    Columns ``a`` and ``b`` hold the two ends, of one orderable type; links
    with a null end say nothing and are left out.
    """
    from mercato.plans.store import shared_root

    shared_root(edges.sparkSession)
    ends = edges.select(F.col(a).alias("node"), F.col(b).alias("target")).dropna().distinct().checkpoint()
    links = ends.where("node <> target").select(F.greatest("node", "target").alias("node"), F.least("node", "target").alias("target"))
    before = None
    while True:
        links = _round(links).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "target").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = ends.select("node").unionByName(ends.select(F.col("target").alias("node"))).distinct()
    return nodes.join(links, "node", "left").select("node", F.coalesce("target", "node").alias("component"))


def connected_orders(links: DataFrame) -> DataFrame:
    """Per order in ``links`` (review_id, order_id): the smallest order_id of its component.

    Each order is linked to the smallest order of each of its reviews, which
    connects the same orders as all pairs would.
    """
    least = links.groupBy("review_id").agg(F.min("order_id").alias("least_order"))
    edges = links.join(least, "review_id")
    return connected_components(edges, "order_id", "least_order").select(F.col("node").alias("order_id"), F.col("component").alias("label"))


def review_order_groups(stg_order_reviews: DataFrame) -> DataFrame:
    """Orders in groups of at least two orders sharing reviews, with group id and size."""
    links = stg_order_reviews.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
    labels = connected_orders(links).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("order_id", F.col("label").alias("group_id"), "group_size")
    )
