"""Products bought together: exact pair support, safe for very large orders.

Pairs are counted by a self-join of (order, product) on the order.  A plain
self-join puts all pairs of one order in one task, so an order holding a
large share of all lines would stall a single task with a quadratic pair
count.  Here an order with more than ``block_size`` products is split into
``B = ceil(k / block_size)`` hash buckets of its products, every product row
is replicated to the B bucket pairs it takes part in, and each bucket pair
(lo, hi) joins in its own task.  Every unordered product pair of the order
meets in exactly one bucket pair, so counts stay exact while the work of a
huge order spreads over B (B + 1) / 2 tasks.  Small orders have B = 1 and
behave as a plain self-join.  Products in fewer than ``min_support`` orders
cannot be in a reported pair and are dropped first (a-priori pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_pairs(stg_order_items: DataFrame, min_support: int = 3, block_size: int = 256) -> DataFrame:
    """Unordered product pairs (product_a < product_b) sharing at least ``min_support`` orders."""
    baskets = (
        stg_order_items.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    orders_per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = orders_per_product.where(F.col("orders") >= min_support).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k"))
    buckets = F.greatest(F.ceil(F.col("_k") / F.lit(block_size)), F.lit(1)).cast("int")
    tagged = (
        kept.join(sizes, "order_id")
        .withColumn("_b", buckets)
        .withColumn("_i", F.pmod(F.xxhash64("product_id"), F.col("_b")).cast("int"))
    )
    replicated = tagged.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_b") - 1))).select(
        "order_id",
        F.least("_i", "_j").alias("_lo"),
        F.greatest("_i", "_j").alias("_hi"),
        "_i",
        "product_id",
    )
    left = replicated.select(
        "order_id", "_lo", "_hi", F.col("_i").alias("_ia"), F.col("product_id").alias("product_a")
    )
    right = replicated.select(
        "order_id", "_lo", "_hi", F.col("_i").alias("_ib"), F.col("product_id").alias("product_b")
    )
    same_block = ((F.col("_ia") == F.col("_lo")) & (F.col("_ib") == F.col("_hi"))) | (
        (F.col("_ia") == F.col("_hi")) & (F.col("_ib") == F.col("_lo"))
    )
    pairs = (
        left.join(right, ["order_id", "_lo", "_hi"])
        .where((F.col("product_a") < F.col("product_b")) & same_block)
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_support)
    )
    counts_a = orders_per_product.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    counts_b = orders_per_product.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return pairs.join(counts_a, "product_a").join(counts_b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b"
    )
