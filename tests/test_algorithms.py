"""Basket pairs, connected components and global positions against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from mercato.operators.baskets import basket_pairs
from mercato.operators.graph import review_order_groups
from mercato.operators.ranking import global_position
from mercato.operators.sampling import sample_orders


def _brute_pairs(lines, min_support):
    baskets = defaultdict(set)
    for order, product in lines:
        if product is not None:
            baskets[order].add(product)
    per_product = Counter(p for items in baskets.values() for p in items)
    together = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            together[(a, b)] += 1
    return sorted(
        (a, b, n, per_product[a], per_product[b]) for (a, b), n in together.items() if n >= min_support
    )


def test_basket_pairs_with_a_huge_order(spark):
    rng = random.Random(3)
    lines = []
    for o in range(60):
        for _ in range(rng.randint(1, 4)):
            lines.append((f"o{o}", f"p{rng.randint(0, 9)}"))
    # one order holding many products, split into several hash blocks
    lines += [("big", f"p{i}") for i in range(12)] * 2
    lines += [("o1", None), ("o2", "p1"), ("o2", "p1")]
    df = spark.createDataFrame(
        [(o, 1, p, "s", None, None, None) for o, p in lines],
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_at timestamp_ntz, price decimal(10,2), freight_value decimal(10,2)",
    )
    got = sorted(tuple(r) for r in basket_pairs(df, min_support=3, block_size=3).collect())
    assert got == _brute_pairs(lines, 3)
    assert got == sorted(tuple(r) for r in basket_pairs(df, min_support=3).collect())


def _brute_components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_review = defaultdict(list)
    for review, order in links:
        by_review[review].append(order)
        find(order)
    for orders in by_review.values():
        for o in orders[1:]:
            a, b = find(orders[0]), find(o)
            if a != b:
                parent[a] = b
    groups = defaultdict(set)
    for o in parent:
        groups[find(o)].add(o)
    out = []
    for members in groups.values():
        if len(members) >= 2:
            out += [(o, min(members), len(members)) for o in members]
    return sorted(out)


def test_review_groups_follow_chains(spark):
    links = [("r1", "o1"), ("r1", "o2"), ("r2", "o2"), ("r2", "o3"), ("r3", "o3"), ("r3", "o4"),
             ("r4", "o9"), ("r5", "o7"), ("r5", "o8"), ("r5", "o8"), ("r6", "o5")]
    df = spark.createDataFrame(
        [(r, o, 5, None, None, None, None) for r, o in links] + [(None, "o6", 1, None, None, None, None)],
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_created_at timestamp_ntz, review_answered_at timestamp_ntz",
    )
    got = sorted(tuple(r) for r in review_order_groups(df).collect())
    assert got == _brute_components(links)


def test_global_position_matches_a_sort(spark):
    rng = random.Random(5)
    rows = [(f"k{i:03d}", rng.randint(0, 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    got = {r["k"]: r["pos"] for r in global_position(df, [F.col("v").desc(), F.col("k")], "pos").collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(ordered)}


def test_sample_keeps_whole_orders_and_is_stable(spark):
    rows = [(f"o{i}", j) for i in range(3000) for j in range(1, 3)]
    df = spark.createDataFrame(rows, "order_id string, order_item_id int")
    first = sample_orders(df, fraction=0.05)
    again = sample_orders(df, fraction=0.05)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    per_order = Counter(r["order_id"] for r in first.collect())
    assert set(per_order.values()) == {2}
    assert 100 <= len(per_order) <= 200
