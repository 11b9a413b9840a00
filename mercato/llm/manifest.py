"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs.

Rows are leaves, in groups that each form a tree; the groups' roots form a
last tree.  A node hashes its children's digests and is labelled with the
interval of leaf ranks that it covers, so no node stores links.  Whether one
node lies below another is whether its interval lies within the other's, and
a node's siblings are what its parent's interval holds besides its own.

Trees are built upwards, and proofs handed downwards, one level at a time.
The nodes of a level have intervals of one width, so a node finds its parent
by dividing its first rank by that width: an equi-join with few rows for each
key, however large a group is.  Each level is a fraction of the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.joins import join_dimension
from mercato.operators.ranking import global_position
from mercato.plans.store import computed_once

#: One step up: the digests of the siblings before and after the node.
STEP = "array<struct<before: string, after: string>>"


def digest_of(*values: Column) -> Column:
    """SHA-256 over the values, each with its length in bytes so that no two rows write the same; ``-`` is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node.digest), "")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes (tree, size, lo, hi, digest, children) of each level, leaves first.

    ``leaves`` has tree, size (leaves of the tree), lo, hi and digest.
    """
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        # A tree whose nodes were joined into one grows no further.
        below = levels[-1].where(F.col("size") > width)
        width *= fanout
        lo = F.col("lo") - F.col("lo") % width
        parents = below.groupBy("tree", "size", lo.alias("first")).agg(
            F.max("hi").alias("hi"), F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children")
        )
        levels.append(computed_once(parents.select(
            "tree", "size", F.col("first").alias("lo"), "hi", F.sha2(_joined(F.col("children")), 256).alias("digest"), "children"
        ), "manifest-level"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, top): the one node of each tree that covers all its leaves."""
    whole = [nodes.where("lo = 0 AND hi = size").select("tree", F.col("digest").alias("top")) for nodes in levels]
    found = whole[0]
    for nodes in whole[1:]:
        found = found.unionByName(nodes)
    return found


def _with_paths(levels: list[DataFrame], fanout: int) -> DataFrame:
    """The leaves with path: the steps from each to the top of its tree."""
    above = levels[-1].withColumn("path", F.array().cast(STEP))
    for level in reversed(range(len(levels) - 1)):
        width = fanout ** (level + 1)
        nodes = levels[level].withColumn("bucket", F.floor(F.col("lo") / width))
        parents = above.select(
            F.col("tree").alias("in_tree"), F.floor(F.col("lo") / width).alias("in_bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"),
            F.col("children").alias("held"), F.col("path").alias("onward"),
        )
        within = (F.col("tree") == F.col("in_tree")) & (F.col("bucket") == F.col("in_bucket")) & (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to"))
        before = _joined(F.filter("held", lambda node: node.hi <= F.col("lo")))
        after = _joined(F.filter("held", lambda node: node.lo >= F.col("hi")))
        path = F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), F.col("onward"))
        attached = nodes.join(parents, within, "left")
        above = attached.select(*levels[level].columns, F.when(F.col("in_tree").isNull(), F.array().cast(STEP)).otherwise(path).alias("path"))
    return above


def prove(rows: DataFrame, leaf: str, tree: str, order: str, fanout: int = 3) -> DataFrame:
    """``rows`` with subroot (the digest of the row's tree), root (of all trees) and proof.

    ``leaf`` holds a row's digest, ``tree`` the group it belongs to and
    ``order`` its place there.  Null groups and places are ones of their own
    and come first; rows with equal places follow each other by digest.  Runs of
    ``fanout`` neighbours share a parent; a run of one does so too, unless it
    is the whole tree.  Without rows there is no manifest and no result.
    Columns of ``rows`` named as the new ones give way to them.
    """
    new = {"subroot", "root", "proof"}
    kept = F.struct(*(F.col(c) for c in rows.columns if c.lower() not in new)).alias("row")
    named = computed_once(rows.select(kept, F.col(leaf).alias("digest"), F.col(tree).alias("tree_name"), F.col(order).alias("place")), "manifest-rows")
    placed = global_position(named, [F.col("tree_name").asc_nulls_first(), F.col("place").asc_nulls_first(), F.col("digest")])
    placed = placed.withColumn("tree_key", F.coalesce(F.concat(F.lit("="), F.col("tree_name").cast("string")), F.lit("")))
    # Trees follow each other in the order by name, so the position of the first leaf numbers them.
    trees = placed.groupBy("tree_key").agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    placed = join_dimension(placed, computed_once(trees, "manifest-trees"), "tree_key")
    lo = F.col("position") - F.col("tree")
    leaves = computed_once(placed.select("tree", "size", lo.alias("lo"), (lo + 1).alias("hi"), "digest", "row"), "manifest-leaves")
    lower = _levels(leaves, fanout)

    subroots = global_position(_tops(lower), [F.col("tree")]).checkpoint()
    lo = F.col("position") - 1
    upper = _levels(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).alias("size"), lo.alias("lo"), F.col("position").alias("hi"),
                                    F.col("top").alias("digest"), F.col("tree").alias("lower_tree")), fanout)
    top = _tops(upper).first()
    rest = _with_paths(upper, fanout).select(F.col("lower_tree").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("rest"))
    proved = join_dimension(_with_paths(lower, fanout), computed_once(rest, "manifest-trees"), "tree")
    return proved.select("row.*", "subroot", F.lit(top.top if top else None).cast("string").alias("root"), F.concat("path", "rest").alias("proof"))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 over the digests of all siblings in a proof, from the leaf upwards and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to; the row is unchanged if it is the manifest's."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))
