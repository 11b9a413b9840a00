"""Near-duplicate texts by SimHash, with candidates found by the pigeonring principle.

A text's fingerprint has 64 bits; bit i is the majority of bit i over the
hashes of all word shingles.  Fingerprints that differ in at most d bits are
linked.  Cut into d + 1 segments in a ring, two linked fingerprints have a
segment from which every run of k segments differs in at most k * d / (d + 1)
bits.  The first segment of such a run is thus equal, and the second differs
in one bit at most, so one of its halves is equal too.  Segment and half are
the join key; the longer runs are checked before the full distance.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm import text as tx
from mercato.operators.graph import connected_components

BITS = 64


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The fingerprint of a text; words have no ASCII white space, and A-Z count as a-z.

    A text with fewer words than a shingle is one shingle; without words it has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        part = hashes[a : a + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of ``distance`` + 1 segments of nearly equal length."""
    cuts = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _bits(value: Column, first: int, n: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << n) - 1)) if n < BITS else value


def _keys(value: Column, distance: int) -> Column:
    """The join keys of a fingerprint: each segment with each half of the next."""
    segments = _segments(distance)
    keys = []
    for i, segment in enumerate(segments):
        first, n = segments[(i + 1) % len(segments)]
        for j, half in enumerate(((first, n // 2), (first + n // 2, n - n // 2))):
            keys.append(F.struct(F.lit(2 * i + j).alias("place"), _bits(value, *segment).alias("segment"), _bits(value, *half).alias("half")))
    return F.array(*keys)


def _ring_allows(a: Column, b: Column, place: Column, distance: int) -> Column:
    """Whether every run of segments from the key's stays within its share of the distance."""
    segments = _segments(distance)
    differing = [F.bit_count(_bits(a.bitwiseXOR(b), *s)) for s in segments]
    allowed = F.lit(False)
    for i in range(len(segments)):
        run, within = F.lit(0), F.shiftright(place, 1) == i
        for k in range(1, len(segments) + 1):
            run = run + differing[(i + k - 1) % len(segments)]
            within = within & (run <= k * distance // (distance + 1))
        allowed = allowed | within
    return allowed


def link_fingerprints(fingerprints: DataFrame, distance: int, crowd: int = 64) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits of each other.

    Where a key has more than ``crowd`` fingerprints, their pairs would grow
    with the square of the crowd.  Such a crowd links in another exact way,
    through values between two fingerprints: those within half the distance
    of a fingerprint are listed, and fingerprints that list the same one are
    linked to the smallest of them.
    """
    own = fingerprints.select("fingerprint").distinct()
    if not distance:
        return own.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    keyed = own.select("fingerprint", F.explode(_keys(F.col("fingerprint"), distance)).alias("key"))
    keyed = keyed.select("fingerprint", "key.*")
    key = ["place", "segment", "half"]
    shared = keyed.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
    keyed = keyed.join(shared, key).checkpoint()
    few = keyed.where(F.col("members") <= crowd)
    left, right = few.withColumnRenamed("fingerprint", "a"), few.select(*key, F.col("fingerprint").alias("b"))
    a, b = F.col("a"), F.col("b")
    pairs = left.join(right, key).where((a < b) & _ring_allows(a, b, F.col("place"), distance))
    pairs = pairs.where(F.bit_count(a.bitwiseXOR(b)) <= distance).select("a", "b")
    crowded = keyed.where(F.col("members") > crowd).select("fingerprint").distinct()
    return pairs.unionByName(_link_crowd(crowded, distance)).distinct()


def _link_crowd(crowded: DataFrame, distance: int) -> DataFrame:
    """Links through shared values; an odd distance is met by listing once more on one side."""
    flips = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) - (1 << BITS if i == BITS - 1 else 0)).cast("long") for i in range(BITS)))
    near = crowded.select("fingerprint", F.col("fingerprint").alias("value"))
    step = lambda rows: rows.select("fingerprint", F.explode(flips).alias("flip"), "value").select(
        "fingerprint", F.col("value").bitwiseXOR(F.col("flip")).alias("value")
    ).distinct()
    for _ in range(distance // 2):
        near = step(near)
    if distance % 2:
        far = step(near).withColumnRenamed("fingerprint", "a")
        least = near.groupBy("value").agg(F.min("fingerprint").alias("b"))
        within = near.join(least, "value").select(F.col("fingerprint").alias("a"), "b")
        return far.join(least, "value").select("a", "b").unionByName(within)
    least = near.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return near.join(least, "value").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b")


def near_duplicates(
    documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """One row for each document: its id, fingerprint (long), group (long) and component_id.

    Documents are in one group if links of at most ``distance`` bits lead from
    one to the other; component_id is the smallest id in it, null if all are
    null.  Null and empty texts have fingerprint 0.  Repeated rows stay.
    """
    shown = documents.select(F.col(id).alias("__id"), F.col(text).cast("string").alias("text"))

    def compute(texts: pa.Array) -> list[np.ndarray]:
        return [np.array([fingerprint(x, shingle) for x in texts.to_pylist()], np.uint64).view(np.int64)]

    prints = tx.with_text_columns(shown, "text", "fingerprint long", compute).checkpoint()
    groups = connected_components(link_fingerprints(prints, distance), "a", "b")
    distinct = prints.groupBy("fingerprint").agg(F.min("__id").alias("least"))
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    ).checkpoint()
    smallest = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "group").select("fingerprint", "group", "component_id")
    return prints.join(named, "fingerprint").select(F.col("__id").alias(id), "fingerprint", "group", "component_id")


def keep_first(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: the one with the smallest id."""
    found = near_duplicates(documents, id, text, shingle, distance)
    first = found.where(F.col(id).eqNullSafe(F.col("component_id"))).groupBy(id, "group", "component_id")
    first = first.agg(F.count("*").alias("rows"), F.min("fingerprint").alias("fingerprint")).checkpoint()
    # An id may come twice, repeated or with another text; only such ids need a look at their texts.
    several = first.groupBy(id).agg(F.sum("rows").alias("rows")).where("rows > 1").select(id)
    alone = first.join(several, first[id].eqNullSafe(several[id]), "left_anti").select(F.col(id).alias("__id"))
    kept = documents.join(alone, documents[id].eqNullSafe(alone["__id"]), "left_semi")
    unclear = documents.join(several.withColumnRenamed(id, "__id"), F.col(id).eqNullSafe(F.col("__id")), "left_semi")
    again = tx.with_text_columns(
        unclear, text, "__fingerprint long",
        lambda texts: [np.array([fingerprint(x, shingle) for x in texts.to_pylist()], np.uint64).view(np.int64)], keep_text=True,
    )
    chosen = first.select(F.col(id).alias("__id"), F.col("fingerprint").alias("__first"))
    again = again.join(chosen, F.col(id).eqNullSafe(F.col("__id")) & (F.col("__fingerprint") == F.col("__first")), "left_semi")
    return kept.unionByName(again.dropDuplicates([id, "__fingerprint"]).select(*documents.columns))
