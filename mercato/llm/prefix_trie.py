"""All common beginnings of conversations, as the nodes of a trie.

Sorted by their turns, conversations with a common beginning are neighbours,
and the trie is known from the number of turns that each neighbour shares with
the one before.  Taking these links from the deepest to the shallowest, a
union-find structure joins neighbouring runs of conversations; each join is a
node where the trie branches, and what a run had in common above it is a chain
of nodes without branches.

Every partition of the sorted conversations builds its forest alone.  Only
beginnings that reach over a partition's edge are unfinished: at most the turns
that its first and last conversation share with their neighbours.  Their
figures are sums and minimums, so equal beginnings from different partitions
are merged by a grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.joins import join_dimension
from mercato.plans.store import computed_once, shared_root

#: Bytes of a turn's digest.
TURN = 16
NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("read_tokens", pa.int64()), ("kept_tokens", pa.int64()), ("ends", pa.string()), ("parent_conv_id", pa.int64()), ("open", pa.string()),
    ("open_parent", pa.string()), ("part", pa.int64()),
])
PARENT, OPEN_PARENT = NODES.names.index("parent_conv_id"), NODES.names.index("open_parent")
NODES_DDL = (
    "conv_id long, depth long, n_convs long, n_children long, n_leaves long, read_tokens long, kept_tokens long, "
    "ends string, parent_conv_id long, open string, open_parent string, part long"
)


def word_count(text: Column) -> Column:
    """Words without ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns, words): each conversation's turns as digests in a row, and their word counts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN)
    known = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", digest.alias("digest"), word_count(text).alias("words")).alias("turn"))
    if conversations is not None:
        known = known.unionByName(conversations.where(F.col("conv_id").isNotNull()).select("conv_id"), allowMissingColumns=True)
    ordered = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform("turns", lambda t: t.digest), "")).alias("turns"),
        F.transform("turns", lambda t: t.words).alias("words"),
    )


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of turns with which both begin."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return (int(differ[0]) if len(differ) else n) // TURN


def _beginnings(turns: bytes, most: int) -> list[str]:
    """A name for the first 0 to ``most`` turns each."""
    digest, names = hashlib.sha256(), []
    for depth in range(most + 1):
        names.append(digest.hexdigest())
        digest.update(turns[depth * TURN : (depth + 1) * TURN])
    return names


class Run:
    """Neighbouring sequences that have ``low`` - 1 turns in common; nodes from ``low`` down are finished."""

    __slots__ = ("conv", "kept", "last", "leaves", "low", "members", "new", "pending", "read")

    def __init__(self, at: int, conv: int, members: int, length: int):
        self.last, self.conv, self.members, self.low = at, conv, members, length + 1
        self.leaves = self.new = self.read = self.kept = 0
        self.pending: list[int] = []


class Edge(NamedTuple):
    """What a partition's first or last sequence shares with its neighbour in the next partition."""

    turns: int
    names: list[str]


def forest(paths: list[bytes], words: list, convs: list[int], members: list[int], ends: list[str], left: int, right: int, part: int) -> list[tuple]:
    """The nodes of sorted, different sequences, as rows of ``NODES``.

    ``left`` and ``right`` are the turns shared with the sequence before the
    first and after the last; -1 where there is none.
    """
    first, last = Edge(left, _beginnings(paths[0], left)), Edge(right, _beginnings(paths[-1], right))
    lengths = [len(p) // TURN for p in paths]
    runs = [Run(i, convs[i], members[i], lengths[i]) for i in range(len(paths))]
    top = list(range(len(paths)))
    rows: list[list] = []

    def finish(i: int, depth: int) -> None:
        """Write the nodes of the run that begins with sequence i, down to ``depth``."""
        run = runs[i]
        for d in range(run.low - 1, depth - 1, -1):
            begun = i > 0 or d > first.turns
            n_words = words[i][d - 1] if d else 0
            if not run.pending and not (run.last == len(paths) - 1 and last.turns == d):
                run.leaves = 1
            run.read += run.members * n_words
            run.kept += n_words if begun else 0
            name = None
            if not begun:
                name = first.names[d]
            elif run.last == len(paths) - 1 and d <= last.turns:
                name = last.names[d]
            for child in run.pending:
                rows[child][PARENT], rows[child][OPEN_PARENT] = (None, name) if name else (run.conv, None)
            run.pending = [len(rows)]
            rows.append([run.conv, d, run.members, run.new, run.leaves, run.read, run.kept, ends[i] if d == lengths[i] else None, None, name, None, part])
            run.new = int(begun)
        run.low = min(run.low, depth)

    def find(i: int) -> int:
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    common = np.array([shared_turns(a, b) for a, b in zip(paths, paths[1:], strict=False)], np.int64)
    for link in np.argsort(-common, kind="stable").tolist():
        depth, a, b = int(common[link]), find(link), link + 1
        finish(a, depth + 1)
        finish(b, depth + 1)
        run, other = runs[a], runs[b]
        top[b], run.last, run.conv = a, other.last, min(run.conv, other.conv)
        for name in ("members", "leaves", "new", "read", "kept"):
            setattr(run, name, getattr(run, name) + getattr(other, name))
        run.pending += other.pending
        runs[b] = None
    finish(0, 0)
    return rows


def _forests(shared: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, words, convs, members, ends, part = [], [], [], [], [], 0
        for batch in batches:
            part = batch.column("part")[0].as_py() if len(batch) else part
            for path, count, conv in zip(*(batch.column(c).to_pylist() for c in ("turns", "words", "conv_id")), strict=True):
                if paths and paths[-1] == path:
                    members[-1] += 1
                    ends[-1].append(str(conv))
                else:
                    for column, value in ((paths, path), (words, count), (convs, conv), (members, 1), (ends, [str(conv)])):
                        column.append(value)
        if paths:
            rows = forest(paths, words, convs, members, [",".join(e) for e in ends], *shared[part], part)
            for a in range(0, len(rows), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[a : a + (1 << 16)], strict=True), NODES, strict=True)], schema=NODES)

    return run


def _shared_at_edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition, the turns that its first and last sequence share with their neighbours outside."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("before").to_pylist(), batch.column("first").to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array([-1 if a is None else shared_turns(a, b) for a, b in pairs], pa.int64())], ["part", "shared"])

    edges = ordered.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    # One row for each partition.
    pairs = edges.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("before"))
    found = sorted(map(tuple, pairs.mapInArrow(compare, "part long, shared long").collect()))
    return {part: (left, found[i + 1][1] if i + 1 < len(found) else -1) for i, (part, left) in enumerate(found)}


def _hashed_ends(unfinished: DataFrame) -> DataFrame:
    """(open, ends_sha256): the ids from all partitions hashed in order, a piece at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("open").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if key != name:
                    done += [(name, digest.hexdigest())] if digest else []
                    name, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["open", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], ["open", "ends_sha256"])

    pieces = unfinished.where(F.col("ends").isNotNull()).select("open", "part", "ends")
    return pieces.repartition("open").sortWithinPartitions("open", "part").select("open", "ends").mapInArrow(run, "open string, ends_sha256 string")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, a null one first, and equal numbers by content;
    null roles and texts count as empty, and rows without a conversation are
    left out.  ``conv_id`` is a whole number; ``conversations`` may name ones without turns.  A node
    has the smallest conversation that begins so, its depth in turns, its
    parent's conversation, the number of conversations, children and leaves,
    the words that need not be read again when conversations share their
    beginnings, and a digest of the conversations that end there.  A
    conversation is held as 24 bytes for each turn.  Without conversations
    there is no node.
    """
    shared_root(turns.sparkSession)
    ordered = sequences(turns, conversations).orderBy("turns", "conv_id").withColumn("part", F.spark_partition_id().cast("long")).checkpoint()
    nodes = computed_once(ordered.mapInArrow(_forests(_shared_at_edges(ordered)), NODES_DDL), "trie")
    unfinished = nodes.where(F.col("open").isNotNull())
    sums = ("n_convs", "n_children", "n_leaves", "read_tokens", "kept_tokens")
    merged = unfinished.groupBy("open", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("open_parent").alias("open_parent"), *(F.sum(c).alias(c) for c in sums))
    merged = merged.join(_hashed_ends(unfinished), "open", "left").withColumn("parent_conv_id", F.lit(None).cast("long"))
    merged = computed_once(merged, "trie-merged")
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "open_parent"]
    finished = nodes.where(F.col("open").isNull()).select(*columns, F.sha2("ends", 256).alias("ends_sha256"))
    parents = merged.select(F.col("open").alias("open_parent"), F.col("conv_id").alias("merged_parent"))
    found = join_dimension(finished.unionByName(merged.select(*columns, "ends_sha256")), parents, "open_parent")
    return found.select(
        "conv_id", "depth", F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("read_tokens") - F.col("kept_tokens")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
