"""Documents packed into sequences of a fixed length, shortest pack first.

A document's tokens are cut into full sequences and a remainder.  Only the
number of remainders of each length matters for packing: going from the
longest length to the shortest, all pieces of a length go to the packs that
are shortest so far and still have room, else into new ones.  Packs filled
alike are one pattern with a count, so this takes a moment on the driver for
any corpus.  Pieces then find their place by their rank among those of their
length.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm import text as tx
from mercato.llm.arrays import mapped, store
from mercato.plans.store import run_folder

#: How the tokenizer divides a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space, as the pattern knows it, that are too long for its look ahead.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

#: The bit from which on a row's number holds the task that wrote it, as monotonically_increasing_id gives it.
_TASK = 33


class Tokenizer:
    """A byte-level BPE from a rank file's content; the end-of-text marker gets the next free id."""

    def __init__(self, ranks: bytes):
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.marker = len(known)
        self.texts = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        self.gaps = tiktoken.Encoding("gaps", pat_str=r"\s+", mergeable_ranks=known, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text of any length."""
        ids = []
        for i, part in enumerate(text.split(END_OF_TEXT)):
            if i:
                ids.append(self.marker)
            ids += self._encode(part)
        return ids

    def _encode(self, text: str) -> list[int]:
        ids, done = [], 0
        for gap in _LONG_GAP.finditer(text) if len(text) >= 10_000 else ():
            # The pattern leaves a gap's last character to the word after it.
            end = gap.end() - (gap.end() < len(text))
            ids += self.texts.encode_ordinary(text[done : gap.start()])
            ids += self.gaps.encode_ordinary(text[gap.start() : end])
            done = end
        return ids + self.texts.encode_ordinary(text[done:]) if done else self.texts.encode_ordinary(text)


@lru_cache(maxsize=1)
def tokenizer(ranks: bytes) -> Tokenizer:
    """The tokenizer, built once for each Python worker."""
    return Tokenizer(ranks)


def tokenize(documents: DataFrame, ranks: bytes, id: str = "doc_id", text: str = "text", length: int = 1024, end: int = 0) -> DataFrame:
    """A row for each piece: id, start, length, ids (its tokens) and doc_tokens; all but the last piece are full.

    Each document is closed by the token ``end``, which is all that a null
    or empty text has.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def compute(texts: pa.Array) -> list:
        encoding = tokenizer(shared.value)
        ids = [np.array([*encoding.encode(text or ""), end], np.int32) for text in texts.to_pylist()]
        sizes = np.array([len(x) for x in ids], np.int64)
        bounds = np.append(0, np.cumsum(-(-sizes // length)))
        # Cut every ``length`` tokens from each text's first one.
        piece = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
        cuts = np.append(np.repeat(np.cumsum(sizes) - sizes, np.diff(bounds)) + piece * length, sizes.sum())
        pieces = pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(np.concatenate(ids)))
        return [sizes, pa.ListArray.from_arrays(bounds.astype(np.int32), pieces)]

    rows = documents.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    rows = tx.with_text_columns(rows, "text", "doc_tokens long, pieces array<array<int>>", compute)
    pieces = rows.select("id", "doc_tokens", F.posexplode("pieces").alias("piece", "ids"))
    start = F.col("piece").cast("long") * length
    return pieces.select(F.col("id").alias(id), start.alias("start"), F.size("ids").cast("long").alias("length"), "ids", "doc_tokens")


def patterns(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs as (lengths in order, how many packs): all pieces, shortest pack first."""
    packs: dict[int, Counter] = {0: Counter()}  # by tokens so far
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            used = min((u for u in packs if u and u + size <= length and packs[u]), default=0)
            if not used:
                packs.setdefault(size, Counter())[(size,)] += left
                break
            filled, n = next(iter(packs[used].items()))
            moved = min(n, left)
            packs[used][filled] -= moved
            if not packs[used][filled]:
                del packs[used][filled]
            packs.setdefault(used + size, Counter())[(*filled, size)] += moved
            left -= moved
    return [(filled, n) for used in sorted(packs) for filled, n in packs[used].items()]


def _places(packed: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, sequence of the first rank, offset) for each place in each pattern."""
    ranks, sequence, rows = Counter(), 0, []
    for filled, n in packed:
        offset = 0
        for size in filled:
            rows.append((size, ranks[size], ranks[size] + n, sequence, offset))
            ranks[size] += n
            offset += size
        sequence += n
    return rows


def pack(documents: DataFrame, ranks: bytes, id: str = "doc_id", text: str = "text", length: int = 1024, end: int = 0) -> DataFrame:
    """The pieces of ``tokenize`` with sequence_id and offset; sequences have no gaps and at most ``length`` tokens.

    A sequence's tokens are the ids of its pieces in order of offset.
    Repeated documents are packed each time.  There are at most about three
    patterns for each length, so the table of places is small for any corpus.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "pieces")
    tokenized = tokenize(documents, ranks, id, text, length, end)
    tokenized.withColumns({"hash": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}).write.parquet(folder)
    stored = spark.read.parquet(folder)
    # Places are found without the tokens, which stay where they are.
    pieces = stored.select("row", F.col(id).alias("id"), "start", "length", "hash", "doc_tokens")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    # Ranks are counted within parts of about 50,000 pieces, which keeps a frequent length in many tasks.
    parts = sum(counts.values()) // 50_000 + 16
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "start", "hash"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = sizes.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "start", "hash", "doc_tokens"))
    ranked = pieces.withColumn("own", own).join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("own") - 1)
    places = spark.createDataFrame(_places(patterns(counts, length)), "size long, low long, high long, first long, offset long")
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    placed = placed.select("row", (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")
    return _with_places(stored, placed, f"{folder}-places").select(id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def _with_places(stored: DataFrame, placed: DataFrame, folder: str) -> DataFrame:
    """``stored`` with the sequence_id and offset that ``placed`` has for each row, without a shuffle of ``stored``.

    A row's number has the task that wrote it in its high bits and counts on
    from 0 in the others, so each task's places are an array in a shared folder.
    """

    def gather(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows["row"].to_numpy())
        places = np.stack([rows[c].to_numpy()[order] for c in ("sequence_id", "offset")], axis=1)
        return pa.table({"task": [rows["row"][0].as_py() >> _TASK], "location": [store(folder, places)]})

    tasks = placed.groupBy(F.shiftright("row", _TASK).alias("task")).applyInArrow(gather, "task long, location string")
    shared = stored.sparkSession.sparkContext.broadcast({r.task: r.location for r in tasks.collect()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = {}
        for batch in batches:
            rows = batch.column("row").to_numpy()
            places = np.empty((len(rows), 2), np.int64)
            for task in np.unique(rows >> _TASK).tolist():
                if task not in opened:
                    opened = {task: mapped(shared.value[task], np.int64).reshape(-1, 2)}
                own = rows >> _TASK == task
                places[own] = opened[task][rows[own] & ((1 << _TASK) - 1)]
            new = [pa.array(np.ascontiguousarray(x)) for x in places.T]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "sequence_id", "offset"])

    fields = [T.StructField(c, T.LongType()) for c in ("sequence_id", "offset")]
    return stored.mapInArrow(place, T.StructType([*stored.schema.fields, *fields]))
