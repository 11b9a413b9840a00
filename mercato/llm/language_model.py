"""Interpolated modified Kneser-Ney bigram model, counted and applied by Spark tasks.

Counting takes three shuffles, each of counts that a task has summed before:

1. Word hashes and their counts, divided by range of the hash.  A word's
   number is its place among all hashes in order.
2. Pairs of successive word numbers, divided by range so that each part gets
   about as many occurrences; a frequent word's pairs go to several parts.
3. What smoothing needs of each word: how many different words precede it,
   and how many follow it once, twice or more often.

Every part is stored as sorted arrays in the shared folder.  Tasks that score
texts map them into memory and look up sorted batches of words and pairs, so
a worker holds in memory only the pages it touches, and a bounded number of
open files, whatever the model's size.

An end token closes each text and also stands before the next one's first
word.  Words that the model has never seen share one type.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm import text as tx
from mercato.llm.arrays import Totals, mapped, pack, pack_sorted, store, total_by_key, unpack, unpack_sorted
from mercato.plans.store import run_folder

_END = np.uint64(1)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


@dataclass(frozen=True)
class BigramModel:
    """Where a model's arrays lie, and its few global figures.

    ``words`` has for each part of the vocabulary the locations of hashes,
    counts, numbers of different predecessors and discounts kept for unseen
    successors.  ``pairs`` has for each part of the pairs their keys and counts.
    """

    spaced: tuple[bytes, bytes]
    word_bounds: tuple[int, ...]
    first_ids: tuple[int, ...]
    words: tuple[tuple[str, ...], ...]
    pair_bounds: tuple[int, ...]
    pairs: tuple[tuple[str, str], ...]
    tokens: int
    types: int
    distinct_pairs: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_left: float = 1.0


def discounts(occurring: list[int]) -> tuple[float, ...]:
    """Chen and Goodman's discounts for counts 0, 1, 2 and 3 or more, from how many entries occur 1 to 4 times.

    Where a corpus is too small for the formula, the discount is at most the
    count and at least nothing.
    """
    n1, n2, n3, n4 = (max(float(x), 0.0) for x in occurring)
    y = n1 / (n1 + 2 * n2) if n1 + n2 else 0.5
    more = [k - (k + 1) * y * b / a if a else k * y for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return (0.0, *(min(max(d, 0.1), k - 0.05) for k, d in enumerate(more, 1)))


def _occurring(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _streams(texts: pa.Array, classes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' hashes, each text closed by the end token, and each text's first place."""
    w = tx.words(texts, classes, codes)
    ends = w.bounds[1:] + np.arange(len(w.bounds) - 1)
    tokens = np.empty(len(w.code) + len(ends), np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = w.code
    tokens[ends] = _END
    return tokens, np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends


def _before(ids: np.ndarray, end: int) -> np.ndarray:
    out = np.empty_like(ids)
    out[:1] = end
    out[1:] = ids[:-1]
    return out


def _divided(keys: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(part, from, to) for sorted keys; part i begins at ``bounds[i]``."""
    cut = np.append(np.searchsorted(keys, bounds), len(keys))
    yield from ((i, int(cut[i]), int(cut[i + 1])) for i in np.flatnonzero(np.diff(cut)))


#: What is stored of each word: hash, count, different predecessors, discounts left for unseen successors.
_KINDS = (np.uint64, np.uint64, np.uint64, np.float32)
#: Opens an array when it is needed; only so many stay open, however many parts a model has.
_open = lru_cache(maxsize=256)(mapped)


class Lookup:
    """A model's arrays as one worker sees them."""

    def __init__(self, model: BigramModel):
        self.model = model
        self.classes, self.codes = np.frombuffer(model.spaced[0], np.uint8), np.frombuffer(model.spaced[1], np.uint64)
        self.word_bounds = np.array(model.word_bounds, np.uint64)
        self.pair_bounds = np.array(model.pair_bounds, np.uint64)
        self.end = int(self.ids(np.array([_END]))[0])

    def ids(self, codes: np.ndarray, *columns: int) -> np.ndarray | list[np.ndarray]:
        """Each word's number, or -1; with ``columns``, the number and these stored values (0 if unknown)."""
        distinct, back = np.unique(codes, return_inverse=True)
        found = np.full(len(distinct), -1, np.int64)
        values = [np.zeros(len(distinct)) for _ in columns]
        for i, a, b in _divided(distinct, self.word_bounds):
            keys = _open(self.model.words[i][0], np.uint64)
            if not len(keys):
                continue
            at = np.minimum(np.searchsorted(keys, distinct[a:b]), len(keys) - 1)
            hit = keys[at] == distinct[a:b]
            found[a:b] = np.where(hit, at + self.model.first_ids[i], -1)
            for value, column in zip(values, columns, strict=True):
                value[a:b] = np.where(hit, _open(self.model.words[i][column], _KINDS[column])[at], 0)
        return [found[back], *(v[back] for v in values)] if columns else found[back]

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(keys, return_inverse=True)
        found = np.zeros(len(distinct))
        for i, a, b in _divided(distinct, self.pair_bounds):
            known, counts = (_open(location, np.uint64) for location in self.model.pairs[i])
            if len(known):
                at = np.minimum(np.searchsorted(known, distinct[a:b]), len(known) - 1)
                found[a:b] = np.where(known[at] == distinct[a:b], counts[at], 0)
        return found[back]

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text: tokens, known tokens, log10 probability by smoothed word counts and by the model."""
        m = self.model
        codes, first = _streams(texts, self.classes, self.codes)
        if not len(codes):
            return [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0)]
        ids, count, preceding, left = self.ids(codes, 1, 2, 3)
        base = np.log10((count + 1) / (m.tokens + m.types + 1))
        lower = preceding - np.array(m.word_discounts)[np.minimum(preceding, 3).astype(np.int64)]
        lower = lower / max(m.distinct_pairs, 1) + m.word_left / (m.types + 1)
        previous = _before(ids, self.end)
        context, left = _before(count, 0), _before(left, 0)
        if self.end >= 0:
            of_end = self.ids(np.array([_END]), 1, 3)
            context[0], left[0] = of_end[1][0], of_end[2][0]
        both = (previous >= 0) & (ids >= 0)
        seen = np.zeros(len(ids))
        seen[both] = self.pair_counts((previous[both].astype(np.uint64) << _HALF) | ids[both].astype(np.uint64))
        seen -= np.array(m.pair_discounts)[np.minimum(seen, 3).astype(np.int64)]
        whole = np.where(context > 0, (seen + left * lower) / np.maximum(context, 1), lower)
        tokens = np.diff(first, append=len(codes))
        return [tokens, np.add.reduceat((count > 0).astype(np.int64), first), np.add.reduceat(base, first), np.add.reduceat(np.log10(whole), first)]


@lru_cache(maxsize=1)
def opened(model: BigramModel) -> Lookup:
    """The model as kept by each Python worker."""
    return Lookup(model)


def _count_words(texts: DataFrame, folder: str, parts: int, share: int, spaced: tuple[bytes, bytes]) -> list:
    """Stores the vocabulary; a row for each part: its locations, size, tokens and the pair keys where parts begin."""
    classes, codes = np.frombuffer(spaced[0], np.uint8), np.frombuffer(spaced[1], np.uint64)
    bounds = np.array([(i << 64) // parts for i in range(parts)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Totals()
        for batch in batches:
            for a, n in tx.slices(batch.column(0)):
                totals.add(_streams(batch.column(0).slice(a, n), classes, codes)[0])
        keys, counts = totals.result()
        for i, a, b in _divided(keys, bounds):
            yield pa.RecordBatch.from_pylist([{"part": int(i), "keys": pack_sorted(keys[a:b]), "counts": pack(counts[a:b])}], _COUNTED)

    def merge(rows: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_sorted(x.as_py()) for x in rows["keys"]])
        keys, counts = total_by_key(keys, np.concatenate([unpack(x.as_py()) for x in rows["counts"]]))
        mass = np.cumsum(counts)
        # Where a multiple of the share is passed: the word, and how far into its occurrences.
        steps = np.arange(0, int(mass[-1]), share, dtype=np.uint64)
        at = np.searchsorted(mass, steps, "right")
        into = (steps - (mass[at] - counts[at])) / counts[at]
        return pa.table({
            "part": [rows["part"][0].as_py()], "keys": [store(folder, keys)], "counts": [store(folder, counts)],
            "types": [len(keys)], "tokens": [int(mass[-1])], "cut_ids": [at.tolist()], "cut_into": [into.tolist()],
        })

    counted = texts.mapInArrow(count, _DDL)
    merged = counted.groupBy("part").applyInArrow(
        merge, "part long, keys string, counts string, types long, tokens long, cut_ids array<long>, cut_into array<double>"
    )
    return sorted(merged.collect(), key=lambda r: r.part)


_COUNTED = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_DDL = "part long, keys binary, counts binary"
_FOLLOW, _PRECEDE, _SIZES = 0, 1, 2


def _count_pairs(texts: DataFrame, folder: str, vocabulary: BigramModel) -> DataFrame:
    """Stores the pairs; rows of what each part knows of its words, divided as the vocabulary, and of its sizes."""
    bounds = np.array(vocabulary.pair_bounds, np.uint64)
    firsts = np.array(vocabulary.first_ids, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = opened(vocabulary), Totals()
        for batch in batches:
            for a, n in tx.slices(batch.column(0)):
                ids = known.ids(_streams(batch.column(0).slice(a, n), known.classes, known.codes)[0])
                totals.add((_before(ids, known.end).astype(np.uint64) << _HALF) | ids.astype(np.uint64))
        keys, counts = totals.result()
        for i, a, b in _divided(keys, bounds):
            yield pa.RecordBatch.from_pylist([{"part": int(i), "keys": pack_sorted(keys[a:b]), "counts": pack(counts[a:b])}], _COUNTED)

    def merge(rows: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_sorted(x.as_py()) for x in rows["keys"]])
        keys, counts = total_by_key(keys, np.concatenate([unpack(x.as_py()) for x in rows["counts"]]))
        out = [{
            "part": rows["part"][0].as_py(), "kind": _SIZES, "keys": store(folder, keys).encode(),
            "counts": store(folder, counts).encode(), "sizes": [len(keys), *_occurring(counts)],
        }]
        # In how many pairs a word comes first, apart for pairs that occur once, twice and more often.
        follow = total_by_key((keys >> _HALF) * np.uint64(4) + np.minimum(counts, 3))
        for kind, (ids, n) in ((_FOLLOW, follow), (_PRECEDE, total_by_key(keys & _LOW))):
            for i, a, b in _divided(ids, firsts * np.uint64(4 if kind == _FOLLOW else 1)):
                out.append({"part": int(i), "kind": kind, "keys": pack_sorted(ids[a:b]), "counts": pack(n[a:b]), "sizes": None})
        return pa.Table.from_pylist(out, _SMOOTHING)

    counted = texts.mapInArrow(count, _DDL)
    return counted.groupBy("part").applyInArrow(merge, "part long, kind long, keys binary, counts binary, sizes array<long>")


_SMOOTHING = pa.schema([("part", pa.int64()), ("kind", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()), ("sizes", pa.list_(pa.int64()))])


def _smooth_words(rows: DataFrame, folder: str, vocabulary: BigramModel, types: list[int], kept: tuple[float, ...]) -> list:
    """Stores for each word its different predecessors and what discounting leaves for unseen successors."""
    firsts = vocabulary.first_ids

    def merge(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        preceding, left = np.zeros(types[part], np.int64), np.zeros(types[part])
        for kind, keys, counts in zip(*(table[c].to_pylist() for c in ("kind", "keys", "counts")), strict=True):
            ids, n = unpack_sorted(keys), unpack(counts)
            if kind == _PRECEDE:
                preceding[ids.astype(np.int64) - firsts[part]] += n.astype(np.int64)
            else:
                for often in (1, 2, 3):
                    own = (ids & np.uint64(3)) == often
                    left[(ids[own] >> np.uint64(2)).astype(np.int64) - firsts[part]] += n[own] * kept[often]
        return pa.table({
            "part": [part], "preceding": [store(folder, preceding.astype(np.uint64))],
            "left": [store(folder, left.astype(np.float32))], "sizes": [_occurring(preceding)],
        })

    merged = rows.groupBy("part").applyInArrow(merge, "part long, preceding string, left string, sizes array<long>")
    return sorted(merged.collect(), key=lambda r: r.part)


def train(
    rows: DataFrame,
    text: str = "text",
    classes: np.ndarray = tx.SPACED,
    codes: np.ndarray = tx.FOLDED,
    part_bytes: int = 64 << 20,
) -> BigramModel | None:
    """Count a model over all texts of ``rows``; None if there are no rows.

    ``part_bytes`` is how much text one part of the counts stands for; with
    the number of parts, a task's memory stays the same for any corpus.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "bigrams")
    texts = rows.select(F.col(text).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, share = size // part_bytes + 1, max(part_bytes // 6, 1)
    spaced = (classes.tobytes(), codes.tobytes())
    found = _count_words(texts, folder, parts, share, spaced)
    if not found:
        return None
    firsts = np.concatenate([[0], np.cumsum([r.types for r in found])]).tolist()
    if firsts[-1] > 1 << 32:
        raise ValueError("the texts have more than 2**32 different words")
    pair_bounds = [
        ((first + word) << 32) + int(into * firsts[-1])
        for r, first in zip(found, firsts, strict=False)
        for word, into in zip(r.cut_ids, r.cut_into, strict=True)
    ]
    vocabulary = BigramModel(
        spaced=spaced, word_bounds=tuple((r.part << 64) // parts for r in found), first_ids=tuple(firsts[:-1]),
        words=tuple((r["keys"], r["counts"]) for r in found), pair_bounds=(0, *pair_bounds[1:]), pairs=(),
        tokens=sum(r.tokens for r in found), types=firsts[-1], distinct_pairs=0, pair_discounts=(), word_discounts=(),
    )
    # Written once, so that no array is stored again when the rows are read twice.
    _count_pairs(texts, folder, vocabulary).write.parquet(f"{folder}-smoothing")
    counted = spark.read.parquet(f"{folder}-smoothing")
    stored = {r.part: r for r in counted.where(F.col("kind") == _SIZES).collect()}
    sizes = np.sum([r.sizes for r in stored.values()], axis=0).tolist()
    kept = discounts(sizes[1:])
    smoothed = _smooth_words(counted.where(F.col("kind") != _SIZES), folder, vocabulary, [r.types for r in found], kept)
    occurring = np.sum([r.sizes for r in smoothed], axis=0).tolist()
    lower = discounts(occurring)
    of_words = [*occurring[:2], vocabulary.types - sum(occurring[:2])]
    ordered = [stored[i] for i in sorted(stored)]
    return replace(
        vocabulary,
        words=tuple((*w, s.preceding, s.left) for w, s in zip(vocabulary.words, smoothed, strict=True)),
        pair_bounds=tuple(vocabulary.pair_bounds[r.part] for r in ordered),
        pairs=tuple((r["keys"].decode(), r["counts"].decode()) for r in ordered),
        distinct_pairs=sizes[0], pair_discounts=kept, word_discounts=lower,
        word_left=sum(n * d for n, d in zip(of_words, lower[1:], strict=True)) / sizes[0],
    )


def score(rows: DataFrame, model: BigramModel | None, text: str = "text") -> DataFrame:
    """``rows`` without their text, with n_tokens, n_known, base_score and score.

    Scores are log10 probabilities of a whole text and its end: by the
    model, and by word counts plus one as the base.  A null text is empty and
    has the end token alone.  Without a model all words are equally unknown
    and scores are 0.  Input columns with one of the new names are replaced.
    """

    def compute(texts: pa.Array) -> list[np.ndarray]:
        if model is not None:
            return opened(model).score(texts)
        tokens = np.diff(tx.words(texts, tx.SPACED).bounds) + 1
        return [tokens, np.zeros(len(tokens), np.int64), np.zeros(len(tokens)), np.zeros(len(tokens))]

    return tx.with_text_columns(rows, text, "n_tokens long, n_known long, base_score double, score double", compute)
