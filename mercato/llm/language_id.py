"""Languages of a text, which may mix several.

Each language has a distribution over groups of three letters, learned from
labelled texts.  A text is taken as a mixture: every word comes from one of
its languages, and expectation-maximisation finds the shares under which the
text is likeliest.  Of the sets made of its strongest languages, the one with
the highest likelihood minus a charge for each language counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm import text as tx

UNKNOWN = "und"
_BITS = 16
_FOLD = np.where(tx.LETTERS == 1, np.arange(256), 0).astype(np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32


@dataclass(frozen=True)
class Languages:
    """Names, and log probability of each letter group (row) in each language (column)."""

    names: tuple[str, ...]
    log_p: np.ndarray


def _apart(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with a space after each, and their bounds."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.binary_join_element_wise(filled, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    return tx.text_bytes(spaced)


def _groups(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces that cut no word: their place, and for each byte the letter group that ends there.

    A group without a letter before its last byte is -1; so each word has the
    groups that end at its second byte up to the space after it.
    """
    for a, b in tx._pieces(data, bounds, tx.LETTERS):
        letter = np.zeros(b - a + 2, np.uint32)
        letter[2:] = _FOLD[data[a:b]]
        group = ((letter[:-2] << 16 | letter[1:-1] << 8 | letter[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
        yield a, np.where(letter[1:-1] > 0, group.astype(np.int64), -1)


def fit(documents: DataFrame, text: str = "text", language: str = "lang", max_languages: int = 500) -> Languages:
    """Learn from all texts with a language; an error if there are more than ``max_languages``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_numpy(zero_copy_only=False)
            for a, n in tx.slices(batch.column(0)):
                for name in set(names[a : a + n]):
                    own = batch.column(0).take(pa.array(a + np.flatnonzero(names[a : a + n] == name)))
                    total = totals.setdefault(name, np.zeros(1 << _BITS, np.int64))
                    for _, group in _groups(*_apart(own)):
                        total += np.bincount(group[group >= 0], minlength=1 << _BITS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["language", "letters", "n"])

    labelled = documents.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("language"))
    counts = labelled.where(F.col("language").isNotNull() & F.col("text").isNotNull())
    counts = counts.mapInArrow(count, "language string, letters long, n long").groupBy("language", "letters").agg(F.sum("n").alias("n"))
    rows = counts.limit((max_languages << _BITS) + 1).toPandas()
    names = sorted(set(rows.language))
    if len(names) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    table = np.full((1 << _BITS, len(names)), 0.05)
    np.add.at(table, (rows.letters.to_numpy(np.int64), np.searchsorted(names, rows.language) if names else []), rows.n.to_numpy(float))
    return Languages(tuple(names), np.log(table / table.sum(axis=0)) if names else table)


def _word_likelihoods(texts: pa.Array, log_p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, its log likelihood in each language; and each text's bounds among the words."""
    data, bounds = _apart(texts)
    values, ends = [], []
    for a, group in _groups(data, bounds):
        own = np.flatnonzero(group >= 0)
        # A word ends where a group's last byte is no letter.
        last = np.flatnonzero(_FOLD[data[a + own]] == 0)
        if len(last):
            first = np.concatenate([[0], last[:-1] + 1])
            values.append(np.add.reduceat(log_p[group[own[: last[-1] + 1]]], first, axis=0))
            ends.append(a + own[last])
    if not values:
        return np.empty((0, log_p.shape[1])), np.zeros(len(bounds), np.int64)
    return np.concatenate(values), np.searchsorted(np.concatenate(ends), bounds)


def _lettered(texts: pa.Array) -> np.ndarray:
    """Which texts have a letter; only texts without an ASCII letter are looked at one by one."""
    found = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_numpy(zero_copy_only=False)
    return np.array([x or any(map(str.isalpha, texts[i].as_py() or "")) for i, x in enumerate(found)], bool)


def infer(texts: pa.Array, model: Languages, rounds: int = 8, charge: float = 4.0) -> list:
    """For each text: likeliest language, its share, and the languages found with their shares."""
    n, size = len(texts), len(model.names)
    names, share, sets, shares = [UNKNOWN] * n, np.zeros(n), [[]] * n, [[]] * n
    log, bounds = _word_likelihoods(texts, model.log_p) if size else (np.empty((0, 0)), np.zeros(n + 1, np.int64))
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        first, words = bounds[some], np.diff(bounds)[some]
        text = np.repeat(np.arange(len(some)), words)
        likely = np.exp(log - log.max(axis=1, keepdims=True))
        mix = np.full((len(some), size), 1 / size)
        for _ in range(rounds):
            each = likely * mix[text]
            each /= each.sum(axis=1, keepdims=True)
            mix = (np.add.reduceat(each, first, axis=0) + 0.01 / size) / (words + 0.01)[:, None]
        rank = np.argsort(np.argsort(-mix, axis=1, kind="stable"), axis=1)
        best, chosen = np.full(len(some), -np.inf), np.ones(len(some), np.int64)
        for k in range(1, size + 1):
            part = np.where(rank < k, mix, 0)
            part /= part.sum(axis=1, keepdims=True)
            value = np.add.reduceat(np.log((likely * part[text]).sum(axis=1) + 1e-300), first) - charge * k * np.log(words + 1)
            better = value > best
            if not better.any():
                break
            best[better], chosen[better] = value[better], k
        part = np.where(rank < chosen[:, None], mix, 0)
        part /= part.sum(axis=1, keepdims=True)
        order = np.argsort(rank, axis=1)
        lettered = _lettered(texts)
        for i, at in enumerate(some):
            if not lettered[at]:
                continue
            found = order[i, : chosen[i]]
            names[at], share[at] = model.names[found[0]], part[i, found[0]]
            sets[at], shares[at] = [model.names[j] for j in found], part[i, found]
    return [pa.array(names, pa.string()), share, pa.array(sets, pa.list_(pa.string())), pa.array(shares, pa.list_(pa.float64()))]


def identify(documents: DataFrame, model: Languages, text: str = "text", keep_text: bool = False) -> DataFrame:
    """All documents with language, language_share, languages and language_shares.

    A text that is null or has no letter, or any text if no language was
    learned, is ``und`` with share 0.  Repeated rows stay.
    Input columns with one of the new names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = "language string, language_share double, languages array<string>, language_shares array<double>"

    return tx.with_text_columns(documents, text, schema, lambda texts: infer(texts, shared.value), keep_text)
