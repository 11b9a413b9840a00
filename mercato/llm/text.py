"""Whole texts as numpy arrays: words, their places and 64-bit hashes.

Python tasks that look at every word of a corpus cannot afford a Python
object for each.  These helpers read the UTF-8 bytes of an Arrow text column
in place and find all words of a batch with a few vector operations.  A
word's hash is a polynomial over its bytes modulo 2**64, read off a running
sum and then scrambled, so equal words have equal hashes wherever they stand
and different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that one vector operation sees at a time; bounds the memory of a task.
PIECE = 1 << 20
#: Bytes of text handed to a function at a time; a longer text comes alone and whole.
SLICE = 4 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def byte_classes(classes: dict[str, int], other: int) -> np.ndarray:
    """A class for each byte value; bytes of characters outside ASCII, and those not named, are ``other``."""
    table = np.full(256, other, np.uint8)
    for characters, value in classes.items():
        table[np.frombuffer(characters.encode("ascii"), np.uint8)] = value
    return table


ASCII_SPACE = "\t\n\x0b\x0c\r "
#: Words are maximal runs without ASCII white space.
SPACED = byte_classes({ASCII_SPACE: 0}, 1)
#: Words are maximal runs of letters; every character outside ASCII counts as one.
LETTERS = byte_classes({"".join(chr(c) for c in range(128) if not chr(c).isalpha()): 0}, 1)
#: Runs of letters and digits, and runs of other visible characters, are separate words.
PUNCTUATED = byte_classes(
    {ASCII_SPACE: 0, "".join(chr(c) for c in range(128) if not chr(c).isalnum() and chr(c) not in ASCII_SPACE): 2}, 1
)

EXACT = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[ord("A") : ord("Z") + 1] = FOLDED[ord("a") : ord("z") + 1]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers after which every bit depends on all bits before."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        steps = np.full(n + 1, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's bounds in them; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds


def _pieces(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about ``PIECE`` bytes that cut no word."""
    a, last = int(bounds[0]), int(bounds[-1])
    while a < last:
        b = min(a + PIECE, last)
        if b < last:
            text = int(bounds[np.searchsorted(bounds, b, "right") - 1])
            if text > a:
                b = text
            else:
                gaps = np.flatnonzero(classes[data[a:b]] == 0)
                b = a + int(gaps[-1]) + 1 if gaps.size else int(bounds[np.searchsorted(bounds, b, "left")])
        yield a, b
        a = b


class Words(NamedTuple):
    """All words of a batch in order; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    code: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(texts: pa.Array, classes: np.ndarray, codes: np.ndarray = EXACT, prefixes: tuple[int, ...] = ()) -> Words:
    """The words of ``texts``: maximal runs of bytes of one class other than 0.

    With ``prefixes`` the codes have a row for each word and a column for each
    length in bytes, then one for the whole word; a word that is no longer
    than a prefix has code 0 there.
    """
    data, bounds = text_bytes(texts)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a, b in _pieces(data, bounds, classes):
        piece = data[a:b]
        kind = classes[piece]
        cut = np.empty(b - a + 1, bool)
        cut[0] = cut[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
        cut[bounds[np.searchsorted(bounds, a) : np.searchsorted(bounds, b, "right")] - a] = True
        places = np.flatnonzero(cut)
        start, end = places[:-1], places[1:]
        real = kind[start] != 0
        start, end = start[real], end[real]
        power, inverse = _powers(PIECE if b - a <= PIECE else b - a)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(codes[piece] * power[: b - a], out=total[1:])
        shift = inverse[start]
        code = scramble((total[end] - total[start]) * shift)
        if prefixes:
            parts = [
                np.where(end - start > n, scramble((total[np.minimum(start + n, b - a)] - total[start]) * shift + np.uint64(n)), np.uint64(0))
                for n in prefixes
            ]
            code = np.stack([*parts, code], axis=1)
        found.append((code, start + a, end + a))
    if not found:
        none = np.empty(0, np.int64)
        shape = (0, len(prefixes) + 1) if prefixes else 0
        return Words(np.empty(shape, np.uint64), none, none, np.zeros(len(bounds), np.int64))
    code, start, end = (np.concatenate(x) for x in zip(*found, strict=True))
    return Words(code, start, end, np.searchsorted(start, bounds))


def slices(texts: pa.Array, limit: int = SLICE) -> Iterator[tuple[int, int]]:
    """Runs of rows (first, number) with about ``limit`` bytes of text, or a single longer text."""
    _, bounds = text_bytes(texts)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + limit, "right")) - 1)
        b = min(b, len(texts))
        yield a, b - a
        a = b


def with_text_columns(
    rows: DataFrame, text: str, schema: str, compute: Callable[[pa.Array], list], keep_text: bool = False
) -> DataFrame:
    """``rows`` with columns computed from their whole texts, in one pass without a shuffle.

    ``compute`` gets some rows' texts as an Arrow array and returns one array
    for each field of ``schema``.  The text itself is left out unless
    ``keep_text``.  A column of the input whose name (in any case) is also a
    new one gives way to it.
    """
    new = T.StructType.fromDDL(schema)
    names = {f.name.lower() for f in new.fields}
    kept = [f for f in rows.schema.fields if f.name.lower() not in names and (keep_text or f.name != text)]
    columns = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n in slices(batch.column(0)):
                part = batch.slice(first, n)
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(0))]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], [*columns, *new.names])

    chosen = [rows[text].alias("__text"), *(rows[name] for name in columns)]
    return rows.select(*chosen).mapInArrow(run, T.StructType([*kept, *new.fields]))
