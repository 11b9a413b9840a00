"""Toxicity by nearest labelled examples.

A document's terms are all its words, and the first letters of words where
they mark toxic examples, so that a stem with any ending counts.  Texts are
compared by the cosine of their TF-IDF vectors over all terms, in which those
that mark toxic examples weigh more.  An inverted index of the examples keeps
for each term the highest weight in each block of examples that holds it; blocks
that cannot hold one of the nearest examples are skipped, and the result is
exact.  Terms that very many examples share are no use there and are kept as a
matrix instead.  The nearest examples vote with weights that fall with
distance, and a logistic curve fitted to the examples' own leave-one-out votes
turns a vote into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm import text as tx
from mercato.llm.arrays import Totals, publish, published, release_memory
from mercato.plans.store import computed_once, run_folder

PREFIXES = (4, 6)
BLOCK = 64
#: The power of the cosine that says how far a text is a copy.
COPY = 32
#: Texts that meet the matrix of frequent terms at a time.
TEXTS = 64


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``n`` of them, one range after the other."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


class Examples(NamedTuple):
    """Where the index of labelled examples lies in the shared folder, if there are any, and the type of their ids."""

    location: str | None
    id_type: str


class ExampleIndex:
    """Labelled examples, searchable by exact TF-IDF cosine."""

    def __init__(
        self, ids: pa.Array, toxic: np.ndarray, example: np.ndarray, code: np.ndarray, count: np.ndarray, raised: np.ndarray,
        k: int, plain: float = 0.05, shared: float = 0.04, calibrated: int = 3_000,
    ):
        """Entry i says that example ``example[i]`` has the term with hash ``code[i]`` ``count[i]`` times.

        Terms other than the ``raised`` ones weigh ``plain`` times as much;
        terms in more than a share ``shared`` of the examples are frequent.
        """
        self.k, self.raised, n = k, raised, len(ids)
        self.vocabulary, term = np.unique(code, return_inverse=True)
        # There are millions of entries: their numbers are kept short, and what is done with is let go.
        term, example = term.astype(np.int32), example.astype(np.int32)
        frequency = np.bincount(term, minlength=len(self.vocabulary))
        self.idf = (np.log((n + 1) / (frequency + 1)) + 0.1) * np.where(np.isin(self.vocabulary, raised), 1, plain)
        self.unseen = (np.log(n + 1) + 0.1) * plain
        weight = np.log(count)
        weight += 1
        weight *= self.idf[term]
        norm = np.sqrt(np.bincount(example, weight**2, n))
        # Examples with the same strongest term lie together, so that few blocks hold any one term.
        strongest = np.full(n, len(self.vocabulary))
        order = np.argsort(weight, kind="stable")
        strongest[example[order]] = term[order]
        order = np.argsort(strongest, kind="stable")
        place = np.empty(n, np.int32)
        place[order] = np.arange(n)
        self.ids, self.toxic = ids.take(pa.array(order)), toxic[order]
        weight /= norm[example]
        example = place[example]
        without = norm[order] == 0
        self.rest = (self.toxic[without].sum() + 0.5 * (n > 0)) / (without.sum() + 1 + 20 * (n > 0))
        self.blocks = max(1, -(-n // BLOCK))

        often = frequency > max(shared * n, 1)
        self.column = np.where(often, np.cumsum(often) - 1, -1)
        self.matrix = np.zeros((self.blocks * BLOCK, int(often.sum())), np.float32)
        dense = often[term]
        self.matrix[example[dense], self.column[term[dense]]] = weight[dense]
        order = np.flatnonzero(~dense)
        order = order[np.lexsort((example[order], term[order]))].astype(np.int32)
        # Each entry's row in its block, and its weight.
        self.row, self.weight = (example[order] % BLOCK).astype(np.int8), weight[order].astype(np.float32)
        cell = term[order].astype(np.int64) * self.blocks + example[order] // BLOCK
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        cells = cell[first]
        self.cell_first = np.append(first, len(order)).astype(np.int32)
        self.cell_block = (cells % self.blocks).astype(np.int32)
        self.cell_most = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.term_first = np.searchsorted(cells, np.arange(len(self.vocabulary) + 1) * self.blocks).astype(np.int32)
        self.slope, self.offset = 1.0, 0.0
        del order, cell, cells, first, dense
        self._calibrate(example, term, weight, calibrated)

    def _nearest(self, term: np.ndarray, weight: np.ndarray, common: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the highest cosine above 0, best first; ties go to the one stored first.

        ``common`` has every example's share from frequent terms; ``term`` holds the others.
        """
        n = self.term_first[term + 1] - self.term_first[term]
        cell, weight = _ranges(self.term_first[term], n), np.repeat(weight, n)
        block = self.cell_block[cell]
        bound = common.reshape(-1, BLOCK).max(axis=1) + np.bincount(block, weight * self.cell_most[cell], self.blocks)
        order, rank = np.argsort(-bound, kind="stable"), np.empty(self.blocks, np.int64)
        rank[order] = np.arange(self.blocks)
        places = rank[block]
        best, cosine, at, step = np.empty(0, np.int64), np.empty(0), 0, 16
        while at < self.blocks:
            least = cosine[k - 1] if len(cosine) >= k else 0.0
            until = min(at + step, int(np.searchsorted(-bound[order], -max(least - 1e-6, 1e-6), "right")))
            if until <= at:
                break
            own = np.flatnonzero((places >= at) & (places < until))
            first = self.cell_first[cell[own]]
            n = self.cell_first[cell[own] + 1] - first
            entry, n = _ranges(first, n), n.astype(np.int64)
            place = ((places[own] - at) * BLOCK).repeat(n) + self.row[entry]
            found = np.bincount(place, weight[own].repeat(n) * self.weight[entry], (until - at) * BLOCK)
            member = (order[at:until, None] * BLOCK + np.arange(BLOCK)).ravel()
            found = (found + common[member]).round(6)
            some = np.flatnonzero(found > max(least - 1e-6, 0))
            if len(some) > 4 * k:
                some = some[found[some] >= np.partition(found[some], len(some) - k)[len(some) - k]]
            best, cosine = np.concatenate([best, member[some]]), np.concatenate([cosine, found[some]])
            keep = np.lexsort((best, -cosine))[:k]
            best, cosine = best[keep], cosine[keep]
            # The first blocks give a limit that is hard to beat; all others that may hold more follow at once.
            at, step = until, self.blocks
        return best, cosine

    def nearest(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, texts: int, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its k nearest examples and their cosines; entry i gives a term of text ``text[i]``."""
        for a in range(0, texts, TEXTS):
            first, last = np.searchsorted(text, (a, min(a + TEXTS, texts)))
            own, column = slice(first, last), self.column[term[first:last]]
            often = column >= 0
            queries = np.zeros((min(TEXTS, texts - a), self.matrix.shape[1]), np.float32)
            queries[text[own][often] - a, column[often]] = weight[own][often]
            common = queries @ self.matrix.T
            rare = np.flatnonzero(~often) + first
            bounds = np.searchsorted(text[rare], np.arange(a, a + len(queries) + 1))
            for i, shares in enumerate(common):
                part = rare[bounds[i] : bounds[i + 1]]
                yield self._nearest(term[part], weight[part], shares, k)

    def vote(self, example: np.ndarray, cosine: np.ndarray) -> float:
        """The toxic share of the examples' votes; the share among examples without terms votes too."""
        weight = 1 / (1.02 - np.minimum(cosine, 1)) ** 2
        return float((weight @ self.toxic[example] + self.rest) / (weight.sum() + 1))

    def _calibrate(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, most: int) -> None:
        n = len(self.ids)
        if not 0 < self.toxic.sum() < n:
            return
        chosen = np.unique(np.linspace(0, n - 1, min(n, most)).astype(np.int64))
        number = np.full(n, -1)
        number[chosen] = np.arange(len(chosen))
        own = np.flatnonzero(number[example] >= 0)
        own = own[np.argsort(number[example[own]], kind="stable")]
        votes, toxic = [], self.toxic[chosen]
        for i, (found, cosine) in zip(chosen, self.nearest(number[example[own]], term[own], weight[own], len(chosen), self.k + 1), strict=True):
            others = found != i
            votes.append(self.vote(found[others][: self.k], cosine[others][: self.k]))
        x = np.stack([_logit(np.array(votes)), np.ones(len(votes))], 1)
        target = np.where(toxic > 0, 1 - 1 / (toxic.sum() + 2), 1 / (len(votes) - toxic.sum() + 2))
        b = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ b))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            b -= np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (b - [1, 0])), -1, 1)
        self.slope, self.offset = float(max(b[0], 0.0)), float(b[1])

    def score(self, texts: pa.Array) -> list:
        """Probabilities, and the ids and cosines of the examples that speak for them."""
        text, code, count = terms(texts, self.raised)
        at = np.minimum(np.searchsorted(self.vocabulary, code), max(len(self.vocabulary) - 1, 0))
        known = np.flatnonzero(self.vocabulary[at] == code) if len(self.vocabulary) else np.empty(0, np.int64)
        # Words that no example has make a text less like any example.
        idf = np.full(len(code), self.unseen)
        idf[known] = self.idf[at[known]]
        weight = (1 + np.log(count)) * idf
        norm = np.sqrt(np.bincount(text, weight**2, len(texts)))
        found = list(self.nearest(text[known], at[known], weight[known] / norm[text[known]], len(texts), self.k))
        votes = np.array([self.vote(*f) for f in found])
        score = 1 / (1 + np.exp(-(self.slope * _logit(votes) + self.offset)))
        for i, (example, cosine) in enumerate(found):
            if len(cosine):
                # The closer a text comes to being a copy, the more the copied examples' own labels decide.
                same = cosine[0] ** COPY
                score[i] = same * self.toxic[example[cosine == cosine[0]]].mean() + (1 - same) * score[i]
        places = pa.array(np.concatenate([np.empty(0, np.int64), *(f for f, _ in found)]))
        bounds = pa.array(np.cumsum([0, *(len(f) for f, _ in found)]), pa.int32())
        cosines = pa.array(np.concatenate([np.empty(0), *(c for _, c in found)]))
        return [score, pa.ListArray.from_arrays(bounds, self.ids.take(places)), pa.ListArray.from_arrays(bounds, cosines)]


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def terms(texts: pa.Array, raised: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of each text, and those of its beginnings of words that are ``raised``: text, hash and count."""
    w = tx.words(texts, tx.LETTERS, tx.FOLDED, PREFIXES)
    text = w.texts()
    marked = np.zeros(1 << 16, bool)
    marked[raised & np.uint64(0xFFFF)] = True
    codes, owners = [w.code[:, -1]], [text]
    for i in range(len(PREFIXES)):
        some = np.flatnonzero(marked[w.code[:, i] & np.uint64(0xFFFF)])
        some = some[np.isin(w.code[some, i], raised)]
        codes.append(w.code[some, i])
        owners.append(text[some])
    code, text = np.concatenate(codes), np.concatenate(owners)
    order = np.lexsort((code, text))
    code, text = code[order], text[order]
    new = np.flatnonzero(np.diff(code, prepend=0).astype(bool) | np.diff(text, prepend=-1).astype(bool))
    return text[new], code[new], np.diff(new, append=len(code))


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """For each term, in how many toxic and other examples it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {0: Totals(), 1: Totals()}
        for batch in batches:
            found: dict[int, list[np.ndarray]] = {0: [], 1: []}
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for a, n in tx.slices(batch.column(0)):
                w = tx.words(batch.column(0).slice(a, n), tx.LETTERS, tx.FOLDED, PREFIXES)
                for i in range(n):
                    once = np.unique(w.code[w.bounds[i] : w.bounds[i + 1]])
                    found[toxic[a + i]].append(once[once != 0])
            for label, terms in found.items():
                totals[label].add(np.concatenate([np.empty(0, np.uint64), *terms]))
        for label, total in totals.items():
            terms, n = total.result()
            for a in range(0, len(terms), 100_000):
                part = slice(a, a + 100_000)
                zero = np.zeros(len(terms[part]), np.int64)
                own = n[part].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms[part].view(np.int64)), pa.array(own if label else zero), pa.array(zero if label else own)],
                    ["term", "toxic", "other"],
                )

    counts = examples.select("text", "toxic").mapInArrow(count, "term long, toxic long, other long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 12_000,
    min_evidence: float = 4.0,
    k: int = 15,
) -> Examples:
    """Index labelled documents: at most ``max_examples``, picked by a hash of their id.

    A term weighs more if the log of how much likelier it is in
    toxic examples is ``min_evidence`` times its standard error or more.  As few toxic examples cannot give
    much evidence, half the root of their number is enough.  A document with several labels is
    toxic if one says so, and of several texts the smallest counts; null ids and labels are left out.  Without
    labelled documents every text gets the same score.
    """
    picked = labels.select(F.col(id).alias("__id"), F.col(label).cast("int").alias("toxic")).dropna()
    picked = picked.groupBy("__id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("__id"), "__id").limit(max_examples)
    known = documents.select(F.col(id).alias("__id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).join(F.broadcast(picked), "__id")
    examples = computed_once(known.groupBy("__id", "toxic").agg(F.min("text").alias("text")), "toxicity-examples")
    sizes = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    likelier = F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("other") + 0.5) / (sizes.get(0, 0) + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    enough = min(min_evidence, sizes.get(1, 0) ** 0.5 / 2)
    marking = _document_frequencies(examples).where(likelier / error >= enough).select("term").toArrow().column("term")
    raised = np.sort(marking.to_numpy().view(np.uint64))

    def count(texts: pa.Array) -> list:
        owner, code, n = terms(texts, raised)
        bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
        return [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (code.view(np.int64), n.astype(np.int32))]

    folder = run_folder(documents.sparkSession, "toxicity-index")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: rows.column(name).combine_chunks()
        codes = column("codes")
        index = ExampleIndex(
            column("__id"), column("toxic").to_numpy(zero_copy_only=False).astype(float), np.repeat(np.arange(len(rows)), np.diff(codes.offsets.to_numpy())),
            codes.flatten().to_numpy(zero_copy_only=False).view(np.uint64), column("counts").flatten().to_numpy(zero_copy_only=False), raised, k,
        )
        location = publish(folder, index)
        del rows, codes, index
        release_memory()
        yield pa.RecordBatch.from_arrays([pa.array([location])], ["location"])

    # One task holds all examples, whose number is bounded.
    rows = tx.with_text_columns(examples, "text", "codes array<long>, counts array<int>", count).repartition(1).sortWithinPartitions("__id")
    built = rows.mapInArrow(build, "location string").collect() if sizes else []
    return Examples(built[0].location if built else None, documents.schema[id].dataType.simpleString())


def score(documents: DataFrame, examples: Examples, text: str = "text", keep_text: bool = False) -> DataFrame:
    """All documents with toxicity (0 to 1), and the nearest examples' ids and cosines as evidence.

    Repeated rows stay and score alike.  A text that shares no word with an
    example, also a null or empty one, gets the score of such examples and no
    evidence.  Input columns with one of the new names are replaced.
    """
    schema = f"toxicity double, nearest_ids array<{examples.id_type}>, nearest_cosines array<double>"

    def compute(texts: pa.Array) -> list:
        if examples.location is None:
            return [np.full(len(texts), 0.5), *(pa.array([[]] * len(texts), pa.list_(t)) for t in (pa.null(), pa.float64()))]
        return published(examples.location).score(texts)

    return tx.with_text_columns(documents, text, schema, compute, keep_text)
