"""Exact nearest vectors by branch and bound over blocks of dimensions.

Candidates are stored dimension by dimension.  For a query, inner products
are summed up block after block of dimensions.  What the remaining dimensions
can still add is bounded by the product of the two vectors' remaining
lengths, so after each block the candidates that cannot reach the k-th best
any more are dropped and the others moved together.  All sums are of
integers, which makes scores and ties exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.arrays import located
from mercato.plans.store import computed_once, run_folder

#: Candidates whose dimensions lie together.
CHUNK = 8192


def _matrices(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors with a row for each dimension), by number of dimensions; other vectors are left out."""
    ids, vectors = batch.column(0), batch.column(1)
    usable = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False) & vectors.is_valid().to_numpy(zero_copy_only=False))
    ids, vectors = ids.take(pa.array(usable)), vectors.take(pa.array(usable))
    sizes = np.array(vectors.value_lengths().to_numpy(zero_copy_only=False), np.int64)
    for size in np.unique(sizes[sizes > 0]):
        rows = pa.array(np.flatnonzero(sizes == size))
        flat = vectors.take(rows).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        matrix = flat.reshape(-1, size)
        finite = np.isfinite(matrix).all(axis=1)
        whole = np.floor(scale * matrix[finite])
        yield ids.take(rows).to_numpy()[finite], np.ascontiguousarray(whole.T)


class Queries:
    """Query vectors of one length, and the best candidates that one task has seen."""

    def __init__(self, numbers: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, step: int):
        self.numbers, self.ids, self.vectors, self.k = numbers, ids, vectors, k
        self.cuts = [*range(0, len(vectors), step), len(vectors)]
        self.rest = self._rest(vectors)
        self.found = [(np.empty(0), np.empty(0, np.int64), np.empty(0, bool)) for _ in ids]

    def _rest(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each block, the length of what follows it."""
        squares = np.array([np.square(vectors[a:]).sum(axis=0) for a in self.cuts[1:]])
        return list(np.sqrt(squares))

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with a chunk of candidates."""
        rest = self._rest(vectors)
        k = self.k
        for a in range(0, len(self.ids), 64):
            group = range(a, min(a + 64, len(self.ids)))
            sums = self.vectors[: self.cuts[1], a : a + 64].T @ vectors[: self.cuts[1]]
            for i, total in zip(group, sums, strict=True):
                score, at, same = self.found[i]
                floor = score[-1] if len(score) >= k else -np.inf
                alive = None
                for block in range(1, len(self.cuts)):
                    if block > 1:
                        lo, hi = self.cuts[block - 1], self.cuts[block]
                        total = total + self.vectors[lo:hi, i] @ vectors[lo:hi, alive]
                    slack = self.rest[block - 1][i] * (rest[block - 1] if alive is None else rest[block - 1][alive])
                    if len(total) > k:
                        floor = max(floor, np.partition(total - slack, len(total) - k)[len(total) - k])
                    keep = np.flatnonzero(total + slack >= floor - 1e-6 * abs(floor) - 1e-6)
                    alive = keep if alive is None else alive[keep]
                    total = total[keep]
                own = ids[alive] == self.ids[i]
                own[own] = (vectors[:, alive[own]] == self.vectors[:, i : i + 1]).all(axis=0)
                score, at, same = np.concatenate([score, total]), np.concatenate([at, ids[alive]]), np.concatenate([same, own])
                best = np.lexsort((at, -score))[:k]
                self.found[i] = score[best], at[best], same[best]


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding", scale: float = 256.0,
    queries_at_once: int = 16_384, step: int = 16,
) -> DataFrame:
    """For each query, the ``k`` other rows with the highest inner product: query_id, rank, id and score.

    Components are scaled and rounded down first.  Ties go to the smaller id.
    A vector that is null, empty or holds a null, infinite or undefined
    component takes no part, nor does a null id; vectors of different lengths
    are not compared.  A query leaves out its own row but not repeated ones;
    a repeated query row is answered once.  All rows are read once for
    every ``queries_at_once`` queries, which are all that a task holds.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    asked = vectors.where(is_query).select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    asked = asked.dropna().distinct()
    asked = computed_once(asked, "queries")
    blocks = asked.count() // queries_at_once + 1
    # Tasks read their block of queries from the shared folder; none passes through the driver.
    folder = run_folder(vectors.sparkSession, "query-blocks")
    asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).repartition(blocks, "block").write.partitionBy("block").parquet(folder)
    parts = [_search(rows, f"{folder}/block={i}", k, scale, step) for i in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    # Each task returns one more than asked for, as the query's own row may be among them.
    query = Window.partitionBy("query_id", "number")
    own = F.row_number().over(Window.partitionBy("query_id", "number", "own").orderBy("vec_id"))
    order = F.row_number().over(query.orderBy(F.desc("score"), "vec_id"))
    others = found.withColumn("top", order).where(F.col("top") <= k + 1).withColumn("copy", own).where(~F.col("own") | (F.col("copy") > 1))
    ranked = others.withColumn("rank", order).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("vec_id").alias(id), F.col("score").cast("long").alias("score"))


def _search(rows: DataFrame, block: str, k: int, scale: float, step: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = located(block)
        if system.get_file_info(path).type == fs.FileType.NotFound:
            return
        # Without threads, all tasks number the queries alike.
        asked = ds.dataset(path, filesystem=system, format="parquet").to_table(["id", "vector"], use_threads=False).combine_chunks()
        queries = {len(v): Queries(np.arange(len(ids)), ids, v, k + 1, step) for ids, v in _matrices(asked.to_batches()[0], scale)}
        for batch in batches:
            for a in range(0, batch.num_rows, CHUNK):
                for ids, matrix in _matrices(batch.slice(a, CHUNK), scale):
                    if len(matrix) in queries:
                        queries[len(matrix)].meet(ids, matrix)
        for size, q in queries.items():
            n = [len(f[0]) for f in q.found]
            if sum(n):
                score, ids, own = (np.concatenate(x) for x in zip(*q.found, strict=True))
                columns = [np.repeat(q.ids, n), np.repeat(q.numbers * 65536 + size, n), ids, score.astype(np.int64), own]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "number", "vec_id", "score", "own"])

    return rows.mapInArrow(search, "query_id long, number long, vec_id long, score long, own boolean")
