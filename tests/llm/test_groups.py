"""Near duplicates, vector search, mixing and packing against brute force; all rows are made up for the test."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import jobs, mixing, packing, simhash, vector_search


def _signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize(("distance", "crowd"), [(2, 64), (2, 1), (3, 1), (1, 64), (0, 64)])
def test_links_connect_what_all_pairs_connect(spark, distance, crowd):
    from mercato.operators.graph import connected_components

    rng, values = random.Random(distance), set()
    for _ in range(60):
        v = rng.getrandbits(64)
        for _ in range(5):
            values.add(v)
            for _ in range(rng.randint(1, 4)):
                v ^= 1 << rng.randrange(64)
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(80)}
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= distance:
                parent[top(a)] = top(b)
    links = simhash.link_fingerprints(spark.createDataFrame([(_signed(v),) for v in values], "fingerprint long"), distance, crowd)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    one, two = defaultdict(set), defaultdict(set)
    for v in values:
        one[top(v)].add(v)
        two[found.get(_signed(v), _signed(v))].add(v)
    assert sorted(map(sorted, one.values())) == sorted(map(sorted, two.values()))


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    text = " ".join(str(rng.random()) for _ in range(300))
    rows = [(5, text), (3, text), (3, text), (9, text + " more"), (7, "other text here now"), (None, "null id text alone"), (8, None), (4, ""), (7, "a second text with this id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_first(documents).collect()
    assert sorted(((r.doc_id or 0, r.text) for r in kept), key=str) == sorted(
        [(3, text), (7, "other text here now"), (7, "a second text with this id"), (0, "null id text alone"), (4, "")], key=str
    )
    assert simhash.near_duplicates(documents).count() == len(rows)
    assert simhash.keep_first(documents.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [3, 1000])
def test_nearest_vectors_are_exact(spark, at_once):
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.3, (300, 24)).astype(np.float32)
    vectors[10] = vectors[11]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(50, vectors[50].tolist()), (900, None), (950, [1.0, None]), (951, [float("nan")] * 24), (None, [0.0] * 24), (1000, [])]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, queries_at_once=at_once)
    ids = np.array([r[0] for r in rows[:301]])
    whole = np.floor(256 * np.array([r[1] for r in rows[:301]], np.float32).astype(np.float64)).astype(int)
    expected = []
    for i in range(0, 300, 50):
        score = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i][:5]
        expected += [(i, rank, int(ids[j]), int(score[j])) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_mix_meets_targets_to_the_word(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 200), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(300)] + [(1, None, "a"), (1, None, "a"), (None, "x y", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(documents)
    found = mixed.collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in found)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weight, total = {"a": 5, "b": 2, "c": 1, None: 5}, 1.5 * sum(sizes.values())
    level = max(total / 13, 1e-9)
    for _ in range(9):
        full = [s for s in sizes if 2 * sizes[s] <= level * weight[s]]
        level = (total - sum(2 * sizes[s] for s in full)) / max(sum(weight[s] for s in sizes if s not in full), 1)
    taken = Counter()
    for r in found:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert sorted(round(t, 3) for _, t in taken) == sorted(round(min(2 * n, level * weight[s]), 3) for s, n in sizes.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(documents.repartition(5)).collect()))
    assert mixing.repeated(documents).count() == sum(r.copies for r in found)
    assert mixing.mix(documents.limit(0)).count() == 0


def test_patterns_hold_every_piece_once():
    rng = random.Random(6)
    counts = Counter(rng.randint(1, 100) for _ in range(5000))
    packed = packing.patterns(dict(counts), 100)
    held = Counter()
    for sizes, n in packed:
        assert sum(sizes) <= 100
        for size in sizes:
            held[size] += n
    assert held == counts
    assert sum(n for _, n in packed) < 1.03 * sum(k * n for k, n in counts.items()) / 100


def test_packed_tokens_are_the_tokenizers(spark, tmp_path):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["", None, "Hello  wörld\n\n 12 it's", "long text " * 900, "a<|endoftext|>b", "   é漢字🙂 "]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = packing.pack(documents, ranks).collect()
    ids = [[*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    by_sequence = defaultdict(list)
    for r in found:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert len(own) == r.length and r.ids == own and r.doc_tokens == len(ids[r.doc_id])
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in found) == sum(map(len, ids))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    sums = {(r.doc_id, r.start): (r.length, r.ids_crc32, r.sequence_id, r.offset) for r in jobs.packed_sequences(spark, str(tmp_path)).collect()}
    assert sums == {(r.doc_id, r.start): (r.length, zlib.crc32(np.array(r.ids, "<u4").tobytes()), r.sequence_id, r.offset) for r in found}
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
