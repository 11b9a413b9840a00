"""Learned models on small made-up texts: exact formulas, separable classes, and odd rows."""

from __future__ import annotations

import math
import os
import random
import resource
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from mercato.llm import language_id, language_model, toxicity
from mercato.llm.arrays import release_memory, store

TEXTS = ["The cat sat on the mat", "the cat ate", None, "", "a dog\nsat on the log log log", "the dog the dog the dog"] * 2 + ["zebra"]


@pytest.mark.parametrize("part_bytes", [40, 1 << 26])
def test_bigram_model_equals_the_formula(spark, part_bytes):
    model = language_model.train(spark.createDataFrame([(t,) for t in TEXTS], "text string").repartition(3), part_bytes=part_bytes)
    runs = [["</s>", *(t or "").lower().split(), "</s>"] for t in TEXTS]
    pairs = Counter(p for r in runs for p in zip(r, r[1:], strict=False))
    given, kept, before = Counter(), Counter(), Counter()
    for (a, b), n in pairs.items():
        given[a] += n
        kept[a] += model.pair_discounts[min(n, 3)]
        before[b] += 1
    rest = sum(model.word_discounts[min(n, 3)] for n in before.values()) / len(pairs)

    def lower(b):
        return (before[b] - model.word_discounts[min(before[b], 3)]) / len(pairs) + rest / (len(before) + 1)

    def chance(a, b):
        return (pairs[a, b] - model.pair_discounts[min(pairs[a, b], 3)] + kept[a] * lower(b)) / given[a] if given[a] else lower(b)

    words = [*before, "unseen"]
    assert all(abs(sum(chance(a, b) for b in words) - 1) < 1e-9 for a in words)
    asked = ["the cat sat", "unseen the dog zebra unseen unseen log", "", None]
    count = Counter(b for _, b in pairs.elements())
    tokens, known, base, score = language_model.Lookup(model).score(pa.array(asked))
    for i, text in enumerate(asked):
        run = ["</s>", *(text or "").split(), "</s>"]
        assert tokens[i] == len(run) - 1 and known[i] == sum(w in before for w in run[1:])
        assert base[i] == pytest.approx(sum(math.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in run[1:]))
        assert score[i] == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(run, run[1:], strict=False)), abs=1e-5)


def _invented(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


def test_memory_of_arrays_that_are_gone_goes_back_to_the_system():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * resource.getpagesize() >> 20

    before = resident()
    arrays = [np.ones(1_000) for _ in range(25_000)]
    assert resident() - before > 150
    # The last one stays, at the end of the memory that the others had.
    arrays = arrays[-1:]
    release_memory()
    assert resident() - before < 50 and len(arrays) == 1


def test_toxic_stems_are_found_with_any_ending(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        text = _invented(rng, "abcdefghij", 60)
        if i % 4 == 0:
            text += "".join(f" zzvile{_invented(rng, 'abc', 1)}" for _ in range(3))
        rows.append((i, text, "x"))
    rows += [(None, None, "x"), (3, rows[3][1], "x"), (9001, "", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = toxicity.score(documents, toxicity.fit(documents, labels)).collect()
    assert len(found) == len(rows)
    held = [r for r in found if r.doc_id is not None and 300 <= r.doc_id < 600]
    assert all((r.toxicity >= 0.7) == (r.doc_id % 4 == 0) for r in held)
    assert all(len(r.nearest_ids) > 0 for r in held if r.doc_id % 4 == 0)


@pytest.mark.parametrize("shared", [0.04, 0.5, 1.0])
def test_nearest_examples_are_exact(shared):
    rng = np.random.default_rng(3)
    n, terms = 400, 60
    grid = rng.poisson(np.linspace(0.005, 0.6, terms), (n, terms))
    example, term = np.nonzero(grid)
    codes = np.arange(terms, dtype=np.uint64) * np.uint64(7)
    index = toxicity.ExampleIndex(pa.array(range(n)), (rng.random(n) < 0.3).astype(float), example, codes[term], grid[example, term], codes[::9], 7, shared=shared)
    weights = np.where(grid > 0, 1 + np.log(np.maximum(grid, 1)), 0) * index.idf
    unit = weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)
    found = list(index.nearest(example, term, unit[example, term], n, 7))
    ids, cosines = index.ids.to_numpy(), unit @ unit.T
    for i, (places, cosine) in enumerate(found):
        assert np.allclose(cosine, np.sort(cosines[i])[::-1][:7][: len(cosine)], atol=1e-5) and np.allclose(cosines[i][ids[places]], cosine, atol=1e-5)
        assert len(cosine) == min(7, np.count_nonzero(cosines[i] > 1e-5))


def test_copies_of_examples_find_them_first(spark):
    rng = random.Random(6)
    common = _invented(rng, "abcdefghij", 40).split()
    # Each text has rare words of its own; no word marks toxic texts.
    texts = {f"d{i}": " ".join([*(rng.choice(common) for _ in range(30)), _invented(rng, "qrstuvw", 3)]) for i in range(400)}
    documents = spark.createDataFrame([*texts.items(), *((f"copy {i}", t) for i, t in texts.items()), ("d0", "zz another text with this id")], "doc_id string, text string")
    labels = spark.createDataFrame([(i, int(n % 10 == 0)) for n, i in enumerate(texts)], "doc_id string, toxic int")
    found = {r.doc_id: r for r in toxicity.score(documents, toxicity.fit(documents, labels)).collect()}
    for n, i in enumerate(texts):
        copy = found[f"copy {i}"]
        assert copy.nearest_ids[0] == i and copy.nearest_cosines[0] == pytest.approx(1, abs=1e-5)
        assert (copy.toxicity >= 0.7) == (n % 10 == 0)


def test_large_models_open_few_files_and_hold_large_counts(spark, tmp_path):
    rng = random.Random(7)
    texts = [" ".join(str(rng.randint(0, 3000)) for _ in range(300)) for _ in range(20)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    small, whole = language_model.train(rows, part_bytes=40), language_model.train(rows)
    assert len(small.words) + len(small.pairs) > 1500
    score = lambda model: language_model.Lookup(model).score(pa.array(texts))
    for a, b in zip(score(small), score(whole), strict=True):
        assert np.allclose(a, b)
    assert len(os.listdir("/proc/self/fd")) < 700
    counts = np.fromfile(whole.words[0][1].removeprefix("file:"), np.uint64)
    often = store(str(tmp_path), counts + np.uint64(1 << 33))
    keys, _, *rest = whole.words[0]
    much = replace(whole, words=((keys, often, *rest),), tokens=whole.tokens + (len(counts) << 33))
    base = language_model.Lookup(much).score(pa.array(texts[:1]))[2][0]
    own = Counter(w for t in texts for w in t.split())
    expected = [np.log10((c + (1 << 33) + 1) / (much.tokens + much.types + 1)) for c in [*(own[w] for w in texts[0].split()), len(texts)]]
    assert base == pytest.approx(sum(expected))


def test_languages_and_mixtures(spark):
    rng = random.Random(2)
    rows = [(_invented(rng, letters, 50), name) for _ in range(40) for letters, name in (("abcde", "one"), ("vwxyz", "two"))]
    model = language_id.fit(spark.createDataFrame([*rows, (None, "one"), ("abc", None)], "text string, lang string"))
    asked = [_invented(rng, "abcde", 30), _invented(rng, "vwxyz", 30), _invented(rng, "abcde", 60) + " " + _invented(rng, "vwxyz", 30), "12 34", None, ""]
    found = language_id.identify(spark.createDataFrame([(t,) for t in asked], "text string").coalesce(1), model).collect()
    assert [r.language for r in found] == ["one", "two", "one", "und", "und", "und"]
    assert found[2].languages == ["one", "two"] and 0.6 < found[2].language_share < 0.73


def test_all_languages_of_a_mixture_are_found(spark):
    rng, alphabets = random.Random(3), ("abc", "def", "ghi", "jkl", "mno", "pqr", "stu")
    rows = [(_invented(rng, letters, 50), letters) for _ in range(20) for letters in alphabets]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    mixed = " ".join(_invented(rng, letters, 60) for letters in alphabets)
    found = language_id.identify(spark.createDataFrame([(mixed,)], "text string"), model).first()
    assert sorted(found.languages) == list(alphabets) and all(abs(share - 1 / 7) < 0.03 for share in found.language_shares)
