"""The stages from raw documents to packed sequences, on made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, root = random.Random(8), tmp_path_factory.mktemp("corpus")
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    text = lambda: " ".join(rng.choice(words) for _ in range(80))
    rows = [[i, text(), "xx", f"s{i % 3}", 0] for i in range(400)]
    for row in rows[::8]:
        row[1] += " zzvile zzvilest zzviler"
    rows += [[1000 + i, rows[1][1], "xx", "s1", 0] for i in range(5)] + [[None, None, None, None, None], [3, "", None, None, 0], [2, rows[2][1], "xx", "s2", 0]]
    spark.createDataFrame([tuple(r) for r in rows], SCHEMA).write.parquet(str(root / "documents.parquet"))
    labels = [(i, 1, int(i % 8 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(root / "labels.parquet"))
    return str(root)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, corpus, tmp_path):
    documents, seen = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = documents.columns
        stage(spark, documents, corpus).write.parquet(str(tmp_path / name))
        documents = spark.read.parquet(str(tmp_path / name))
        seen[name] = documents
        assert name == "packing" or documents.columns == columns
    clean = {i for i in range(400) if i % 8}
    ids = lambda name: [r.doc_id for r in seen[name].select("doc_id").collect()]
    assert not seen["toxicity"].where(F.col("text").contains("zzvile")).count() and clean <= set(ids("toxicity"))
    assert len(clean & set(ids("quality"))) >= 0.98 * len(clean)
    unique = ids("near_duplicates")
    assert not any(i and i >= 1000 for i in unique) and unique.count(2) == 1 and set(ids("quality")) & clean == set(unique) & clean
    assert set(ids("packing")) == set(ids("mixing")) and len(ids("mixing")) > len(unique)
    assert all(r.length == len(r.ids) > 0 for r in seen["packing"].collect())


def test_no_documents_give_no_sequences(spark, corpus):
    documents = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, corpus).count() == 0
