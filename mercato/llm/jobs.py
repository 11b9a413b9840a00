"""The corpus operators applied to a folder of tables, each a function of (spark, root).

``root`` holds documents.parquet (doc_id, text, lang, source, n_chars),
labels.parquet (doc_id, quality, toxic) and embeddings.parquet (vec_id,
embedding).  Every job reads its whole table.  Where a job learns, documents
whose id has a given checksum are held out, so that its result can be judged.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm import host_rules, language_id, language_model, licenses, mixing, packing, quality, secret_scan, simhash, toxicity, vector_search
from mercato.llm.text import with_text_columns

TOXIC_FROM = 0.7


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning; one without an id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """The content of the tokenizer's rank file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is toxic, with the labelled examples that speak for it."""
    documents = _read(spark, root, "documents").select("doc_id", "text")
    index = toxicity.fit(documents, _read(spark, root, "labels").where(~held_out(3, 1)))
    return toxicity.score(documents, index).select(
        "doc_id", held_out(3, 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "nearest_ids", "nearest_cosines",
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and group of each document; groups are linked by at most 2 differing bits."""
    found = simhash.near_duplicates(_read(spark, root, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and statements in each document."""
    found = licenses.scan(_read(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.col("phrase_labels").alias("base_labels"), "labels", F.col("share").alias("score"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's perplexity under a model of trusted texts, its language's limit, and whether it is accepted."""
    documents = _read(spark, root, "documents").select("doc_id", "text", "lang")
    return quality.judge(documents, _read(spark, root, "labels").where("quality = 1"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of each document under a bigram model of the corpus, and under smoothed word counts."""
    documents = _read(spark, root, "documents").select("doc_id", "text")
    model = language_model.train(documents.where(~held_out(7, 2)))
    scores = language_model.score(documents, model)
    return scores.select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens if model else 0).cast("long").alias("train_tokens"), "base_score", "score",
    )


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule figures of each document, and whether it is kept by its own figures and by its source's."""
    judged = host_rules.judge(_read(spark, root, "documents").select("doc_id", "text", "source"))
    failed = F.col("short") | F.col("repeated_words")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("host_kept")).alias("kept"), "host_failing",
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product."""
    return vector_search.nearest(_read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of a document lies in sequences of at most 1024 tokens, with a checksum of its tokens."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            bounds, tokens = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(tokens[a:b]) for a, b in pairwise(bounds)]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", pa.array(sums, pa.int64()))

    packed = packing.pack(_read(spark, root, "documents"), tokenizer_ranks())
    fields = [T.StructField("ids_crc32", T.LongType()) if f.name == "ids" else f for f in packed.schema.fields]
    return packed.mapInArrow(checked, T.StructType(fields))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document, and the mixture found."""
    documents = _read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(documents.where(~held_out(3, 1)))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out(3, 1).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_share").alias("score"), "languages", "language_shares",
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with weighted sources takes from each document."""
    return mixing.mix(_read(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials, and how many of the kinds without a checksum."""
    plain = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s.kind.isin(*kinds))
    found = secret_scan.scan(_read(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain),
        F.sha2(listed(of(*plain)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that are not likely toxic."""
    index = toxicity.fit(documents, _read(spark, root, "labels"))
    return toxicity.score(documents, index, keep_text=True).where(F.col("toxicity") < TOXIC_FROM).select(*documents.columns)


def drop_low_quality(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that read like trusted ones."""
    judged = quality.judge(documents, _read(spark, root, "labels").where("quality = 1"), keep_text=True)
    return judged.where("accepted").select(*documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(documents, shingle=3, distance=2)


def repeat_to_weights(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mixing.repeated(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The tokens of all remaining documents, packed into sequences of at most 1024."""
    return packing.pack(documents, tokenizer_ranks())
