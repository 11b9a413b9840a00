"""Quality rules for documents and for the hosts they come from.

Rules count things in a whole text.  A host's share of documents that fail a
rule says more about its other documents than one text can, but a small host
shows it badly.  The shares of all hosts therefore give a beta prior, which
pulls a host's share toward the usual one by as much as its few documents
leave open.  Documents of a host whose share is still too high are not kept.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm import text as tx
from mercato.operators.joins import broadcast_if_small
from mercato.plans.store import run_folder

WINDOW = 8
_LINES = tx.byte_classes({"\n": 0}, 1)
_SYMBOLS = tx.byte_classes({"#*$%&|<>": 1}, 0).astype(bool)
COUNTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def _repeats(code: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks all entries whose code occurs twice or more in the same text."""
    key = tx.scramble(code + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    marked = np.zeros(len(key), bool)
    marked[order[1:][same]] = True
    marked[order[:-1][same]] = True
    return marked


def count(texts: pa.Array) -> list[np.ndarray]:
    """For each text, the figures named in ``COUNTS``.

    Words have no ASCII white space; word_chars counts their code points.
    n_lines counts lines with a word, n_dup_lines those of them that equal an
    earlier line, n_repeat_words the words in any window of eight words that
    occurs twice or more in the text.
    """
    data, bounds = tx.text_bytes(texts)
    n = len(texts)
    w = tx.words(texts, tx.SPACED)
    per_text = lambda marked, at: np.array([np.count_nonzero(marked[at[i] : at[i + 1]]) for i in range(n)], np.int64)
    own, at = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    characters = ((own & 0xC0) != 0x80) & (tx.SPACED[own] == 1)

    lines = tx.words(texts, _LINES)
    real = np.searchsorted(w.start, lines.end) > np.searchsorted(w.start, lines.start)
    text = lines.texts()[real]
    code = lines.code[real]
    order = np.lexsort((code, text))
    again = np.zeros(len(code), bool)
    again[1:] = (code[order][1:] == code[order][:-1]) & (text[order][1:] == text[order][:-1])

    window = np.zeros(max(len(w.code) - WINDOW + 1, 0), np.uint64)
    for i in range(WINDOW):
        window = tx.scramble(window) + w.code[i : i + len(window)]
    text_of_word = w.texts()
    whole = np.flatnonzero(text_of_word[: len(window)] == text_of_word[WINDOW - 1 :]) if len(window) else np.empty(0, np.int64)
    start = whole[_repeats(window[whole], text_of_word[whole])]
    change = np.zeros(len(w.code) + 1, np.int32)
    change[start] += 1
    change[start + WINDOW] -= 1
    return [
        np.diff(w.bounds), per_text(characters, at), per_text(_SYMBOLS[own], at),
        np.bincount(text, minlength=n), np.bincount(text[order][again], minlength=n),
        per_text(np.cumsum(change[:-1]) > 0, w.bounds),
    ]


#: What makes a single document fail, by rule.
RULES: dict[str, Column | str] = {
    "short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 50 * n_words",
}


def _prior(hosts: DataFrame, rules: Mapping[str, str]) -> dict[str, tuple[float, float]]:
    """For each rule, the beta distribution (failures, passes) with the mean and spread of the hosts' shares."""
    figures = []
    for rule in rules:
        share = F.col(rule) / F.col("documents")
        figures += [
            F.sum(rule).alias(f"{rule}_sum"), F.avg(share).alias(f"{rule}_avg"), F.var_pop(share).alias(f"{rule}_var"),
        ]
    row = hosts.agg(F.sum("documents").alias("n"), F.avg(1 / F.col("documents")).alias("small"), *figures).first()
    out = {}
    for rule in rules:
        if not row.n:
            out[rule] = (1.0, 1.0)
            continue
        mean = (row[f"{rule}_sum"] + 0.5) / (row.n + 1)
        chance = mean * (1 - mean)
        # Part of the spread is chance: hosts with few documents vary without differing.
        spread = max(row[f"{rule}_var"] - chance * row.small, chance / 1000)
        strength = min(max(chance / spread - 1, 2.0), 1000.0)
        out[rule] = (mean * strength, (1 - mean) * strength)
    return out


def judge(
    documents: DataFrame, text: str = "text", host: str = "source", rules: Mapping[str, str] = RULES,
    most_failing: float = 0.6, broadcast_rows: int = 100_000,
) -> DataFrame:
    """All documents without their text, with the counts, a boolean for each rule, host_failing and host_kept.

    ``host_failing`` is the host's highest shrunken share of documents that
    fail one rule; above ``most_failing`` its documents are not kept.
    Documents without a host have no such share and are kept.  A null or
    empty text has no words.  Repeated rows stay and count each time.  Input
    columns with one of the new names are replaced.
    """
    spark = documents.sparkSession
    taken = {r.lower() for r in rules} | {"host_failing", "host_kept"}
    plain = documents.select(*(c for c in documents.columns if c.lower() not in taken))
    counted = tx.with_text_columns(plain, text, COUNTS, count)
    # Written once: the texts are read once for both the hosts' shares and the result.
    folder = run_folder(spark, "rule-counts")
    counted.select("*", *(F.expr(rule).alias(name) for name, rule in rules.items())).write.parquet(folder)
    counted = spark.read.parquet(folder)
    hosts = counted.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("__host")).agg(
        F.count("*").alias("documents"), *(F.sum(F.col(r).cast("long")).alias(r) for r in rules)
    )
    prior = _prior(hosts, rules)
    shares = [(F.col(r) + prior[r][0]) / (F.col("documents") + sum(prior[r])) for r in rules]
    verdicts = hosts.select("__host", (F.greatest(*shares) if len(shares) > 1 else shares[0]).alias("host_failing"))
    joined = counted.join(broadcast_if_small(verdicts, broadcast_rows), F.col(host) == F.col("__host"), "left").drop("__host")
    return joined.withColumn("host_kept", F.coalesce(F.col("host_failing") <= most_failing, F.lit(True)))
