"""License statements in texts, by diagonal voting.

Every two words of every text that stand together, or with one word between
them, are looked up in the known statements, so one changed word hides no other.
A text position minus the statement position is a diagonal: all hits of one
verbatim copy share it, and an inserted or missing word moves the rest to a
neighbouring one.  Hits are counted by diagonal, neighbours are merged into
spans, and a span counts if it holds enough of the statement's words in about
its length, with those that tell one license from another.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters that separate words; A-Z count as a-z, and all characters outside ASCII belong to words.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Short names of licenses that a text may name, by the exact words.
PHRASES: dict[str, str] = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Longer statements, found also with a few words changed.
STATEMENTS: dict[str, str] = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "you may not use this file except in compliance with the license": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under the creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "all-rights-reserved",
}

#: Words that a statement holding them must show unchanged and together, for other licenses differ in them alone.
DECIDING = ("mit", "apache", "version 2", "by nc", "noncommercial", "gnu general", "version 3", "mozilla", "all rights reserved")


def _folded(text: Column) -> Column:
    """A-Z as a-z.  Lowering also turns the Kelvin sign and dotted capital I into ASCII, so they go first."""
    plain = F.coalesce(text.cast("string"), F.lit(""))
    return F.lower(F.when(plain.rlike("[Kİ]"), F.translate(plain, "Kİ", "ıı")).otherwise(plain))


def _needed(words: list[str], deciding: Sequence[str]) -> list[list[int]]:
    """Sets of pairs, numbered as in ``_templates``, of each of which a span must have one."""
    needed = []
    for phrase in map(str.split, deciding):
        for i in range(len(words) - len(phrase) + 1):
            if words[i : i + len(phrase)] == phrase:
                single = [2 * i - 2, 2 * i, 2 * i - 3, 2 * i + 1]
                needed += [[2 * j] for j in range(i, i + len(phrase) - 1)] or [single]
    return needed


def _templates(phrases: Mapping[str, str], statements: Mapping[str, str], deciding: Sequence[str]) -> list[tuple]:
    """A row for each pair of words; pair 2i is words i and i + 1, pair 2i + 1 is words i and i + 2."""
    rows = []
    for exact, known in ((True, phrases), (False, statements)):
        for text, label in known.items():
            words = text.split()
            if len(words) < 3:
                raise ValueError(f"a statement needs 3 words: {text}")
            needed = [] if exact else _needed(words, deciding)
            rows += [
                (exact, text, label, len(words), needed, 2 * i + gap, gap, words[i], words[i + 1 + gap])
                for gap in (0, 1) for i in range(len(words) - 1 - gap)
            ]
    return rows


def scan(
    documents: DataFrame, id: str = "doc_id", text: str = "text", phrases: Mapping[str, str] = PHRASES,
    statements: Mapping[str, str] = STATEMENTS, shift: int = 3, least: float = 0.7,
    deciding: Sequence[str] = DECIDING,
) -> DataFrame:
    """One row for each document: id, n_words, its exact phrases and all licenses found.

    n_phrases counts the places of ``phrases``; first_word and last_word are
    the first word's number of the first and the last of them, phrase_labels
    their sorted labels.  ``labels`` adds those of statements of whose words
    at least the share ``least``, and all ``deciding`` ones, stand in one span
    in order; ``share`` is the highest
    such share, 1 for a phrase, 0 if nothing was found; ``spans`` has label,
    first word, number of words and share.  A null text is empty.  Repeated
    rows stay, each with the full result.
    """
    spark = documents.sparkSession
    # A document is known by id and text, for ids may repeat; rows alike in both have the same result.
    own = documents.select(F.col(id).alias("id"), F.xxhash64(F.col(text).cast("string"), F.octet_length(text)).alias("hash"), _folded(F.col(text)).alias("text"))
    words = F.array_remove(F.split("text", _GAPS), "")
    lists = own.select("id", "hash", words.alias("a"))
    runs = F.arrays_zip("a", F.expr("slice(a, 2, greatest(size(a), 1))").alias("b"), F.expr("slice(a, 3, greatest(size(a), 1))").alias("c"))
    placed = lists.select("id", "hash", F.posexplode(runs).alias("place", "run"))
    pair = lambda gap, a, b: F.xxhash64(F.lit(gap), F.col(a), F.col(b))
    hashed = placed.select("id", "hash", "place", F.explode(F.array(pair(0, "run.a", "run.b"), pair(1, "run.a", "run.c"))).alias("pair"))
    known = spark.createDataFrame(
        _templates(phrases, statements, deciding),
        "exact boolean, statement string, label string, length int, needed array<array<int>>, at int, gap int, a string, b string",
    ).withColumn("pair", F.xxhash64("gap", "a", "b")).drop("a", "b")
    # The statements are the caller's own short list.
    hits = hashed.join(F.broadcast(known), "pair").drop("pair").distinct()
    statement = ["id", "hash", "exact", "statement", "label", "length", "needed"]
    diagonals = hits.groupBy(*statement, (F.col("place") - F.floor(F.col("at") / 2)).alias("diagonal")).agg(
        F.collect_set("at").alias("found"), F.min("place").alias("first"), F.max(F.col("place") + F.col("gap") + 2).alias("end")
    )
    along = Window.partitionBy(*statement).orderBy("diagonal", "first")
    # Copies of a short statement in a row lie closer than the shift, but no closer than its length.
    nearby = F.least(F.lit(shift), F.col("length") - 3)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(nearby), F.lit(True))
    numbered = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
    spans = numbered.groupBy(*statement, "span").agg(
        F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"), F.min("first").alias("first"), F.max("end").alias("end")
    )
    pair_words = F.expr("flatten(transform(found, x -> array(x div 2, x div 2 + 1 + x % 2)))")
    share = F.size(F.array_distinct(pair_words)) / F.col("length")
    decided = F.forall("needed", lambda pairs: F.arrays_overlap(pairs, F.col("found")))
    length = F.col("end") - F.col("first")
    real = F.when(F.col("exact"), share == 1).otherwise((share >= least) & decided & (length <= F.col("length") + 2 * shift))
    spans = spans.withColumn("share", share).where(real)
    phrase = lambda value: F.when(F.col("exact"), value)
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = spans.groupBy("id", "hash").agg(
        F.count(phrase(F.lit(1))).alias("n_phrases"), F.min(phrase(F.col("first"))).cast("long").alias("first_word"),
        F.max(phrase(F.col("first"))).cast("long").alias("last_word"), joined(phrase(F.col("label"))).alias("phrase_labels"),
        joined(F.col("label")).alias("labels"), F.max("share").alias("share"),
        F.array_sort(F.collect_set(F.struct("first", length.alias("words"), "label", "share"))).alias("spans"),
    ).withColumnsRenamed({"id": "__id", "hash": "__hash"})
    sizes = own.select("id", "hash", F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")).cast("long").alias("n_words"))
    all_rows = sizes.join(found, F.col("id").eqNullSafe(F.col("__id")) & (F.col("hash") == F.col("__hash")), "left")
    return all_rows.select(
        F.col("id").alias(id), "n_words", F.coalesce("n_phrases", F.lit(0).cast("long")).alias("n_phrases"), "first_word", "last_word",
        F.coalesce("phrase_labels", F.lit("")).alias("phrase_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("share", F.lit(0.0)).alias("share"), "spans",
    )
