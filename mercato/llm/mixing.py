"""Mixing sources to target weights by entropy balancing.

Of all ways to repeat documents so that each source gives its target number of
words, the mix should depart least from the corpus as it is.  With a word as
the unit, so that no length is favoured, the departure is the entropy of the
documents' rates relative to 1, and the best rate of a document is e to the
power of its source's multiplier.  Newton's method finds the multipliers, all
sources at once, from sums that Spark has made.  Rates are then rounded into
copies: whole ones for all documents of a source, and one more for the first
documents in an order by hash, until the target is met to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.joins import broadcast_if_small
from mercato.operators.ranking import global_position
from mercato.plans.store import run_folder

#: Parts of the order by hash; only one part of a source is looked at document by document.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Words without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) with target: ``share`` of all words, divided by weight.

    The weights are dealt out in turn to the sources in order, a null one
    last.  No target exceeds ``most`` times its source's size; what is left
    goes to the others by weight.
    """
    placed = global_position(sources, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    placed = placed.select("source", "source_size", weight.alias("weight")).checkpoint()
    limit = most * F.col("source_size")
    total = share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        # Sources below the common level per weight have reached their limit.
        at_limit = limit <= level * F.col("weight")
        row = placed.agg(
            F.count(F.when(at_limit, 1)).alias("full"), F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row.full == full or not row.open:
            break
        full, level = row.full, (total - row.given) / row.open
    return placed.select("source", "source_size", F.least(limit, level * F.col("weight") if row.open else limit).alias("target"))


def balance(sources: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """``sources`` (source, source_size, target) with rate, at which the source's documents give its target.

    Each step solves the dual's Newton equations, whose matrix is diagonal as
    a word has one source.  From the second step on, all multipliers fall
    towards the solution.
    """
    sums = sources.withColumn("multiplier", F.lit(0.0)).checkpoint()
    given = F.col("source_size") * F.exp("multiplier")
    some = (F.col("target") > 0) & (F.col("source_size") > 0)
    while True:
        gap = sums.where(some).agg(F.max(F.abs(given / F.col("target") - 1))).first()[0]
        if gap is None or gap <= tolerance:
            break
        step = F.when(some, F.greatest(F.col("target") / given - 1, F.lit(-1.0))).otherwise(0.0)
        sums = sums.withColumn("multiplier", F.col("multiplier") + F.least(step, F.lit(1.0))).checkpoint()
    return sums.withColumn("rate", F.when(some, F.exp("multiplier")).otherwise(0.0)).drop("multiplier")


def mix(
    documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, broadcast_rows: int = 100_000,
) -> DataFrame:
    """One row for each document: id, size, source_size, target, rate, taken and copies.

    ``taken`` counts the words that the mix takes from the document, repeats
    counted; where a source's target falls within a document, its last copy is
    cut.  ``copies`` rounds this to whole documents.  A null text has size
    0; documents of size 0 are neither taken nor copied.  Documents without a
    source form one source.  The result depends on ids and sizes alone.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "mix-sizes")
    sized = documents.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    order = F.xxhash64("id", "size", F.lit("mix"))
    sized.withColumn("order", order).withColumn("part", F.pmod(order, F.lit(PARTS)).cast("int")).write.parquet(folder)
    sized = spark.read.parquet(folder)
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("size")).checkpoint()
    sources = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = balance(source_targets(sources, weights, share, most))
    whole = F.floor(F.col("rate") + 1e-9)
    extra = F.greatest(F.round("target").cast("long") - whole * F.col("source_size"), F.lit(0))
    rates = rates.withColumn("whole", whole).withColumn("extra", extra)
    before = F.sum("size").over(Window.partitionBy("source").orderBy("part")) - F.col("size")
    placed = parts.withColumn("before", before).join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    # The part in which a source's extra copies end; each source has one.
    last = F.struct("part", "before")
    ends = placed.groupBy("of", "source_size", "target", "rate", "whole", "extra").agg(F.max(F.when(F.col("before") <= F.col("extra"), last)).alias("last"))
    joined = sized.join(broadcast_if_small(ends, broadcast_rows), F.col("source").eqNullSafe(F.col("of")))
    earlier, inside = F.col("part") < F.col("last.part"), F.col("part") == F.col("last.part")
    running = F.sum("size").over(Window.partitionBy("source", "part").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("extra") - F.col("last.before") - F.coalesce(running, F.lit(0))
    columns = [F.col("id").alias(id), "size", "source_size", "target", "rate"]
    result = lambda rows, more: rows.withColumn("more", more).select(
        *columns, (F.col("whole") * F.col("size") + F.col("more")).alias("taken"),
        (F.col("whole") * (F.col("size") > 0).cast("int") + (2 * F.col("more") > F.col("size")).cast("int")).cast("int").alias("copies"),
    )
    outside = result(joined.where(~inside), F.when(earlier, F.col("size")).otherwise(0))
    return outside.unionByName(result(joined.where(inside), F.least(F.greatest(left, F.lit(0)), F.col("size"))))


def repeated(documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """``documents``, each row as often as ``mix`` copies it.

    Rows alike in id and size share their copies: each gets the whole copies
    that all of them have, and as many of them as needed get one more.
    """
    mixed = mix(documents, id, text, source, **options)
    copies = mixed.groupBy(F.col(id).alias("__id"), F.col("size").alias("__size")).agg(F.sum("copies").alias("__sum"), F.count("*").alias("__rows"))
    rows = documents.withColumn("__words", word_count(F.col(text)))
    joined = rows.join(copies, F.col(id).eqNullSafe(F.col("__id")) & (F.col("__words") == F.col("__size")))
    each = F.floor(F.col("__sum") / F.col("__rows"))
    alone = joined.withColumn("__copies", each)
    # Copies left over where such rows got unequal numbers.
    uneven = joined.where(F.col("__sum") % F.col("__rows") > 0)
    number = F.row_number().over(Window.partitionBy("__id", "__size").orderBy(F.xxhash64(text)))
    more = uneven.withColumn("__copies", (number <= F.col("__sum") % F.col("__rows")).cast("long"))
    both = alone.unionByName(more).where("__copies > 0")
    return both.select(*documents.columns, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")).drop("__copy")
