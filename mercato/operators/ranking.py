"""Global ordering helpers that never pull a whole ordering into one task.

A window without ``partitionBy`` moves every row to a single task.  Here a
global position is computed from a range-partitioned sort instead: each
task numbers its own sorted slice, the per-slice row counts (one row per
partition, a bounded size) give every slice its offset, and a broadcast
join adds the offset back.  The sorted slices are checkpointed to the
shared checkpoint folder first, so both passes see the same slices even if
an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    from mercato.plans.store import shared_root

    shared_root(df.sparkSession)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row under ``order`` (make ties unique in ``order``)."""
    _ensure_checkpoint_dir(df)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per non-empty partition: a size bounded by the partition count.
    sizes = sorted((r["_part"], r["_n"]) for r in counts.collect())
    offsets, running = [], 0
    for p, n in sizes:
        offsets.append((p, running))
        running += n
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    local = F.col("_mid") - F.shiftleft(part, _ROW_BITS)
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offset_df), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_offset", "_mid")
    )


def with_previous_row(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "previous_",
    descending: bool = False,
) -> DataFrame:
    """Each row with ``carry`` columns of the row before it in its group (NULL for the first).

    Rows are numbered by one global sort on (group, order) and joined to the
    row numbered one less: an equi-join on a unique number, so a group holding
    a large share of all rows is spread over every task instead of one.  With
    ``descending`` the order runs backwards, which gives the next row instead.
    """
    ordering = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order]
    keys = [*[F.col(c).asc_nulls_first() for c in group], *ordering]
    numbered = global_position(df, keys, "_pos")
    before = numbered.select(
        (F.col("_pos") + 1).alias("_pos"),
        *[F.col(c).alias(f"_g_{c}") for c in group],
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
    )
    joined = numbered.join(before, "_pos", "left")
    same_group = F.lit(True)
    for c in group:
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return joined.select(
        *df.columns,
        *[F.when(same_group, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in carry],
    )
