"""Join helpers with explicit size checks and skew handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; scans no more than ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked and Spark plans a shuffle
    join (or adaptive execution converts it at run time if it turns out small).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def merged_if_large(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df``, marked to be joined by shuffle and merge if it has more than ``max_rows`` rows.

    Spark judges a stored table by its compressed files, and would collect on
    the driver, to broadcast them, many more rows than their size suggests.
    """
    return df if row_count_at_most(df, max_rows) else df.hint("merge")


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str, max_rows: int = 200_000) -> DataFrame:
    """``facts`` with the columns of ``dimension``, which has one row per ``key``; facts without one keep NULLs.

    A dimension within ``max_rows`` is broadcast.  A larger one never is,
    however small Spark estimates it to be: both sides are shuffled and merged, and
    adaptive execution divides a key that holds a large part of all facts
    over several tasks.
    """
    small = row_count_at_most(dimension, max_rows)
    return facts.join(F.broadcast(dimension) if small else dimension.hint("merge"), key, "left")
