"""Reproducible whole-order samples for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def sample_orders(lines: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """All lines of a hash-chosen ``fraction`` of order ids.

    The choice depends only on the order id and the seed, so every line of an
    order is in or out together, reruns give the same sample, and no shuffle
    is needed.
    """
    bucket = F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(_BUCKETS))
    return lines.where(bucket < F.lit(int(round(fraction * _BUCKETS))))
