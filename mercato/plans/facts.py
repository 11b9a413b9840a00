"""Stored facts: full builds, incremental refreshes, keyed merges and watermarks.

Each job writes through a ``TableStore`` (new version, then commit-log
entry) and returns the committed content read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.incremental import (
    FACT_MONTH,
    LINE_KEY,
    ORDER_KEY,
    refresh_fct_order_items,
    refresh_fct_orders,
    watermark_column,
)
from mercato.plans.models import Models
from mercato.plans.store import TableStore, run_folder
from mercato.schemas import WATERMARK_FLOOR


def _store(spark: SparkSession, target: str | None, name: str) -> TableStore:
    return TableStore(spark, target or run_folder(spark, name), month_of=FACT_MONTH)


def store_fct_orders(
    spark: SparkSession, root: str, target: str | None = None, full_refresh: bool = False
) -> DataFrame:
    """Refresh the stored order fact at ``target`` from the raw tables under ``root``.

    A missing target (or ``full_refresh``) gets a full build; otherwise only
    order rows newer than the stored watermark are aggregated and upserted.
    """
    store = _store(spark, target, "fct_orders")
    refresh_fct_orders(store, Models.at(spark, root).line_details, full_refresh)
    return store.current()


def store_fct_order_items(
    spark: SparkSession, root: str, target: str | None = None, full_refresh: bool = False
) -> DataFrame:
    """Refresh the stored line fact at ``target`` from the raw tables under ``root``."""
    store = _store(spark, target, "fct_order_items")
    refresh_fct_order_items(store, Models.at(spark, root).line_details, full_refresh)
    return store.current()


def fct_orders_full_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build and store the order fact from scratch."""
    return store_fct_orders(spark, root, target, full_refresh=True)


def fct_order_items_full_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build and store the line fact from scratch."""
    return store_fct_order_items(spark, root, target, full_refresh=True)


def merge_into(spark: SparkSession, target: str, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``delta`` into the stored table at ``target`` by ``keys`` and commit the result."""
    store = TableStore(spark, target, month_of=FACT_MONTH)
    store.merge(delta, keys)
    return store.current()


def merge_orders(spark: SparkSession, target: str, delta: DataFrame) -> DataFrame:
    """Replace stored order-fact rows by order_id, insert the rest, keep untouched rows."""
    return merge_into(spark, target, delta, ORDER_KEY)


def merge_order_items(spark: SparkSession, target: str, delta: DataFrame) -> DataFrame:
    """Replace stored line-fact rows by (order_id, order_item_id)."""
    return merge_into(spark, target, delta, LINE_KEY)


def high_water_marks(spark: SparkSession, targets: Mapping[str, str]) -> DataFrame:
    """One row per stored fact: its greatest loaded_at, or the floor when it holds none."""
    parts = []
    for name, path in targets.items():
        current = TableStore(spark, path, month_of=FACT_MONTH).current()
        if current is None:
            part = spark.range(1).select(
                F.lit(WATERMARK_FLOOR).cast("timestamp_ntz").alias("high_water_mark")
            )
        else:
            part = current.agg(watermark_column(current).alias("high_water_mark"))
        parts.append(part.select(F.lit(name).alias("fact_name"), "high_water_mark"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_load_day(tables: Mapping[str, DataFrame]):
    """The earliest calendar day of loaded_at over the given raw tables (one scalar)."""
    days = [df.select(F.to_date("loaded_at").alias("d")) for df in tables.values()]
    union = days[0]
    for d in days[1:]:
        union = union.unionByName(d)
    return union.agg(F.min("d").alias("d")).first()["d"]


def replay_daily_loads(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The order fact as the daily incremental schedule leaves it after every load day.

    Computed in one distributed pass (see ``mercato.operators.replay``) and
    stored once; equal to running the incremental refresh once per load day.
    """
    from mercato.operators.replay import replay_order_fact
    from mercato.operators.staging import stg_customers, stg_order_items, stg_orders
    from mercato.sources.raw import read_sources

    raw = read_sources(spark, root, ["raw_orders", "raw_order_items", "raw_customers", "raw_payments"])
    fact = replay_order_fact(
        stg_orders(raw["raw_orders"]),
        stg_order_items(raw["raw_order_items"], keep_loaded_at=True),
        stg_customers(raw["raw_customers"], keep_loaded_at=True),
        first_load_day(raw),
    )
    store = _store(spark, target, "fct_orders_replay")
    store.commit(fact, note="replay of daily runs")
    return store.current()
