"""Structured Streaming jobs over raw loads arriving as files.

Each raw table arrives as Parquet (or CSV) files under ``<source>/<table>``,
in arrival folders that may hold several load stamps.  Streams use the file source with a checkpoint,
so progress (which files were processed) survives a stop and restart, and
run with ``Trigger.AvailableNow``: every start processes what has arrived
and stops.  A micro-batch may hold several load stamps, which every handler
takes in order.  Loads must arrive in the order of their stamps: the order
fact and the deduplicated lines keep what came first.

State that must outlive a micro-batch (running totals, seen keys, the order
fact) lives in ``TableStore`` tables.  Each handler commits its new version
with the micro-batch id in the commit note and skips a batch id it has
already committed, so a batch replayed after a failure is applied once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.incremental import FACT_MONTH, ORDER_KEY
from mercato.operators.replay import replay_order_fact, replayed_order_batch
from mercato.operators.staging import stg_customers, stg_order_items, stg_orders
from mercato.plans.store import TableStore, computed_once, read_if_written
from mercato.schemas import (
    ALL_TABLES,
    CUSTOMERS,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    TableSpec,
)
from mercato.sources.raw import typed_columns

ARRIVAL_FOLDER = "arrival"

# Files are read however old they are; by default a stream silently skips
# those more than a week older than the newest.
MAX_FILE_AGE = "36500d"

# Rows of a landed file.  A task reads a whole file, so a large month in one
# file would keep a single core busy.
FILE_ROWS = 100_000


def raw_stream(spark: SparkSession, source: str, spec: TableSpec, max_files: int | None = None) -> DataFrame:
    """A stream of one raw table's text rows (with loaded_at) from ``<source>/<table>``."""
    schema = spec.text_schema(with_stamp=True).add(ARRIVAL_FOLDER, T.StringType())
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source.rstrip('/')}/{spec.name}").drop(ARRIVAL_FOLDER)


def land_stream_files(df: DataFrame, spec: TableSpec, source: str, by_month: bool = False) -> None:
    """Append raw rows as Parquet files, one arrival folder per load month (what a stream reads).

    A month too large for one task is written by several, in files of at most
    ``FILE_ROWS`` rows.  With ``by_month`` the rows come from files that hold
    one month each, and are passed on without a shuffle.
    """
    out = df.select(*spec.columns, LOADED_AT).withColumn(
        ARRIVAL_FOLDER, F.date_format(LOADED_AT, "yyyy-MM")
    )
    out = out if by_month else out.hint("rebalance", ARRIVAL_FOLDER)
    out.write.mode("append").option("maxRecordsPerFile", FILE_ROWS).partitionBy(ARRIVAL_FOLDER).parquet(
        f"{source.rstrip('/')}/{spec.name}"
    )


def _last_batch(store: TableStore) -> int:
    commit = store.latest_commit()
    if commit is None or not commit.get("note"):
        return -1
    found = re.search(r"batch=(\d+)", commit["note"])
    return int(found.group(1)) if found else -1


def run_available(query_builder: Callable[[], object]) -> None:
    """Start a stream with the AvailableNow trigger and wait until it has caught up."""
    query = query_builder()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _start(stream: DataFrame, handler, checkpoint: str, name: str, read_once: bool = False):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if read_once:
            handler(batch, batch_id)
            return
        # Kept while it is handled, for most handlers read their batch several times.
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return (
        stream.writeStream.queryName(name)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's own part of a table; a replayed batch replaces it."""
    rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def _once_per_batch(store: TableStore, update: Callable[[DataFrame | None, DataFrame], DataFrame]):
    """foreachBatch handler that commits ``update(current, batch)`` once per batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _last_batch(store):
            return
        store.commit(update(store.current(), batch), note=f"batch={batch_id}")

    return handle


# daily order counts -----------------------------------------------------------

LATENESS_DAYS = 4


def daily_order_counts(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Order rows per (purchase date, status), dropping rows loaded too late for their day.

    A row counts only when it was loaded before midnight at the start of the
    fourth day after its purchase date.  ``<work>/late_rows`` has the number
    of rows that each micro-batch dropped as late.
    """
    counts = TableStore(spark, f"{work}/counts")
    day = F.to_date("order_purchased_at")
    late = F.col(LOADED_AT) >= F.date_add(day, LATENESS_DAYS).cast("timestamp_ntz")

    def purchased(batch: DataFrame) -> DataFrame:
        return stg_orders(batch).where(F.col("order_purchased_at").isNotNull())

    def update(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        fresh = purchased(batch).where(~late).groupBy(day.alias("purchase_date"), "order_status").agg(
            F.count(F.lit(1)).alias("order_rows")
        )
        if current is not None:
            fresh = current.unionByName(fresh).groupBy("purchase_date", "order_status").agg(
                F.sum("order_rows").alias("order_rows")
            )
        return fresh

    store_update = _once_per_batch(counts, update)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(purchased(batch).agg(F.count_if(late).alias("late_rows")), batch_id, f"{work}/late_rows")
        store_update(batch, batch_id)

    stream = raw_stream(spark, source, ORDERS, max_files)
    run_available(lambda: _start(stream, handle, f"{work}/_checkpoint", "daily_order_counts"))
    return counts.current()


# deduplicated order lines -------------------------------------------------------


def dedup_order_items(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Order lines with each (order_id, order_item_id) kept at its first arrival.

    A key with a NULL part is never a repeat, so each such line is kept.
    Within a micro-batch the earliest stamp of a key wins; keys already kept
    by earlier batches are dropped by an anti join with the kept lines.  Each
    batch writes only its own partition of ``<work>/lines`` (partition
    overwrite), so a replayed batch replaces its own output and compares
    only with earlier batches; seen keys survive restarts because they are
    the stored lines themselves, and nothing already written is rewritten.
    """
    lines_path = f"{work}/lines"
    key = ["order_id", "order_item_id"]

    def kept_before(batch_id: int) -> DataFrame | None:
        lines = read_if_written(spark, lines_path)
        return None if lines is None else lines.where(F.col("batch_id") < batch_id).select(*key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = stg_order_items(batch, keep_loaded_at=True)
        row = F.struct(*[F.col(c) for c in staged.columns])
        keyless = F.col(key[0]).isNull() | F.col(key[1]).isNull()
        first = staged.where(~keyless).groupBy(*key).agg(F.min_by(row, F.col(LOADED_AT)).alias("r")).select("r.*")
        seen = kept_before(batch_id)
        new = first if seen is None else first.join(seen, key, "left_anti")
        _write_batch(new.select(*staged.columns).unionByName(staged.where(keyless)), batch_id, lines_path)

    stream = raw_stream(spark, source, ORDER_ITEMS, max_files)
    run_available(lambda: _start(stream, handle, f"{work}/_checkpoint", "dedup_order_items"))
    return spark.read.parquet(lines_path).drop("batch_id")


# running seller totals ---------------------------------------------------------


def seller_running_totals(
    spark: SparkSession, source: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Per seller: lines, priced lines, product revenue and latest load stamp, kept current."""
    totals = TableStore(spark, f"{work}/totals")
    money = T.DecimalType(38, 2)

    def update(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        staged = stg_order_items(batch, keep_loaded_at=True)
        fresh = staged.groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("price").alias("priced_lines"),
            F.coalesce(F.sum("price"), F.lit(0)).cast(money).alias("product_revenue"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
        if current is None:
            return fresh
        return current.unionByName(fresh).groupBy("seller_id").agg(
            F.sum("lines").alias("lines"),
            F.sum("priced_lines").alias("priced_lines"),
            F.sum("product_revenue").cast(money).alias("product_revenue"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    stream = raw_stream(spark, source, ORDER_ITEMS, max_files)
    run_available(
        lambda: _start(stream, _once_per_batch(totals, update), f"{work}/_checkpoint", "seller_totals", read_once=True)
    )
    return totals.current()


# overdue orders --------------------------------------------------------------------


def overdue_orders(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Each order once, with the first load stamp at which its estimate had passed without a delivery.

    The clock is the load stamp, so an order can fall due in a load that brings
    no row of it.  ``<work>/orders`` keeps each order's latest estimate and
    status, and whether it was delivered or reported; it is laid out by the
    month of the estimate, so only months with new or due orders are written
    again.  A micro-batch's reports are written before its state, and a
    replayed one replaces them, so none is lost or repeated.
    """
    known, reports = TableStore(spark, f"{work}/orders", month_of="estimated_delivery_at"), f"{work}/reports"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One row for each load; rejected lines move the clock too.
        stamps = [str(r[0]) for r in batch.select(LOADED_AT).distinct().dropna().orderBy(LOADED_AT).collect()]
        if batch_id <= _last_batch(known) or not stamps:
            return
        clock, estimate = F.lit(stamps).cast("array<timestamp_ntz>"), F.col("estimated_delivery_at")
        rows = stg_orders(batch).where("order_id IS NOT NULL").groupBy("order_id", LOADED_AT).agg(
            F.max("order_estimated_delivery_at").alias("estimated_delivery_at"), F.max("order_status").alias("order_status"),
            F.bool_or(F.col("order_delivered_at").isNotNull()).alias("closed"),
        )
        before = known.current()
        if before is not None:
            seen = before.join(rows.select("order_id").distinct().withColumn("seen", F.lit(True)), "order_id", "left")
            due = ~F.col("closed") & (estimate < F.lit(stamps[-1]).cast("timestamp_ntz"))
            rows = rows.unionByName(seen.where(F.col("seen") | due).select(*rows.columns))
        # An order has at most one row for each load here.
        so_far = Window.partitionBy("order_id").orderBy(LOADED_AT)
        rows = rows.select(
            "order_id", LOADED_AT, "order_status", F.max(estimate).over(so_far).alias("estimated_delivery_at"),
            F.max("closed").over(so_far).alias("closed"), F.lead(LOADED_AT).over(so_far).alias("until"),
        )
        late = F.filter(clock, lambda s: (s > estimate) & (s >= F.col(LOADED_AT)) & (F.col("until").isNull() | (s < F.col("until"))))
        rows = computed_once(rows.withColumn("reported_at", F.when(~F.col("closed"), F.get(late, 0))), "overdue")
        report = F.struct("reported_at", "estimated_delivery_at", "order_status")
        found = rows.where("reported_at IS NOT NULL").groupBy("order_id").agg(F.min_by(report, "reported_at").alias("first"))
        _write_batch(found.select("order_id", "first.*"), batch_id, reports)
        latest = rows.groupBy("order_id").agg(
            F.max(LOADED_AT).alias(LOADED_AT), F.max(estimate).alias("estimated_delivery_at"), F.max_by("order_status", LOADED_AT).alias("order_status"),
            F.bool_or(F.col("closed") | F.col("reported_at").isNotNull()).alias("closed"),
        )
        known.merge(latest, ORDER_KEY, note=f"batch={batch_id}")

    stream = raw_stream(spark, source, ORDERS, max_files)
    run_available(lambda: _start(stream, handle, f"{work}/_checkpoint", "overdue_orders"))
    columns = "order_id string, reported_at timestamp_ntz, estimated_delivery_at timestamp_ntz, order_status string"
    found = read_if_written(spark, reports)
    return spark.createDataFrame([], columns) if found is None else found.select("order_id", "reported_at", "estimated_delivery_at", "order_status")


# quality monitor -----------------------------------------------------------------


def quality_monitor(
    spark: SparkSession, source: str, work: str, tables: Iterable[TableSpec] = ALL_TABLES,
    max_files: int | None = None,
) -> DataFrame:
    """Per table and load stamp: rows and load rejects, one row appended per table and load.

    The tables' streams are unioned into one stream of (table, stamp, row)
    envelopes, so one checkpoint tracks all of them.
    """
    specs = tuple(tables)
    out = f"{work}/monitor"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = []
        for spec in specs:
            rows = _open_envelope(batch, spec)
            _, ok = typed_columns(rows, spec)
            parts.append(
                rows.groupBy(LOADED_AT).agg(
                    F.count(F.lit(1)).alias("rows"), F.count_if(~ok).cast("long").alias("rejected_rows")
                ).select(F.lit(spec.name).alias("table_name"), LOADED_AT, "rows", "rejected_rows")
            )
        per_load = parts[0]
        for p in parts[1:]:
            per_load = per_load.unionByName(p)
        _write_batch(per_load, batch_id, out)

    streams = [_envelope(raw_stream(spark, source, spec, max_files), spec) for spec in specs]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    run_available(lambda: _start(union, handle, f"{work}/_checkpoint", "quality_monitor"))
    return spark.read.parquet(out).drop("batch_id")


# order fact upserts -------------------------------------------------------------

_FACT_TABLES = (ORDERS, ORDER_ITEMS, PAYMENTS, CUSTOMERS)


def _envelope(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(
        F.lit(spec.name).alias("table_name"),
        LOADED_AT,
        F.array(*spec.columns).alias("payload"),
    )


def _open_envelope(batch: DataFrame, spec: TableSpec) -> DataFrame:
    rows = batch.where(F.col("table_name") == spec.name)
    return rows.select(*(F.get("payload", i).alias(c) for i, c in enumerate(spec.columns)), LOADED_AT)


def order_fact_upserts(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Keep the stored order fact current from streams of orders, lines, payments and customers.

    Each micro-batch appends its raw rows to ``<work>/raw/<table>`` (its own
    batch partition, so a replayed batch does not duplicate) and then
    applies one incremental run per load day it holds, in day order,
    starting from the stored fact and its watermark.
    """
    fact = TableStore(spark, f"{work}/fct_orders", month_of=FACT_MONTH)

    def raw_table(spec: TableSpec) -> DataFrame:
        table = read_if_written(spark, f"{work}/raw/{spec.name}")
        return spark.createDataFrame([], spec.text_schema(with_stamp=True)) if table is None else table.drop("batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _last_batch(fact):
            return
        for spec in _FACT_TABLES:
            _write_batch(_open_envelope(batch, spec), batch_id, f"{work}/raw/{spec.name}")
        first_new_day = batch.agg(F.min(F.to_date(LOADED_AT)).alias("d")).first()["d"]
        if first_new_day is None:
            return
        raw = {spec.name: raw_table(spec) for spec in _FACT_TABLES}
        staged = (
            stg_orders(raw[ORDERS.name]),
            stg_order_items(raw[ORDER_ITEMS.name], keep_loaded_at=True),
            stg_customers(raw[CUSTOMERS.name], keep_loaded_at=True),
        )
        current = fact.current()
        if current is None:
            from mercato.plans.pipeline import first_day

            fact.commit(replay_order_fact(*staged, first_day(raw)), note=f"batch={batch_id}")
        else:
            # Only the months the batch touches are rewritten.
            batch_rows = replayed_order_batch(*staged, first_new_day, current)
            fact.merge(batch_rows, ORDER_KEY, note=f"batch={batch_id}")

    streams = [_envelope(raw_stream(spark, source, spec, max_files), spec) for spec in _FACT_TABLES]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    run_available(lambda: _start(union, handle, f"{work}/_checkpoint", "order_fact_upserts"))
    return fact.current()


# exactly-once file ingestion ----------------------------------------------------


def ingest_new_files(
    spark: SparkSession, source: str, spec: TableSpec, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append newly arrived CSV drops of one table to its typed raw table, each file once.

    The file source's checkpoint remembers processed files across restarts; a
    file offered again under a name already processed is not read again.
    Rows that do not fit their type are left out (they are load rejects).
    """
    from mercato.sources.csv import NULL_MARKER
    from mercato.sources.ingest import STAMP_PARTITION, split_rejects

    schema = T.StructType(spec.text_schema().fields + STAMP_PARTITION.fields)
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("multiLine", spec.multiline)
        .option("enforceSchema", True)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    text = reader.csv(source).withColumn(LOADED_AT, F.col(LOADED_AT).cast("timestamp_ntz"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, _ = split_rejects(batch, spec)
        _write_batch(accepted, batch_id, target)

    run_available(lambda: _start(text, handle, checkpoint, f"ingest_{spec.name}"))
    return spark.read.parquet(target).drop("batch_id")
