"""Audits of the raw loads: duplicates, versions, late loads, rejects, reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.metrics import calendar_days, money_sum
from mercato.operators.ranking import with_previous_row
from mercato.schemas import ALL_TABLES, LOADED_AT, TableSpec
from mercato.sources.raw import bad_fields, typed_columns


def duplicate_deliveries(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per non-NULL record key held by several rows: copies, loads and distinct versions.

    A version is a distinct row of all source columns (NULLs equal, exact
    text), ignoring loaded_at.  Counting is two-level (per key and version,
    then per key), so a key with very many copies is combined map-side.
    """
    key = spec.record_key
    keyed = raw.where(F.col(key).isNotNull())
    per_version = keyed.groupBy(
        F.col(key).alias("record_id"), F.struct(*[F.col(c) for c in spec.columns]).alias("v")
    ).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_version.groupBy("record_id").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    loads = keyed.groupBy(F.col(key).alias("record_id")).agg(F.count_distinct(LOADED_AT).alias("loads"))
    return (
        per_key.where(F.col("copies") > 1)
        .join(loads, "record_id")
        .select(
            F.lit(spec.name).alias("table_name"),
            "record_id",
            F.col("copies").cast("bigint").alias("copies"),
            "loads",
            F.col("versions").cast("bigint").alias("versions"),
        )
    )


def current_orders_snapshot(stg_orders: DataFrame) -> DataFrame:
    """Per order: its most recently loaded staged row, with copies and distinct loads."""
    chosen = F.struct(*[F.col(c) for c in stg_orders.columns])
    # Latest load first; among rows tied on it the greatest status, then the
    # latest delivery (a NULL sorts lowest inside a struct comparison); any
    # remaining tie goes to the greatest of the other columns, so the pick is
    # deterministic.
    first = [LOADED_AT, "order_status", "order_delivered_at"]
    rest = [c for c in stg_orders.columns if c not in first and c != "order_id"]
    order_key = F.struct(*[F.col(c) for c in first + rest])
    picked = stg_orders.groupBy("order_id").agg(
        F.max_by(chosen, order_key).alias("row"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(LOADED_AT).alias("loads"),
    )
    return picked.select(
        *[F.col(f"row.{c}").alias(c) for c in stg_orders.columns], "copies", "loads"
    )


def order_status_transitions(stg_orders: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) between successive deliveries of each order.

    Successive deliveries come from one global sort, not a window per order,
    so an order delivered very many times is no single task's work.
    """
    pairs = stg_orders.select("order_id", LOADED_AT, "order_status").distinct()
    moves = with_previous_row(pairs, ["order_id"], [LOADED_AT, "order_status"], [LOADED_AT, "order_status"])
    return (
        moves.where(F.col(f"previous_{LOADED_AT}").isNotNull())
        .groupBy(F.col("previous_order_status").alias("from_status"), F.col("order_status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


HISTORY_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "valid_from",
    "valid_to",
    "is_current",
)


def product_history(staged_products: DataFrame) -> DataFrame:
    """The published columns of ``product_versions``."""
    return product_versions(staged_products).select(*HISTORY_COLUMNS)


def product_versions(staged_products: DataFrame) -> DataFrame:
    """Validity-dated versions of each product from its repeated deliveries, with all staged columns.

    ``staged_products`` is stg_products with loaded_at kept.  Identical rows
    count once; valid_to is the next later load stamp of the same product
    (found by one global sort over the distinct stamps, no window per product).
    """
    versions = staged_products.distinct()
    stamps = versions.select("product_id", LOADED_AT).distinct()
    following = with_previous_row(stamps, ["product_id"], [LOADED_AT], [LOADED_AT], prefix="next_", descending=True)
    next_stamp = following.select("product_id", LOADED_AT, F.col(f"next_{LOADED_AT}").alias("valid_to"))
    return versions.join(next_stamp, ["product_id", LOADED_AT]).select(
        *[c for c in versions.columns if c != LOADED_AT],
        F.col(LOADED_AT).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def late_order_loads(stg_orders: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Order rows loaded more than ``max_lag_days`` calendar days after purchase."""
    lag = calendar_days("order_purchased_at", LOADED_AT).cast("int")
    return (
        stg_orders.where(F.col("order_purchased_at").isNotNull())
        .select("order_id", "order_status", "order_purchased_at", LOADED_AT, lag.alias("lag_days"))
        .where(F.col("lag_days") > max_lag_days)
    )


def load_rejects(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows a typed load rejects: table, stamp, all fields as text, failing columns."""
    _, ok = typed_columns(raw, spec)
    fields = F.array(*[F.col(c).cast("string") for c in spec.columns])
    return raw.where(~ok).select(
        F.lit(spec.name).alias("table_name"),
        F.col(LOADED_AT),
        fields.alias("fields"),
        bad_fields(raw, spec).alias("bad_columns"),
    )


def quarantine(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Load rejects of every raw table present, in one frame."""
    parts = [load_rejects(raw_tables[s.name], s) for s in ALL_TABLES if s.name in raw_tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Whole row count of each raw table, repeats and NULL rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in raw_tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_reconciliation(
    fct_order_items: DataFrame,
    fct_orders: DataFrame,
    customer_orders: DataFrame,
    customer_orders_fanout: DataFrame,
) -> DataFrame:
    """Total revenue through the line fact, the order fact and the person metrics."""
    items = fct_order_items.agg(money_sum("total_price_per_item").alias("items_revenue"))
    orders = fct_orders.agg(
        money_sum("order_revenue").alias("orders_revenue"),
        money_sum(F.when(F.col("customer_unique_id").isNull(), F.col("order_revenue"))).alias(
            "orphan_revenue"
        ),
    )
    people = customer_orders.agg(money_sum("lifetime_revenue").alias("people_revenue"))
    fanout = customer_orders_fanout.agg(money_sum("lifetime_revenue").alias("people_revenue_fanout"))
    # Each side is a single-row global aggregate; stacking the four rows and
    # taking each column's only non-NULL value combines them without a join.
    names = ("items_revenue", "orders_revenue", "people_revenue", "people_revenue_fanout", "orphan_revenue")
    money = T.DecimalType(38, 2)

    def widen(df: DataFrame) -> DataFrame:
        return df.select(
            *[(F.col(n) if n in df.columns else F.lit(None)).cast(money).alias(n) for n in names]
        )

    stacked = widen(items).unionByName(widen(orders)).unionByName(widen(people)).unionByName(widen(fanout))
    return stacked.agg(*[F.max(n).alias(n) for n in names])


def payment_mismatch_orders(stg_order_items: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Orders whose payments differ from the value of their lines (or only one side is known)."""
    line_value = stg_order_items.groupBy("order_id").agg(
        F.when(
            F.count_if(F.col("price").isNull() | F.col("freight_value").isNull()) == 0,
            F.sum(F.col("price") + F.col("freight_value")),
        )
        .cast(T.DecimalType(21, 2))
        .alias("line_value"),
    )
    paid = payment_totals.select("order_id", F.col("total_payment_value").alias("paid"))
    both = paid.join(line_value, "order_id", "full_outer")
    one_missing = F.col("paid").isNull() != F.col("line_value").isNull()
    differs = F.coalesce(F.col("paid") != F.col("line_value"), one_missing)
    return both.where(differs).select(
        "order_id",
        "paid",
        "line_value",
        (F.col("paid") - F.col("line_value")).cast(T.DecimalType(22, 2)).alias("difference"),
    )


def merge_product_history(history: DataFrame | None, staged_load: DataFrame) -> DataFrame:
    """The product history after one more load: open versions of reloaded products are closed.

    ``history`` is a stored ``product_versions`` (or None); ``staged_load`` is
    the new load's stg_products rows with loaded_at.  Only products present
    in the load are recomputed, from their stored versions plus the new rows;
    every other product's rows are kept as they are.
    """
    if history is None:
        return product_versions(staged_load)
    touched = staged_load.select("product_id").distinct()
    kept = history.join(touched, "product_id", "left_anti")
    old_versions = history.join(touched, "product_id", "left_semi").withColumnRenamed("valid_from", LOADED_AT)
    old_versions = old_versions.drop("valid_to", "is_current")
    return kept.unionByName(product_versions(old_versions.unionByName(staged_load)))


def load_gaps(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """The longest runs of days on which a table got no load, though loads are expected daily.

    Days are expected from the first to the last load of any table.  Only one
    row per table and day is looked at once the stamps are grouped.
    """
    loaded = None
    for name, df in raw_tables.items():
        days = df.select(F.lit(name).alias("table_name"), F.to_date(LOADED_AT).alias("day")).distinct()
        loaded = days if loaded is None else loaded.unionByName(days)
    span = loaded.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    names = F.array(*(F.lit(name) for name in raw_tables))
    expected = span.select("last", F.explode(names).alias("table_name"), F.sequence("first", "last").alias("days"))
    expected = expected.select("last", "table_name", F.explode("days").alias("day"))
    missing = expected.join(loaded, ["table_name", "day"], "left_anti")
    # Within a run, the day minus its number stays the same.
    number = F.row_number().over(Window.partitionBy("table_name").orderBy("day"))
    runs = missing.withColumn("run", F.date_sub("day", number)).groupBy("table_name", "run", "last")
    found = runs.agg(F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count(F.lit(1)).cast("int").alias("missing_days"))
    return found.select("table_name", "gap_start", "gap_end", "missing_days", (F.col("gap_end") == F.col("last")).alias("is_open"))


def changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose rows differ between two states of the order fact, with revenue and items in each."""
    both = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    unequal = both.groupBy(*before.columns).agg(F.sum("_side").alias("_more")).where(F.col("_more") != 0)
    old, new = F.col("_side") < 0, F.col("_side") > 0
    items = lambda side: F.coalesce(F.sum(F.when(side, F.col("total_items"))), F.lit(0)).cast("long")
    return both.join(unequal.select("order_id").distinct(), "order_id", "left_semi").groupBy("order_id").agg(
        F.when(F.count_if(old) == 0, "added").otherwise("changed").alias("change"),
        money_sum(F.when(old, F.col("order_revenue"))).alias("revenue_before"),
        money_sum(F.when(new, F.col("order_revenue"))).alias("revenue_after"),
        items(old).alias("items_before"),
        items(new).alias("items_after"),
    )
