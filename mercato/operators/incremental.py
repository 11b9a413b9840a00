"""Incremental maintenance of stored facts: watermark, keyed upsert, refresh.

A stored fact lives in a ``TableStore`` (versioned directories plus a commit
log), so a refresh that reads the current version and writes the merged
result never overwrites the files it reads, and a failed write leaves the
previous version current.  The watermark is always read from the committed
version, so it never runs ahead of committed rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.customers import dim_customers
from mercato.operators.orders import FCT_ORDER_ITEMS_COLUMNS, fct_order_items, fct_orders, order_details
from mercato.operators.staging import stg_customers, stg_order_items, stg_orders
from mercato.plans.store import TableStore, computed_once, run_folder
from mercato.schemas import CUSTOMERS, LOADED_AT, ORDER_ITEMS, ORDERS, WATERMARK_FLOOR

ORDER_KEY = ("order_id",)
LINE_KEY = ("order_id", "order_item_id")
# Stored facts are laid out by purchase month, so a refresh rewrites only the
# months its batch touches.
FACT_MONTH = "order_purchased_at"


def watermark_column(df: DataFrame, column: str = LOADED_AT) -> Column:
    """Aggregate expression: greatest stamp, or the floor when there is none."""
    return F.coalesce(F.max(column), F.lit(WATERMARK_FLOOR).cast("timestamp_ntz"))


def high_water_mark(target: DataFrame | None, column: str = LOADED_AT) -> _dt.datetime:
    """Greatest stamp in the stored target, or 1900-01-01 for none or an empty target."""
    if target is None:
        return _dt.datetime.fromisoformat(WATERMARK_FLOOR)
    return target.agg(watermark_column(target, column).alias("m")).first()["m"]


def ntz_literal(value: _dt.datetime) -> Column:
    """A timestamp_ntz literal that does not pass through the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def new_rows(df: DataFrame, mark: _dt.datetime, column: str = LOADED_AT) -> DataFrame:
    """Rows strictly newer than the mark; NULL stamps never pass."""
    return df.where(F.col(column) > ntz_literal(mark))


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str], among: DataFrame | None = None) -> DataFrame:
    """Replace target rows whose key equals a delta key, keep the others, add all delta rows.

    Keys compare with ``=``, so a key with a NULL part never matches and such
    target rows always stay.  With ``among`` the rows with its keys are
    replaced instead, NULL equal to NULL.  The anti join shuffles both sides on the key
    (or broadcasts the delta keys when adaptive execution finds them small).
    """
    gone = delta.select(*keys) if among is None else among
    condition = [target[k] == gone[k] if among is None else target[k].eqNullSafe(gone[k]) for k in keys]
    kept = target.join(gone, condition, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def refresh_fact(
    store: TableStore,
    details: DataFrame,
    build,
    keys: Sequence[str],
    full_refresh: bool = False,
) -> dict:
    """One run of an incremental fact: full build when absent or asked, else watermark + upsert."""
    target = None if full_refresh else store.current()
    if target is None:
        version = store.commit(build(details))
        return {"mode": "full", "version": version, "watermark": None}
    mark = high_water_mark(target)
    batch = build(new_rows(details, mark))
    version = store.merge(batch, keys)
    return {"mode": "incremental", "version": version, "watermark": mark}


def new_line_details(items: DataFrame, orders: DataFrame, customers: DataFrame, mark: _dt.datetime) -> DataFrame:
    """The enriched lines of staged order rows newer than the mark, computed once.

    The new orders are stored first: Spark then knows that they are few, and
    picks their lines and customers without shuffling all others.
    """
    orders = computed_once(new_rows(orders, mark), "new-orders")
    items = items.join(orders.select("order_id"), "order_id", "left_semi")
    customers = customers.join(orders.select("customer_id"), "customer_id", "left_semi")
    return computed_once(new_rows(order_details(items, orders, customers), mark), "new-lines")


def lines_for_facts(details: DataFrame) -> DataFrame:
    """What both facts read of the enriched lines, computed once for the two of them."""
    return computed_once(details.select(*FCT_ORDER_ITEMS_COLUMNS, "customer_unique_id", "order_status"), "fact-lines")


def refresh_fct_orders(store: TableStore, details: DataFrame, full_refresh: bool = False) -> dict:
    """Filter the enriched lines by the stored watermark, then aggregate, then upsert by order_id."""
    return refresh_fact(store, details, fct_orders, ORDER_KEY, full_refresh)


def refresh_fct_order_items(
    store: TableStore, details: DataFrame, full_refresh: bool = False
) -> dict:
    """Filter the enriched lines by the stored watermark, project, upsert by (order_id, order_item_id)."""
    return refresh_fact(store, details, fct_order_items, LINE_KEY, full_refresh)


def orders_of(rows: Mapping[str, DataFrame], orders: DataFrame) -> DataFrame:
    """The ids of all orders whose facts can change when raw ``rows``, by table, come or go.

    ``orders`` is the raw orders table; it names the orders of changed customer rows.
    """
    own = [rows[name].select("order_id") for name in (ORDERS.name, ORDER_ITEMS.name) if name in rows]
    if CUSTOMERS.name in rows:
        own.append(orders.join(rows[CUSTOMERS.name].select("customer_id"), "customer_id", "left_semi").select("order_id"))
    return reduce(DataFrame.unionByName, own or [orders.select("order_id").limit(0)]).distinct()


def repair_facts(order_fact: TableStore, line_fact: TableStore, raw: Mapping[str, DataFrame], order_ids: DataFrame) -> None:
    """Bring the facts of ``order_ids`` in line with the raw tables, and leave all others as they are.

    Repeating a repair changes nothing, so one that was stopped can run again.
    """
    order_ids = computed_once(order_ids, "orders-to-repair")
    own = lambda rows: rows.join(order_ids, rows["order_id"].eqNullSafe(order_ids["order_id"]), "left_semi")
    details = order_details(own(stg_order_items(raw[ORDER_ITEMS.name])), own(stg_orders(raw[ORDERS.name])), stg_customers(raw[CUSTOMERS.name]))
    details = computed_once(details, "lines-to-repair")
    for fact, build in ((order_fact, fct_orders), (line_fact, fct_order_items)):
        fact.merge(build(details), ORDER_KEY, note="repair", among=order_ids)


def persons_of(new: Mapping[str, DataFrame], raw: Mapping[str, DataFrame]) -> DataFrame:
    """The persons whose dimension row can change when raw rows ``new`` come or go; NULL is one of them."""
    orders, customers = raw[ORDERS.name], raw[CUSTOMERS.name]
    touched = orders.join(orders_of(new, orders), "order_id", "left_semi").select("customer_id")
    found = customers.join(touched, "customer_id", "left_semi").select("customer_unique_id")
    return found.unionByName(new[CUSTOMERS.name].select("customer_unique_id")).distinct() if CUSTOMERS.name in new else found.distinct()


def refresh_dim_customers(store: TableStore, raw: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Bring the stored person dimension in line with ``raw`` after the rows ``new`` came or went; returns what changed.

    Only persons that the new rows touch are computed, from their own orders and lines.
    The result has their new rows and ``change``: added, changed or removed.
    It is stored before the dimension's new version, whose commit note names
    it, so other systems can still fetch it after a stop; a refresh that was
    stopped earlier can be repeated.  Rows of persons that stay equal are not
    written again unless they share a month of first orders with a changed one.
    """
    id = "customer_unique_id"
    persons = computed_once(persons_of(new, raw), "persons")
    among = lambda rows, ids: rows.join(ids, rows[id].eqNullSafe(ids[id]), "left_semi")
    customers = computed_once(among(stg_customers(raw[CUSTOMERS.name]), persons), "their-customers")
    orders = stg_orders(raw[ORDERS.name]).join(customers.select("customer_id"), "customer_id", "left_semi")
    orders = computed_once(orders, "their-orders")
    lines = stg_order_items(raw[ORDER_ITEMS.name]).join(orders.select("order_id"), "order_id", "left_semi")
    fresh = dim_customers(fct_orders(order_details(lines, orders, customers)), customers)
    before = store.current()
    if before is None:
        before = store.spark.createDataFrame([], fresh.schema)
    columns = before.columns
    old = among(before, persons).select(F.col(id).alias("old_id"), F.struct(*columns).alias("old"))
    both = fresh.select(F.struct(*columns).alias("row")).join(old, F.col(f"row.{id}").eqNullSafe(F.col("old_id")), "full_outer")
    change = F.when(F.col("row").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    differs = ~F.col("row").eqNullSafe(F.col("old"))
    rows = both.where(differs).select(F.coalesce(f"row.{id}", "old_id").alias(id), change.alias("change"), *(f"row.{c}" for c in columns if c != id))
    folder = run_folder(store.spark, "changed-persons")
    rows.write.parquet(folder)
    changes = store.spark.read.schema(rows.schema).parquet(folder)
    if changes.limit(1).count():
        store.merge(changes.where("change <> 'removed'").select(*columns), [id], note=f"changes={folder}", among=changes.select(id))
    return changes
