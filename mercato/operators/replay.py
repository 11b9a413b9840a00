"""Replaying daily incremental runs of the order fact in one distributed pass.

The daily schedule runs the incremental refresh once per load day: read the
stored watermark M, aggregate the enriched lines whose order row is newer
than M, and upsert them by order_id.  Run one per day, that is one job per
day of history; this module computes the same final table directly.

Why it works.  An order row r (stamp s, load day day(s)) can only enter a
batch once its order has a line: call e(r) = max(day(s), first line day of
its order) its eligible day.  At the run of day e(r) the row is taken iff
s > Mprev(e(r)), the watermark left by the previous run; if it is not taken
then, it never is, because the watermark only grows.  The watermark after
the run of day d is the greatest stamp among rows eligible on or before d,
a running maximum over days.  So:

* per eligible day, the greatest stamp (one row per load day, a calendar
  bound) gives every day's previous watermark by a running max;
* a broadcast join of that small day table marks the rows actually taken;
* each order ends up with the batch of the last run that took it: its rows
  taken on that day, its lines loaded by then and the customer rows loaded
  by then;
* the first run is a full build, so lines whose order had not arrived on the
  first day stay as orphan rows unless a later run takes their order.

Shuffles: lines and order rows by order_id, order rows and customers by
customer_id, plus one tiny aggregate per day.  No step holds a whole key's
history in one task beyond what a grouped aggregate already combines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.incremental import LINE_KEY, ORDER_KEY, ntz_literal, upsert
from mercato.operators.joins import broadcast_if_small
from mercato.operators.orders import enrich, fct_order_items, fct_orders, order_lines
from mercato.plans.store import computed_once

# The day table has one row per load day; a century of daily loads is far
# below this bound, which is checked before the table is broadcast.
MAX_LOAD_DAYS = 100_000


def _day(c: str = "loaded_at"):
    return F.to_date(F.col(c))


def replay_order_fact(
    stg_orders: DataFrame,
    stg_items: DataFrame,
    stg_customers: DataFrame,
    first_day: _dt.date | None,
    target: DataFrame | None = None,
) -> DataFrame:
    """The order fact after one incremental run per load day, in day order.

    ``stg_orders``, ``stg_items`` and ``stg_customers`` are staged rows with
    ``loaded_at`` kept, holding everything loaded up to the last run day.
    ``first_day`` is the first run day.  Without ``target`` that run is a
    full build; with a ``target`` (the stored fact before that day's run) the
    runs continue from the target's watermark, one per load day from
    ``first_day`` on.
    """
    taken, orphans = _replayed_details(stg_orders, stg_items, stg_customers, first_day, target)
    fact = fct_orders(taken)
    if target is not None:
        return upsert(target, fact, ORDER_KEY)
    return fact.unionByName(fct_orders(orphans))


def replayed_order_batch(
    stg_orders: DataFrame,
    stg_items: DataFrame,
    stg_customers: DataFrame,
    first_day: _dt.date,
    target: DataFrame,
) -> DataFrame:
    """The order-fact rows that the runs from ``first_day`` on upsert into ``target``.

    Merging them into ``target`` by order_id gives ``replay_order_fact`` with
    the same target; a month-laid-out store can then rewrite only the months
    they touch.
    """
    taken, _ = _replayed_details(stg_orders, stg_items, stg_customers, first_day, target)
    return fct_orders(taken)


def replayed_lines(
    stg_orders: DataFrame, stg_items: DataFrame, stg_customers: DataFrame, first_day: _dt.date | None
) -> DataFrame:
    """The enriched lines from which both facts are built after one incremental run per load day.

    ``fct_orders`` of them is ``replay_order_fact``, ``fct_order_items`` of them
    is ``replay_line_fact``, each without a target: an order has either taken
    lines or orphans.
    """
    taken, orphans = _replayed_details(stg_orders, stg_items, stg_customers, first_day, None)
    return taken.unionByName(orphans)


def replay_line_fact(
    stg_orders: DataFrame,
    stg_items: DataFrame,
    stg_customers: DataFrame,
    first_day: _dt.date | None,
    target: DataFrame | None = None,
) -> DataFrame:
    """The line fact after one incremental run per load day (keys assumed non-NULL).

    Runs take the same order rows as for the order fact (the watermark of both
    facts is the greatest order-row stamp they hold); each line key ends with
    the rows of the last run that took its order.  A line key with a NULL
    part would be re-added by every such run; loads never produce one, since
    order_id and order_item_id are required fields.
    """
    taken, orphans = _replayed_details(stg_orders, stg_items, stg_customers, first_day, target)
    fact = fct_order_items(taken)
    if target is not None:
        return upsert(target, fact, LINE_KEY)
    return fact.unionByName(fct_order_items(orphans))


def _replayed_details(stg_orders, stg_items, stg_customers, first_day, target):
    orders = stg_orders.withColumn("_day", _day())
    first_line_day = stg_items.groupBy("order_id").agg(F.min(_day()).alias("_first_line_day"))
    eligible_day = F.greatest(F.col("_day"), F.col("_first_line_day"))
    if target is not None:
        mark = target.agg(F.max("loaded_at").alias("m")).first()["m"]
        base = mark or _dt.datetime(1900, 1, 1)
        orders = orders.where(F.col("loaded_at") > ntz_literal(base))
        eligible_day = F.greatest(eligible_day, F.lit(first_day))
    else:
        base = None
    candidates = orders.join(first_line_day, "order_id").withColumn("_eligible", eligible_day)

    per_day = candidates.groupBy("_eligible").agg(F.max("loaded_at").alias("_day_max"))
    running = Window.orderBy("_eligible").rowsBetween(Window.unboundedPreceding, -1)
    # The day table is small (one row per load day); its running max is a
    # window over that table alone.
    marks = per_day.select(
        "_eligible", F.max("_day_max").over(running).alias("_prev_mark")
    )
    if base is not None:
        marks = marks.withColumn(
            "_prev_mark", F.greatest(F.col("_prev_mark"), ntz_literal(base))
        )
    # Stored first, so that neither the size check nor the join computes it again.
    marks = broadcast_if_small(computed_once(marks, "load-days"), MAX_LOAD_DAYS)
    taken = candidates.join(marks, "_eligible").where(
        F.col("_prev_mark").isNull() | (F.col("loaded_at") > F.col("_prev_mark"))
    )
    last_run = taken.groupBy("order_id").agg(F.max("_eligible").alias("_last_run"))
    final_rows = taken.join(last_run, "order_id").where(F.col("_eligible") == F.col("_last_run"))
    final_rows = final_rows.drop("_day", "_first_line_day", "_eligible", "_prev_mark")

    people = stg_customers.select("customer_id", "customer_unique_id", _day().alias("_cday"))
    with_person = final_rows.join(
        people,
        (final_rows["customer_id"] == people["customer_id"]) & (people["_cday"] <= final_rows["_last_run"]),
        "left",
    ).drop(people["customer_id"]).drop("_cday")
    lines = stg_items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("item_freight"),
        _day().alias("_lday"),
    )
    joined = lines.join(with_person, "order_id").where(F.col("_lday") <= F.col("_last_run"))
    taken = enrich(joined)
    if target is not None:
        return taken, None

    # Lines present on the first day whose order had no row yet form orphan
    # rows of the first full build; they stay unless a later run takes the order.
    first = F.lit(first_day)
    early_orders = stg_orders.where(_day() <= first).select("order_id")
    orphan_lines = (
        stg_items.where(_day() <= first)
        .join(early_orders, "order_id", "left_anti")
        .join(last_run.select("order_id"), "order_id", "left_anti")
    )
    orphans = (
        enrich(
            order_lines(orphan_lines)
            .withColumn("customer_unique_id", F.lit(None).cast("string"))
            .withColumn("order_status", F.lit(None).cast("string"))
            .withColumn("order_purchased_at", F.lit(None).cast("timestamp_ntz"))
            .withColumn("order_approved_at", F.lit(None).cast("timestamp_ntz"))
            .withColumn("order_delivered_to_carrier_at", F.lit(None).cast("timestamp_ntz"))
            .withColumn("order_delivered_at", F.lit(None).cast("timestamp_ntz"))
            .withColumn("order_estimated_delivery_at", F.lit(None).cast("timestamp_ntz"))
            .withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
        )
    )
    return taken, orphans
