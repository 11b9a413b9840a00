"""Approximate reports: sketches where an exact answer needs a large shuffle.

Distinct buyers use HyperLogLog++ (``approx_count_distinct``) and delivery
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
built per partition and merged, so no group is ever gathered in one task.
Heavy-hitter sellers are counted with a partially aggregated grouped count,
which is exact and ships at most one row per seller and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import month_start
from mercato.operators.reports import orders_with_state

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries (relative rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month(fct_orders: DataFrame) -> DataFrame:
    """Estimated distinct buyers and exact distinct orders per purchase month."""
    timed = fct_orders.where(F.col("order_purchased_at").isNotNull())
    timed = timed.select(month_start("order_purchased_at").alias("month"), "customer_unique_id", "order_id")
    # Apart, since an exact distinct count beside a sketch would make one sketch for each order.
    buyers = timed.groupBy("month").agg(F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("buyers"))
    orders = timed.groupBy("month").agg(F.count_distinct("order_id").alias("orders"))
    return buyers.join(orders, "month")


def approx_delivery_quantiles_by_state(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of actual delivery days per customer state."""
    delivered = orders_with_state(fct_orders, dim_customers).where(
        F.col("is_delivered") & F.col("days_to_deliver_actual").isNotNull()
    )
    q = F.percentile_approx("days_to_deliver_actual", [0.5, 0.9], QUANTILE_ACCURACY)
    return delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered"), q.alias("_q")
    ).select(
        "customer_state",
        "delivered",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def repeat_purchase_interval_quantiles(days_between_orders: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of days between a person's orders, per month of the first order."""
    first = fct_orders.groupBy("customer_unique_id").agg(month_start(F.min("order_purchased_at")).alias("cohort_month"))
    gaps = days_between_orders.select("customer_unique_id", "gap_days").join(first, "customer_unique_id")
    q = F.percentile_approx("gap_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return gaps.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q")).select(
        "cohort_month", "gaps", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days")
    )


def approx_top_sellers(raw_order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all order lines, with their line counts.

    The cut is placed at three quarters of ``share`` so that no seller at or
    above ``share`` is missed and none below half of it is reported.
    """
    per_seller = raw_order_items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = raw_order_items.agg(F.count(F.lit(1)).alias("n"))
    # The total is a one-row aggregate; a scalar subquery keeps it in the plan.
    return per_seller.where(F.col("est_lines") >= total.scalar() * F.lit(share * 0.75)).select(
        "seller_id", "est_lines"
    )
