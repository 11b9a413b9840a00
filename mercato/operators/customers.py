"""Person-level models: lifetime order behaviour and the person dimension.

A person is a ``customer_unique_id``; customer rows are per order.  The
order fact is aggregated per person once (partial aggregation absorbs the
heavy buyer that holds far more orders than anyone), the customer rows are
aggregated per person once (row count and the three address minimums), and
the two results are joined on the person, both sides already partitioned
by it.  The documented mode counts each order once.  The ``fanout`` mode
reproduces the as-written many-to-many join (each order counted once per
customer row of the person) by multiplying the affected totals by the
person's customer-row count, instead of materialising the quadratic join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMER_ORDERS_COLUMNS = (
    "customer_unique_id",
    "first_order_at",
    "last_order_at",
    "lifetime_order_count",
    "lifetime_revenue",
    "avg_order_value",
    "avg_actual_delivery_days",
    "avg_estimated_delivery_days",
    "late_delivery_count",
    "delivered_order_count",
    "late_delivery_percentage",
    "is_repeat_customer",
)

DIM_CUSTOMERS_COLUMNS = (
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    *CUSTOMER_ORDERS_COLUMNS[1:-1],
)


def person_rows(stg_customers: DataFrame) -> DataFrame:
    """Per person (NULL included): customer-row count and the three address minimums."""
    return stg_customers.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.min("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.min("customer_city").alias("customer_city"),
        F.min("customer_state").alias("customer_state"),
    )


def order_rollup(fct_orders: DataFrame) -> DataFrame:
    """Per non-NULL person: order-fact totals, each order counted once.

    The order fact holds one row per (order_id, person), so counting rows of a
    person counts its distinct orders without a distinct aggregation.
    """
    delivered = F.col("is_delivered")
    return (
        fct_orders.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.min("order_purchased_at").alias("first_order_at"),
            F.max("order_purchased_at").alias("last_order_at"),
            F.count("order_id").alias("lifetime_order_count"),
            F.sum("order_revenue").alias("revenue"),
            F.avg(F.when(delivered, F.col("days_to_deliver_actual"))).alias("avg_actual_delivery_days"),
            F.avg(F.when(delivered, F.col("days_to_deliver_estimated"))).alias(
                "avg_estimated_delivery_days"
            ),
            F.count_if(F.col("is_late")).alias("late_orders"),
            F.count_if(delivered).alias("delivered_orders"),
        )
    )


def _lifetime_metrics(people: DataFrame, rollup: DataFrame, fanout: bool) -> DataFrame:
    joined = people.join(rollup, "customer_unique_id", "left")
    n = F.col("customer_rows") if fanout else F.lit(1)
    count = F.coalesce(F.col("lifetime_order_count"), F.lit(0)).cast("bigint")
    revenue = (F.col("revenue") * n).cast(T.DecimalType(21, 2))
    late = (F.coalesce(F.col("late_orders"), F.lit(0)) * n).cast("bigint")
    delivered = (F.coalesce(F.col("delivered_orders"), F.lit(0)) * n).cast("bigint")
    hundred = F.lit(100).cast(T.DecimalType(3, 0))
    return joined.select(
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "first_order_at",
        "last_order_at",
        count.alias("lifetime_order_count"),
        revenue.alias("lifetime_revenue"),
        F.round(F.try_divide(revenue, count), 6).cast(T.DecimalType(18, 6)).alias("avg_order_value"),
        F.col("avg_actual_delivery_days").cast("double").alias("avg_actual_delivery_days"),
        F.col("avg_estimated_delivery_days").cast("double").alias("avg_estimated_delivery_days"),
        late.alias("late_delivery_count"),
        delivered.alias("delivered_order_count"),
        F.round(F.try_divide(hundred * late, delivered), 2)
        .cast(T.DecimalType(5, 2))
        .alias("late_delivery_percentage"),
        (count > 1).alias("is_repeat_customer"),
    )


def customer_metrics(
    fct_orders: DataFrame, stg_customers: DataFrame, fanout: bool = False
) -> DataFrame:
    """Address and lifetime metrics per distinct person of the customer rows."""
    return _lifetime_metrics(person_rows(stg_customers), order_rollup(fct_orders), fanout)


def customer_orders(
    fct_orders: DataFrame, stg_customers: DataFrame, fanout: bool = False
) -> DataFrame:
    """Lifetime order behaviour per person (``fanout`` gives the as-written totals)."""
    return customer_metrics(fct_orders, stg_customers, fanout).select(*CUSTOMER_ORDERS_COLUMNS)


def dim_customers(fct_orders: DataFrame, stg_customers: DataFrame, fanout: bool = False) -> DataFrame:
    """Person dimension: collapsed address plus ten lifetime metrics."""
    return customer_metrics(fct_orders, stg_customers, fanout).select(*DIM_CUSTOMERS_COLUMNS)
