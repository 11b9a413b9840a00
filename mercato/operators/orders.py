"""Order models: payment totals, enriched order lines and the two facts.

Plan shape.  Lines are the largest input.  Orders are joined to their
customer rows first (both keyed by ``customer_id``), so that the line table
is shuffled once, by ``order_id``, for the order join and the payment join;
payment totals are aggregated by ``order_id`` before the join and so arrive
already hash-partitioned on it.  The order fact groups by
``(order_id, customer_unique_id)``, which the ``order_id`` partitioning of the
enriched lines already satisfies, so it adds no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.metrics import calendar_days, is_delivered, is_late

ORDER_DETAILS_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "customer_unique_id",
    "order_status",
    "order_purchased_at",
    "order_approved_at",
    "order_delivered_to_carrier_at",
    "order_delivered_at",
    "order_estimated_delivery_at",
    "loaded_at",
    "total_payment_value",
    "max_installments",
    "order_payment_type_count",
    "item_price",
    "item_freight",
    "total_price_per_item",
    "days_to_deliver_actual",
    "days_to_deliver_estimated",
    "is_delivered",
    "is_late",
)

FCT_ORDER_ITEMS_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "order_purchased_at",
    "order_delivered_at",
    "loaded_at",
    "item_price",
    "item_freight",
    "total_price_per_item",
    "days_to_deliver_actual",
    "days_to_deliver_estimated",
    "is_delivered",
    "is_late",
)

FCT_ORDERS_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "order_purchased_at",
    "order_status",
    "order_revenue",
    "product_revenue",
    "freight_revenue",
    "total_items",
    "num_distinct_products",
    "days_to_deliver_actual",
    "days_to_deliver_estimated",
    "is_delivered",
    "is_late",
    "loaded_at",
)

_MONEY_TOTAL = T.DecimalType(21, 2)


def payment_totals(stg_payments: DataFrame) -> DataFrame:
    """Per order: total paid, largest installment count, distinct payment types."""
    return stg_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(_MONEY_TOTAL).alias("total_payment_value"),
        F.max("payment_installments").cast("int").alias("max_installments"),
        F.count_distinct("payment_type").alias("order_payment_type_count"),
    )


def orders_with_person(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Each staged order row with the person of each customer row of its customer_id."""
    people = stg_customers.select("customer_id", "customer_unique_id")
    return stg_orders.join(people, "customer_id", "left")


def order_details(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    stg_payments: DataFrame | None = None,
) -> DataFrame:
    """Every order line enriched with its order, person, payment totals and delivery figures.

    A line without an order (or an order without a customer) keeps NULL fields;
    re-delivered orders or customers multiply lines.  Without ``stg_payments``
    the three payment columns are NULL (the facts never read them).
    """
    lines = order_lines(stg_order_items)
    enriched = lines.join(orders_with_person(stg_orders, stg_customers), "order_id", "left")
    totals = payment_totals(stg_payments) if stg_payments is not None else None
    return enrich(enriched, totals)


def order_lines(stg_order_items: DataFrame) -> DataFrame:
    """The line columns the enriched lines carry, prices renamed."""
    return stg_order_items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("item_freight"),
    )


def enrich(lines_with_orders: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Project lines already joined to their order rows and persons into the enriched-line shape."""
    enriched = lines_with_orders
    if totals is not None:
        enriched = enriched.join(totals, "order_id", "left")
    else:
        enriched = (
            enriched.withColumn("total_payment_value", F.lit(None).cast(_MONEY_TOTAL))
            .withColumn("max_installments", F.lit(None).cast("int"))
            .withColumn("order_payment_type_count", F.lit(None).cast("bigint"))
        )
    return enriched.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_unique_id",
        "order_status",
        "order_purchased_at",
        "order_approved_at",
        "order_delivered_to_carrier_at",
        "order_delivered_at",
        "order_estimated_delivery_at",
        "loaded_at",
        "total_payment_value",
        "max_installments",
        "order_payment_type_count",
        "item_price",
        "item_freight",
        (F.col("item_price") + F.col("item_freight")).alias("total_price_per_item"),
        calendar_days("order_purchased_at", "order_delivered_at").alias("days_to_deliver_actual"),
        calendar_days("order_purchased_at", "order_estimated_delivery_at").alias(
            "days_to_deliver_estimated"
        ),
        is_delivered("order_delivered_at").alias("is_delivered"),
        is_late("order_delivered_at", "order_estimated_delivery_at").alias("is_late"),
    )


def fct_order_items(details: DataFrame) -> DataFrame:
    """The line fact: 14 columns of the enriched lines, same multiplicity."""
    return details.select(*FCT_ORDER_ITEMS_COLUMNS)


def fct_orders(details: DataFrame) -> DataFrame:
    """The order fact: one row per (order_id, customer_unique_id) of the enriched lines."""
    return details.groupBy("order_id", "customer_unique_id").agg(
        F.min("order_purchased_at").alias("order_purchased_at"),
        F.max("order_status").alias("order_status"),
        F.sum("total_price_per_item").cast(_MONEY_TOTAL).alias("order_revenue"),
        F.sum("item_price").cast(_MONEY_TOTAL).alias("product_revenue"),
        F.sum("item_freight").cast(_MONEY_TOTAL).alias("freight_revenue"),
        F.count(F.lit(1)).alias("total_items"),
        F.count_distinct("product_id").alias("num_distinct_products"),
        F.max("days_to_deliver_actual").alias("days_to_deliver_actual"),
        F.max("days_to_deliver_estimated").alias("days_to_deliver_estimated"),
        F.bool_or("is_delivered").alias("is_delivered"),
        F.bool_or("is_late").alias("is_late"),
        F.max("loaded_at").alias("loaded_at"),
    )
