"""Staging models: one cleaned row per raw row.

Staging renames and types columns and normalises text.  It never
deduplicates: a record delivered twice stays two rows.  Rows whose typed
fields fail to parse are load rejects and are left out here, exactly as a
typed load would keep them apart.  Each function is a single projection
(plus a filter) over its raw table, so Catalyst folds it into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.parsing import strip_spaces
from mercato.schemas import (
    CATEGORY_NAMES,
    CUSTOMERS,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from mercato.sources.raw import typed_rows


def _blank_to_null(c: str):
    stripped = strip_spaces(c)
    return F.when(stripped != F.lit(""), stripped)


def stg_customers(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Ids and zip pass unchanged; city trimmed; state upper-cased but not trimmed."""
    extra = [LOADED_AT] if keep_loaded_at else []
    return raw.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        strip_spaces("customer_city").alias("customer_city"),
        F.upper("customer_state").alias("customer_state"),
        *extra,
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """Status trimmed and lower-cased; the five lifecycle times typed and renamed."""
    typed = typed_rows(raw, ORDERS)
    return typed.select(
        "order_id",
        "customer_id",
        F.lower(strip_spaces("order_status")).alias("order_status"),
        F.col("order_purchase_timestamp").alias("order_purchased_at"),
        F.col("order_approved_at"),
        F.col("order_delivered_carrier_date").alias("order_delivered_to_carrier_at"),
        F.col("order_delivered_customer_date").alias("order_delivered_at"),
        F.col("order_estimated_delivery_date").alias("order_estimated_delivery_at"),
        LOADED_AT,
    )


def stg_order_items(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Line number, shipping limit, price and freight typed."""
    typed = typed_rows(raw, ORDER_ITEMS)
    extra = [LOADED_AT] if keep_loaded_at else []
    return typed.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").alias("shipping_limit_at"),
        "price",
        "freight_value",
        *extra,
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    """Sequence, installments and value typed; payment type trimmed and lower-cased."""
    typed = typed_rows(raw, PAYMENTS)
    return typed.select(
        "order_id",
        "payment_sequential",
        F.lower(strip_spaces("payment_type")).alias("payment_type"),
        "payment_installments",
        "payment_value",
    )


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    """Score and dates typed; comment texts trimmed, blank ones NULL."""
    typed = typed_rows(raw, REVIEWS)
    return typed.select(
        "review_id",
        "order_id",
        "review_score",
        _blank_to_null("review_comment_title").alias("review_comment_title"),
        _blank_to_null("review_comment_message").alias("review_comment_message"),
        F.col("review_creation_date").alias("review_created_at"),
        F.col("review_answer_timestamp").alias("review_answered_at"),
    )


def stg_products(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Category name trimmed; size, photo and weight figures typed."""
    typed = typed_rows(raw, PRODUCTS)
    extra = [LOADED_AT] if keep_loaded_at else []
    return typed.select(
        "product_id",
        strip_spaces("product_category_name").alias("product_category_name"),
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        *extra,
    )


def stg_category_translation(raw: DataFrame) -> DataFrame:
    """Both names trimmed of outer spaces; case kept."""
    return raw.select(
        strip_spaces("product_category_name").alias("product_category_name"),
        strip_spaces("product_category_name_english").alias("product_category_name_english"),
    )


def stg_sellers(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """City trimmed; state trimmed and upper-cased."""
    extra = [LOADED_AT] if keep_loaded_at else []
    return raw.select(
        "seller_id",
        "seller_zip_code_prefix",
        strip_spaces("seller_city").alias("seller_city"),
        F.upper(strip_spaces("seller_state")).alias("seller_state"),
        *extra,
    )


STAGERS = {
    ORDERS.name: stg_orders,
    CUSTOMERS.name: stg_customers,
    ORDER_ITEMS.name: stg_order_items,
    PAYMENTS.name: stg_payments,
    REVIEWS.name: stg_order_reviews,
    PRODUCTS.name: stg_products,
    SELLERS.name: stg_sellers,
    CATEGORY_NAMES.name: stg_category_translation,
}
