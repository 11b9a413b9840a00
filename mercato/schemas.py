"""Specs of the eight raw marketplace tables.

Every raw field arrives as text; a typed load parses some of them.  A spec
names the source columns in file order (fields bind by position), the typed
fields with their kind, and the record key used by the duplicate reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TIMESTAMP = "timestamp"
INTEGER = "integer"
MONEY = "money"

LOADED_AT = "loaded_at"

# The eight order statuses the marketplace defines, in its documented order.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)


# Review scores a staged review may carry.
REVIEW_SCORES = (1, 2, 3, 4, 5)

# Floor used as the load watermark of an empty fact.
WATERMARK_FLOOR = "1900-01-01 00:00:00"

_SPARK_TYPES = {
    TIMESTAMP: T.TimestampNTZType(),
    INTEGER: T.IntegerType(),
    MONEY: T.DecimalType(10, 2),
}


@dataclass(frozen=True)
class TableSpec:
    """One raw table: its name, ordered source columns and typed fields."""

    name: str
    columns: tuple[str, ...]
    typed: dict[str, str] = field(default_factory=dict)
    record_key: str | None = None
    multiline: bool = True

    def kind(self, column: str) -> str | None:
        return self.typed.get(column)

    def text_schema(self, with_stamp: bool = False) -> T.StructType:
        """All source columns as strings, optionally followed by loaded_at."""
        fields = [T.StructField(c, T.StringType(), True) for c in self.columns]
        if with_stamp:
            fields.append(T.StructField(LOADED_AT, T.TimestampNTZType(), True))
        return T.StructType(fields)

    def typed_schema(self, with_stamp: bool = True) -> T.StructType:
        """Source columns with typed fields converted, followed by loaded_at."""
        fields = [
            T.StructField(c, _SPARK_TYPES.get(self.typed.get(c, ""), T.StringType()), True)
            for c in self.columns
        ]
        if with_stamp:
            fields.append(T.StructField(LOADED_AT, T.TimestampNTZType(), True))
        return T.StructType(fields)


ORDERS = TableSpec(
    "raw_orders",
    (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    {
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
    record_key="order_id",
)

CUSTOMERS = TableSpec(
    "raw_customers",
    (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    record_key="customer_id",
)

ORDER_ITEMS = TableSpec(
    "raw_order_items",
    (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    {
        "order_item_id": INTEGER,
        "shipping_limit_date": TIMESTAMP,
        "price": MONEY,
        "freight_value": MONEY,
    },
)

PAYMENTS = TableSpec(
    "raw_payments",
    (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    {
        "payment_sequential": INTEGER,
        "payment_installments": INTEGER,
        "payment_value": MONEY,
    },
)

REVIEWS = TableSpec(
    "raw_reviews",
    (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    {
        "review_score": INTEGER,
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
)

PRODUCTS = TableSpec(
    "raw_products",
    (
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    {
        "product_name_length": INTEGER,
        "product_description_length": INTEGER,
        "product_photos_qty": INTEGER,
        "product_weight_g": MONEY,
        "product_length_cm": MONEY,
        "product_height_cm": MONEY,
        "product_width_cm": MONEY,
    },
    record_key="product_id",
)

SELLERS = TableSpec(
    "raw_sellers",
    ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    record_key="seller_id",
)

CATEGORY_NAMES = TableSpec(
    "raw_category_names",
    ("product_category_name", "product_category_name_english"),
)

ALL_TABLES: tuple[TableSpec, ...] = (
    ORDERS,
    CUSTOMERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    PRODUCTS,
    SELLERS,
    CATEGORY_NAMES,
)

BY_NAME = {spec.name: spec for spec in ALL_TABLES}


def spec_for(name: str) -> TableSpec:
    """The spec of a raw table; an unknown table name is an error."""
    try:
        return BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown raw table {name!r}; known: {sorted(BY_NAME)}") from None
