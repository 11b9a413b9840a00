"""The model graph: staging, intermediate models, facts and dimensions.

``Models`` wires the model functions together over a mapping of raw tables.
Every attribute is a lazy DataFrame built once per instance, so a report
that reads several models shares one logical sub-plan per model and
Catalyst prunes what the report does not use (the payment join, for
example, disappears from both facts).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import customers, dimensions, orders, staging, wide_lines
from mercato.schemas import (
    CATEGORY_NAMES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from mercato.plans.store import computed_once
from mercato.sources.raw import loaded_before, loaded_since, read_sources

# The models exposed by name to SQL users, in lineage order.
VIEW_NAMES = (
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_payments",
    "stg_order_reviews",
    "stg_products",
    "stg_category_translation",
    "stg_sellers",
    "order_details",
    "customer_orders",
    "dim_customers",
    "dim_products",
    "dim_sellers",
)


class Models:
    """Lazy models over a mapping of raw tables keyed by raw table name."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = dict(raw)

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Models:
        """Models over the raw tables stored under ``root``."""
        return cls(read_sources(spark, root))

    def before(self, stamp: str) -> Models:
        """Models over the rows loaded strictly before ``stamp``."""
        return Models(loaded_before(self.raw, stamp))

    def since(self, stamp: str) -> Models:
        """Models over the rows loaded on or after ``stamp``."""
        return Models(loaded_since(self.raw, stamp))

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw[CUSTOMERS.name])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw[ORDERS.name])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw[ORDER_ITEMS.name])

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw[PAYMENTS.name])

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw[REVIEWS.name])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw[PRODUCTS.name])

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.raw[CATEGORY_NAMES.name])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw[SELLERS.name])

    # intermediate
    @cached_property
    def payment_totals(self) -> DataFrame:
        return orders.payment_totals(self.stg_payments)

    @cached_property
    def order_details(self) -> DataFrame:
        return orders.order_details(
            self.stg_order_items, self.stg_orders, self.stg_customers, self.stg_payments
        )

    @cached_property
    def line_details(self) -> DataFrame:
        """The enriched lines without the payment join (what the facts read)."""
        return orders.order_details(self.stg_order_items, self.stg_orders, self.stg_customers)

    @cached_property
    def customer_orders(self) -> DataFrame:
        return customers.customer_orders(self.fct_orders, self.stg_customers)

    @cached_property
    def customer_orders_fanout(self) -> DataFrame:
        return customers.customer_orders(self.fct_orders, self.stg_customers, fanout=True)

    # marts
    @cached_property
    def fct_orders(self) -> DataFrame:
        return orders.fct_orders(self.line_details)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return orders.fct_order_items(self.line_details)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customers.dim_customers(self.fct_orders, self.stg_customers)

    @cached_property
    def dim_customers_fanout(self) -> DataFrame:
        return customers.dim_customers(self.fct_orders, self.stg_customers, fanout=True)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.stg_products, self.stg_category_translation)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dimensions.dim_sellers(self.stg_sellers)

    @cached_property
    def order_lines_wide(self) -> DataFrame:
        return wide_lines.order_lines_wide(
            staging.stg_order_items(self.raw[ORDER_ITEMS.name], keep_loaded_at=True),
            self.stg_orders,
            staging.stg_customers(self.raw[CUSTOMERS.name], keep_loaded_at=True),
            staging.stg_products(self.raw[PRODUCTS.name], keep_loaded_at=True),
            staging.stg_sellers(self.raw[SELLERS.name], keep_loaded_at=True),
            self.stg_category_translation,
        )

    # lookups for reports
    @cached_property
    def seller_state(self) -> DataFrame:
        return dimensions.latest_seller_state(self.raw[SELLERS.name])

    @cached_property
    def product_category(self) -> DataFrame:
        return dimensions.latest_product_category(
            self.raw[PRODUCTS.name], self.stg_category_translation
        )

    def materialise(self, *names: str) -> Models:
        """Write the named models to the shared folder, once.

        Later models built on them read the columns that they need instead of
        rejoining the raw tables; use it when many outputs share a model.
        """
        for name in names:
            self.__dict__[name] = computed_once(getattr(self, name), name)
        return self

    def view(self, name: str) -> DataFrame:
        """A model by its published name."""
        if name not in VIEW_NAMES:
            raise KeyError(name)
        return getattr(self, name)

    def register_views(self, names=VIEW_NAMES) -> list[str]:
        """Expose models as temporary views so SQL can query them by name."""
        for name in names:
            self.view(name).createOrReplaceTempView(name)
        return list(names)
