"""Declarative data-quality checks.

Each check returns its violations as a DataFrame; an empty result passes.
``run_checks`` evaluates a list of declared checks over named tables and
reports one row per check.  Row-predicate checks on the same table (not
NULL, accepted values, non-negative, required-when) are folded into a
single aggregation per table, so the suite scans each table once for them;
uniqueness and relationship checks need their own grouping or anti join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.schemas import ORDER_STATUSES, REVIEW_SCORES


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value held by two or more rows, with its count n."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per non-NULL value outside the list (exact comparison), with its count n."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per tuple held by two or more rows (NULLs group together), with n."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows below zero; zero and NULL pass."""
    return df.where(F.col(column) < 0)


def required_when(df: DataFrame, column: str, flag: str = "is_delivered") -> DataFrame:
    """Rows whose flag is true and whose column is NULL."""
    return df.where(F.col(flag) & F.col(column).isNull())


@dataclass(frozen=True)
class Check:
    """One declared check on a named table."""

    table: str
    kind: str
    column: str
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None
    columns: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.kind


def _row_predicate(check: Check) -> Column | None:
    """Violation predicate for checks that look at one row at a time."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(check.values))
    if check.kind == "non_negative":
        return c < 0
    if check.kind == "delivered_has_date":
        return F.col("is_delivered") & c.isNull()
    return None


def violations(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The violating rows (or groups) of one check."""
    df = tables[check.table]
    if check.kind == "not_null":
        return not_null(df, check.column)
    if check.kind == "unique":
        return unique(df, check.column)
    if check.kind == "accepted_values":
        return accepted_values(df, check.column, check.values)
    if check.kind == "unique_combination":
        return unique_combination(df, check.columns)
    if check.kind == "relationships":
        return relationships(df, check.column, tables[check.parent], check.parent_field)
    if check.kind == "non_negative":
        return non_negative(df, check.column)
    if check.kind == "delivered_has_date":
        return required_when(df, check.column)
    raise ValueError(f"unknown check kind {check.kind!r}")


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: table_name, check_name, column_name, failures, passed."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for i, check in enumerate(checks):
        if _row_predicate(check) is not None:
            by_table.setdefault(check.table, []).append((i, check))
        else:
            counted = violations(check, tables).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(
                counted.select(
                    F.lit(i).alias("seq"),
                    F.lit(check.table).alias("table_name"),
                    F.lit(check.name).alias("check_name"),
                    F.lit(check.column).alias("column_name"),
                    "failures",
                )
            )
    for table, group in by_table.items():
        counts = tables[table].agg(
            *[F.count_if(_row_predicate(c)).alias(f"c{i}") for i, c in group]
        )
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("seq"),
                        F.lit(c.table).alias("table_name"),
                        F.lit(c.name).alias("check_name"),
                        F.lit(c.column).alias("column_name"),
                        F.col(f"c{i}").alias("failures"),
                    )
                    for i, c in group
                ]
            )
        )
        parts.append(counts.select(stacked.alias("r")).select("r.*"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select(
        "seq",
        "table_name",
        "check_name",
        "column_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def _nn(table: str, *columns: str) -> list[Check]:
    return [Check(table, "not_null", c) for c in columns]


def declared_checks() -> list[Check]:
    """The 59 declared checks over raw, staged, dimension and fact tables."""
    statuses = ORDER_STATUSES
    return [
        *_nn("raw_customers", "customer_id", "customer_unique_id"),
        Check("raw_customers", "unique", "customer_id"),
        *_nn("raw_orders", "order_id", "customer_id"),
        Check("raw_orders", "unique", "order_id"),
        Check("raw_orders", "accepted_values", "order_status", statuses),
        *_nn("raw_order_items", "order_id", "order_item_id"),
        *_nn("raw_payments", "order_id", "payment_sequential", "payment_installments", "payment_value"),
        *_nn("stg_customers", "customer_id", "customer_unique_id"),
        Check("stg_customers", "unique", "customer_id"),
        *_nn("stg_orders", "order_id", "customer_id", "order_status"),
        Check("stg_orders", "unique", "order_id"),
        Check("stg_orders", "accepted_values", "order_status", statuses),
        *_nn("stg_order_items", "order_id", "order_item_id"),
        *_nn("stg_order_reviews", "review_id", "order_id", "review_score"),
        Check(
            "stg_order_reviews",
            "unique_combination",
            "review_id,order_id",
            columns=("review_id", "order_id"),
        ),
        Check("stg_order_reviews", "accepted_values", "review_score", REVIEW_SCORES),
        *_nn("stg_payments", "order_id", "payment_sequential", "payment_installments", "payment_value"),
        *_nn("stg_products", "product_id"),
        Check("stg_products", "unique", "product_id"),
        *_nn("stg_category_translation", "product_category_name"),
        Check("stg_category_translation", "unique", "product_category_name"),
        *_nn("stg_sellers", "seller_id"),
        Check("stg_sellers", "unique", "seller_id"),
        *_nn("dim_customers", "customer_unique_id"),
        Check("dim_customers", "unique", "customer_unique_id"),
        *_nn("dim_products", "product_id"),
        Check("dim_products", "unique", "product_id"),
        *_nn("dim_sellers", "seller_id"),
        Check("dim_sellers", "unique", "seller_id"),
        *_nn("fct_orders", "order_id", "customer_unique_id", "order_purchased_at"),
        Check("fct_orders", "unique", "order_id"),
        Check(
            "fct_orders",
            "relationships",
            "customer_unique_id",
            parent="dim_customers",
            parent_field="customer_unique_id",
        ),
        Check("fct_orders", "accepted_values", "order_status", statuses),
        Check("fct_orders", "non_negative", "order_revenue"),
        Check("fct_orders", "delivered_has_date", "days_to_deliver_actual"),
        *_nn("fct_order_items", "order_id", "order_item_id", "product_id", "seller_id"),
        Check("fct_order_items", "relationships", "order_id", parent="fct_orders", parent_field="order_id"),
        Check(
            "fct_order_items", "relationships", "product_id", parent="dim_products", parent_field="product_id"
        ),
        Check("fct_order_items", "relationships", "seller_id", parent="dim_sellers", parent_field="seller_id"),
    ]
