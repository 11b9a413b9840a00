"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Every job reads the raw tables under ``root`` (``<root>/<table>.parquet``),
builds its models lazily and returns a DataFrame; nothing is collected.
Jobs that must store state (facts, histories) write under the shared
checkpoint folder and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import approx, audits, drift, listings, quality, reports, staging, wide_lines, words
from mercato.plans.models import VIEW_NAMES, Models
from mercato.plans.store import TableStore, computed_once, run_folder
from mercato.schemas import CUSTOMERS, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PAYMENTS, PRODUCTS, SELLERS
from mercato.sources.raw import read_sources, typed_rows


def _models(spark: SparkSession, root: str) -> Models:
    return Models.at(spark, root)


# staging
def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_customers


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_orders


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_order_items


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_payments


def stg_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_order_reviews


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_products


def stg_category_translation(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_category_translation


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).stg_sellers


# intermediate and marts
def payment_totals(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).payment_totals


def order_details(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).order_details


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order fact computed from scratch (not stored)."""
    return _models(spark, root).fct_orders


def fct_order_items(spark: SparkSession, root: str) -> DataFrame:
    """The line fact computed from scratch (not stored)."""
    return _models(spark, root).fct_order_items


def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).customer_orders


def customer_orders_fanout(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).customer_orders_fanout


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).dim_customers


def dim_customers_fanout(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).dim_customers_fanout


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).dim_products


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root).dim_sellers


# data quality
def quality_tables(m: Models) -> dict[str, DataFrame]:
    """Every table the declared checks read, by the name the checks use."""
    tables = {name: m.raw[name] for name in m.raw}
    for name in VIEW_NAMES:
        tables[name] = m.view(name)
    tables["fct_orders"] = m.fct_orders
    tables["fct_order_items"] = m.fct_order_items
    return tables


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """All 59 declared checks over raw, staged, dimension and fact tables.

    The enriched lines feed both facts and every person-level model the
    checks read, so they are materialised once instead of being rebuilt from
    the raw orders and lines by each check.
    """
    m = _models(spark, root).materialise("line_details")
    return quality.run_checks(quality_tables(m), quality.declared_checks())


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null(_models(spark, root).raw[CUSTOMERS.name], "customer_unique_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique(_models(spark, root).stg_orders, "order_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.accepted_values(_models(spark, root).raw[ORDERS.name], "order_status", ORDER_STATUSES)


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_combination(_models(spark, root).stg_order_reviews, ("review_id", "order_id"))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return quality.relationships(m.fct_order_items, "product_id", m.dim_products, "product_id").select(
        "order_id", "order_item_id", "product_id"
    )


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return quality.non_negative(_models(spark, root).fct_orders, "order_revenue").select(
        "order_id", "customer_unique_id", "order_revenue"
    )


def check_delivered_has_date(spark: SparkSession, root: str) -> DataFrame:
    return quality.required_when(_models(spark, root).fct_orders, "days_to_deliver_actual").select(
        "order_id", "customer_unique_id", "order_purchased_at"
    )


# audits
def duplicate_deliveries_report(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once to the orders, customers, products and sellers tables."""
    raw = read_sources(spark, root, [ORDERS.name, CUSTOMERS.name, PRODUCTS.name, SELLERS.name])
    parts = [audits.duplicate_deliveries(raw[s.name], s) for s in (ORDERS, CUSTOMERS, PRODUCTS, SELLERS)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return audits.revenue_reconciliation(
        m.fct_order_items, m.fct_orders, m.customer_orders, m.customer_orders_fanout
    )


def payment_mismatch_orders(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return audits.payment_mismatch_orders(m.stg_order_items, m.payment_totals)


def late_order_loads(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_order_loads(_models(spark, root).stg_orders)


def current_orders_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return audits.current_orders_snapshot(_models(spark, root).stg_orders)


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return audits.order_status_transitions(_models(spark, root).stg_orders)


def quarantine_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    return audits.quarantine(read_sources(spark, root))


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.row_counts(read_sources(spark, root))


def publish_model_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the 13 models as views, then count each view through SQL."""
    m = _models(spark, root)
    names = m.register_views()
    counts = [
        spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}") for name in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# reports
def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue(_models(spark, root).fct_orders)


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return reports.revenue_by_category_month(m.fct_order_items, m.product_category)


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return reports.seller_scorecard(m.fct_order_items, m.stg_order_reviews)


def delivery_performance_by_state(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return reports.delivery_performance_by_state(m.fct_orders, m.dim_customers)


def shipping_lanes(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return reports.shipping_lanes(m.line_details, m.seller_state, m.dim_customers)


def review_score_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return reports.review_score_by_delivery(m.fct_orders, m.stg_order_reviews)


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_type_mix(_models(spark, root).stg_payments)


def top_sellers_by_state(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return reports.top_sellers_by_state(m.fct_order_items, m.seller_state)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return reports.top_products_per_category(m.fct_order_items, m.product_category)


def purchase_time_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.purchase_time_profile(_models(spark, root).fct_orders)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_retention(_models(spark, root).fct_orders)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_rfm_scores(_models(spark, root).customer_orders)


def days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.days_between_orders(_models(spark, root).fct_orders)


def running_seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.running_seller_revenue(_models(spark, root).fct_order_items)


def top_customers_by_value(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers_by_value(_models(spark, root).customer_orders)


def seller_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.seller_monthly_activity(_models(spark, root).fct_order_items)


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity-dated product versions from all product deliveries."""
    from mercato.operators.staging import stg_products as stage

    raw = read_sources(spark, root, [PRODUCTS.name])[PRODUCTS.name]
    return audits.product_history(stage(raw, keep_loaded_at=True))


# algorithms
def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    from mercato.operators.baskets import basket_pairs as pairs

    return pairs(_models(spark, root).stg_order_items)


def review_order_groups(spark: SparkSession, root: str) -> DataFrame:
    from mercato.operators.graph import review_order_groups as groups

    return groups(_models(spark, root).stg_order_reviews)


def sampled_order_audit(spark: SparkSession, root: str) -> DataFrame:
    from mercato.operators.sampling import sample_orders

    return sample_orders(_models(spark, root).fct_order_items)


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_month(_models(spark, root).fct_orders)


def approx_delivery_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return approx.approx_delivery_quantiles_by_state(m.fct_orders, m.dim_customers)


def approx_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_sellers(_models(spark, root).raw["raw_order_items"])


def late_delivery_classifier(spark: SparkSession, root: str) -> DataFrame:
    from mercato.operators import learning

    m = _models(spark, root)
    features = learning.order_purchase_features(
        m.fct_orders, m.dim_customers, m.line_details, m.seller_state, m.product_category
    )
    return learning.late_delivery_classifier(computed_once(features, "purchase-features"))


def low_review_classifier(spark: SparkSession, root: str) -> DataFrame:
    from mercato.operators import learning

    m = _models(spark, root)
    return learning.low_review_classifier(m.fct_orders, m.stg_order_reviews)


def customer_segments_clustering(spark: SparkSession, root: str) -> DataFrame:
    from mercato.operators import learning

    return learning.customer_segments(_models(spark, root).customer_orders)


def lane_lateness_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lateness per shipping lane, with the 90th percentile of delay."""
    m = _models(spark, root)
    return reports.lane_lateness_by_month(m.line_details, m.seller_state, m.dim_customers)


def repeat_purchase_interval_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """How long buyers take to order again, by the month of their first order."""
    m = _models(spark, root).materialise("fct_orders")
    return approx.repeat_purchase_interval_quantiles(reports.days_between_orders(m.fct_orders), m.fct_orders)


def repeat_purchase_survival(spark: SparkSession, root: str) -> DataFrame:
    """How many buyers have not ordered again after each number of days."""
    return reports.repeat_purchase_survival(_models(spark, root).materialise("fct_orders").fct_orders)


def near_equal_products(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that may be the same article listed twice."""
    return listings.near_equal_products(staging.stg_products(_models(spark, root).raw[PRODUCTS.name], keep_loaded_at=True))


def load_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a source's daily load is missing."""
    return audits.load_gaps(read_sources(spark, root))


def load_drift(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """How far each load's amounts depart from all earlier loads; summaries of the loads are kept at ``target``."""
    raw = read_sources(spark, root, [ORDER_ITEMS.name, PAYMENTS.name])
    items = typed_rows(raw[ORDER_ITEMS.name], ORDER_ITEMS)
    columns = {
        "price": (items, "price"), "freight_value": (items, "freight_value"),
        "payment_value": (typed_rows(raw[PAYMENTS.name], PAYMENTS), "payment_value"),
    }
    return drift.drift(drift.add_summaries(target or run_folder(spark, "load-summaries"), columns))


# the wide line table and reports on it
def order_lines_wide(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the wide line table at ``target``; an earlier version stays current until the new one is written."""
    store = TableStore(spark, target or run_folder(spark, "order_lines_wide"))
    store.commit(_models(spark, root).order_lines_wide)
    return store.current()


def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    """Whether sellers or carriers cause late deliveries."""
    return wide_lines.late_delivery_causes(_models(spark, root).order_lines_wide)


def seller_record_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each line's seller record as known when it was bought."""
    return wide_lines.seller_record_at_purchase(_models(spark, root).materialise("order_lines_wide").order_lines_wide)


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Order lines expected per category in the last quarter of 2023."""
    return wide_lines.category_demand_forecast(_models(spark, root).materialise("order_lines_wide").order_lines_wide)


# free text
def city_name_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One standard name for every spelling of a city."""
    m = _models(spark, root)
    return words.city_name_catalog(m.stg_customers, m.stg_sellers)


def review_words_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Words of complaints and of praise."""
    return words.review_words_by_score(_models(spark, root).stg_order_reviews)
