"""Every job with a reference SQL statement returns exactly the same rows."""

from __future__ import annotations

import pytest

from mercato.plans import jobs
from mercato.plans import reference_sql as ref

from .conftest import assert_same_rows, data_dir, duck_connection

CASES = {
    "stg_customers": ref.STG_CUSTOMERS_SQL,
    "stg_orders": ref.STG_ORDERS_SQL,
    "stg_order_items": ref.STG_ORDER_ITEMS_SQL,
    "stg_payments": ref.STG_PAYMENTS_SQL,
    "stg_order_reviews": ref.STG_ORDER_REVIEWS_SQL,
    "stg_products": ref.STG_PRODUCTS_SQL,
    "stg_category_translation": ref.STG_CATEGORY_TRANSLATION_SQL,
    "stg_sellers": ref.STG_SELLERS_SQL,
    "payment_totals": ref.PAYMENT_TOTALS_SQL,
    "order_details": ref.ORDER_DETAILS_SQL,
    "fct_orders": ref.FCT_ORDERS_SQL,
    "fct_order_items": ref.FCT_ORDER_ITEMS_SQL,
    "customer_orders": ref.CUSTOMER_ORDERS_SQL,
    "customer_orders_fanout": ref.CUSTOMER_ORDERS_FANOUT_SQL,
    "dim_customers": ref.DIM_CUSTOMERS_SQL,
    "dim_customers_fanout": ref.DIM_CUSTOMERS_FANOUT_SQL,
    "dim_products": ref.DIM_PRODUCTS_SQL,
    "dim_sellers": ref.DIM_SELLERS_SQL,
    "check_not_null": ref.CHECK_NOT_NULL_SQL,
    "check_unique": ref.CHECK_UNIQUE_SQL,
    "check_accepted_values": ref.CHECK_ACCEPTED_VALUES_SQL,
    "check_unique_combination": ref.CHECK_UNIQUE_COMBINATION_SQL,
    "check_relationships": ref.CHECK_RELATIONSHIPS_SQL,
    "check_non_negative": ref.CHECK_NON_NEGATIVE_SQL,
    "check_delivered_has_date": ref.CHECK_DELIVERED_HAS_DATE_SQL,
    "duplicate_deliveries_report": ref.DUPLICATE_DELIVERIES_REPORT_SQL,
    "revenue_reconciliation": ref.REVENUE_RECONCILIATION_SQL,
    "payment_mismatch_orders": ref.PAYMENT_MISMATCH_ORDERS_SQL,
    "late_order_loads": ref.LATE_ORDER_LOADS_SQL,
    "current_orders_snapshot": ref.CURRENT_ORDERS_SNAPSHOT_SQL,
    "order_status_transitions": ref.ORDER_STATUS_TRANSITIONS_SQL,
    "product_history": ref.PRODUCT_HISTORY_SQL,
    "monthly_revenue": ref.MONTHLY_REVENUE_SQL,
    "revenue_by_category_month": ref.REVENUE_BY_CATEGORY_MONTH_SQL,
    "seller_scorecard": ref.SELLER_SCORECARD_SQL,
    "delivery_performance_by_state": ref.DELIVERY_PERFORMANCE_BY_STATE_SQL,
    "shipping_lanes": ref.SHIPPING_LANES_SQL,
    "review_score_by_delivery": ref.REVIEW_SCORE_BY_DELIVERY_SQL,
    "payment_type_mix": ref.PAYMENT_TYPE_MIX_SQL,
    "top_sellers_by_state": ref.TOP_SELLERS_BY_STATE_SQL,
    "top_products_per_category": ref.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "purchase_time_profile": ref.PURCHASE_TIME_PROFILE_SQL,
    "cohort_retention": ref.COHORT_RETENTION_SQL,
    "customer_rfm_scores": ref.CUSTOMER_RFM_SCORES_SQL,
    "days_between_orders": ref.DAYS_BETWEEN_ORDERS_SQL,
    "running_seller_revenue": ref.RUNNING_SELLER_REVENUE_SQL,
    "top_customers_by_value": ref.TOP_CUSTOMERS_BY_VALUE_SQL,
    "seller_monthly_activity": ref.SELLER_MONTHLY_ACTIVITY_SQL,
    "raw_row_counts": ref.RAW_ROW_COUNTS_SQL,
    "publish_model_views": ref.PUBLISH_MODEL_VIEWS_SQL,
    "basket_pairs": ref.BASKET_PAIRS_SQL,
    "review_order_groups": ref.REVIEW_ORDER_GROUPS_SQL,
    "quarantine_load_rejects": ref.QUARANTINE_LOAD_REJECTS_SQL,
    "order_lines_wide": ref.ORDER_LINES_WIDE_SQL,
    "late_delivery_causes": ref.LATE_DELIVERY_CAUSES_SQL,
    "seller_record_at_purchase": ref.SELLER_RECORD_AT_PURCHASE_SQL,
    "load_gaps": ref.LOAD_GAPS_SQL,
    "repeat_purchase_survival": ref.REPEAT_PURCHASE_SURVIVAL_SQL,
    "near_equal_products": ref.NEAR_EQUAL_PRODUCTS_SQL,
    "review_words_by_score": ref.REVIEW_WORDS_BY_SCORE_SQL,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    con = duck_connection(root)
    assert_same_rows(getattr(jobs, name)(spark, root), con, CASES[name])
