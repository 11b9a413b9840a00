"""Golden rows of the made-up edge fixture for the facts and person metrics."""

from __future__ import annotations

from decimal import Decimal

from mercato.plans.models import Models

from .builders import edge_fixture


def test_order_fact_golden_rows(spark):
    rows = {r["order_id"]: r for r in Models(edge_fixture(spark)).fct_orders.collect()}
    assert set(rows) == {"o1", "o2", "o3", "o4", "o6", "o9"}
    o1, o2, o3, o4, o6, o9 = (rows[k] for k in ("o1", "o2", "o3", "o4", "o6", "o9"))
    assert (o1["order_revenue"], o1["product_revenue"], o1["freight_revenue"]) == (
        Decimal("30.01"), Decimal("25.01"), Decimal("5.00"))
    assert (o1["total_items"], o1["num_distinct_products"]) == (3, 2)
    assert (o1["days_to_deliver_actual"], o1["days_to_deliver_estimated"], o1["is_late"]) == (1, 9, False)
    assert (o2["days_to_deliver_actual"], o2["is_late"], o2["order_status"]) == (5, True, "delivered")
    assert (o3["is_delivered"], o3["is_late"]) == (True, False)
    assert o4["order_revenue"] == Decimal("8.00") and o4["product_revenue"] == Decimal("27.00")
    assert (o4["days_to_deliver_actual"], o4["is_delivered"]) == (None, False)
    assert (o6["days_to_deliver_estimated"], o6["is_delivered"]) == (None, True)
    assert o9["customer_unique_id"] is None and o9["order_revenue"] == Decimal("-3.00")
    assert (o9["is_delivered"], o9["is_late"], o9["loaded_at"]) == (False, False, None)


def test_person_metrics_both_modes(spark):
    m = Models(edge_fixture(spark))
    plain = {r["customer_unique_id"]: r for r in m.customer_orders.collect()}
    fan = {r["customer_unique_id"]: r for r in m.customer_orders_fanout.collect()}
    u1 = plain["u1"]
    assert (u1["lifetime_order_count"], u1["lifetime_revenue"], u1["avg_order_value"]) == (
        3, Decimal("98.02"), Decimal("32.673333"))
    assert abs(u1["avg_actual_delivery_days"] - 8 / 3) < 1e-9
    assert (u1["late_delivery_count"], u1["delivered_order_count"], u1["late_delivery_percentage"]) == (
        1, 3, Decimal("33.33"))
    f1 = fan["u1"]
    assert (f1["lifetime_revenue"], f1["avg_order_value"], f1["late_delivery_count"], f1["delivered_order_count"]) == (
        Decimal("294.06"), Decimal("98.020000"), 3, 9)
    assert f1["late_delivery_percentage"] == Decimal("33.33")
    u3 = plain["u3"]
    assert (u3["lifetime_order_count"], u3["lifetime_revenue"], u3["late_delivery_count"]) == (0, None, 0)
    assert plain["u4"]["late_delivery_percentage"] == Decimal("0.00")
    assert plain["u2"]["late_delivery_percentage"] is None


def test_dimensions(spark):
    m = Models(edge_fixture(spark))
    people = {r["customer_unique_id"]: r for r in m.dim_customers.collect()}
    assert (people["u1"]["customer_zip_code_prefix"], people["u1"]["customer_city"], people["u1"]["customer_state"]) == (
        "01001", "belo horizonte", "MG")
    assert people["u2"]["customer_state"] == " BA"
    products = {r["product_id"]: r["product_category"] for r in m.dim_products.collect()}
    assert products == {"p1": "books", "p2": None, "p3": None}
    sellers = {r["seller_id"]: tuple(r)[1:] for r in m.dim_sellers.collect()}
    assert sellers["s1"] == ("04001", "sao paulo", "SP")
    reviews = {r["order_id"]: r for r in m.stg_order_reviews.collect()}
    assert reviews["o1"]["review_comment_title"] is None and reviews["o1"]["review_comment_message"] == "bom"
    totals = {r["order_id"]: tuple(r)[1:] for r in m.payment_totals.collect()}
    assert totals["o1"] == (Decimal("30.01"), 3, 2)
