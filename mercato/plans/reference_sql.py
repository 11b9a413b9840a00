"""Reference SQL (DuckDB dialect) stating what each job returns.

These constants are an independent statement of the jobs' results over the
raw tables registered as views under their names.  The tests run them in
DuckDB and compare with the Spark jobs row for row.  They are written for
clarity, not speed, and share one prefix of common table expressions.
"""

from __future__ import annotations

_TS = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
_NUM = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _t(c: str) -> str:
    return f"trim({c}, ' ')"


def _ts(c: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({_t(c)}, '{_TS}') "
        f"THEN TRY_CAST(replace({_t(c)}, 'T', ' ') AS TIMESTAMP) END)"
    )


def _int(c: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({_t(c)}, '{_NUM}') "
        f"THEN TRY_CAST(round(TRY_CAST({_t(c)} AS DECIMAL(38,18)), 0) AS INTEGER) END)"
    )


def _money(c: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({_t(c)}, '{_NUM}') "
        f"THEN TRY_CAST(round(TRY_CAST({_t(c)} AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END)"
    )


_PARSE = {"ts": _ts, "int": _int, "money": _money}


def _fits(typed: dict[str, str]) -> str:
    return " AND ".join(f"({c} IS NULL OR {_PARSE[k](c)} IS NOT NULL)" for c, k in typed.items())


_ORDER_TYPES = {
    "order_purchase_timestamp": "ts",
    "order_approved_at": "ts",
    "order_delivered_carrier_date": "ts",
    "order_delivered_customer_date": "ts",
    "order_estimated_delivery_date": "ts",
}
_ITEM_TYPES = {"order_item_id": "int", "shipping_limit_date": "ts", "price": "money", "freight_value": "money"}
_PAYMENT_TYPES = {"payment_sequential": "int", "payment_installments": "int", "payment_value": "money"}
_REVIEW_TYPES = {"review_score": "int", "review_creation_date": "ts", "review_answer_timestamp": "ts"}
_PRODUCT_TYPES = {
    "product_name_length": "int",
    "product_description_length": "int",
    "product_photos_qty": "int",
    "product_weight_g": "money",
    "product_length_cm": "money",
    "product_height_cm": "money",
    "product_width_cm": "money",
}

STAGING_CTES = f"""
stg_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         {_t('customer_city')} AS customer_city, upper(customer_state) AS customer_state
  FROM raw_customers),
stg_orders AS (
  SELECT order_id, customer_id, lower({_t('order_status')}) AS order_status,
         {_ts('order_purchase_timestamp')} AS order_purchased_at,
         {_ts('order_approved_at')} AS order_approved_at,
         {_ts('order_delivered_carrier_date')} AS order_delivered_to_carrier_at,
         {_ts('order_delivered_customer_date')} AS order_delivered_at,
         {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_at,
         loaded_at
  FROM raw_orders WHERE {_fits(_ORDER_TYPES)}),
stg_order_items_l AS (
  SELECT order_id, {_int('order_item_id')} AS order_item_id, product_id, seller_id,
         {_ts('shipping_limit_date')} AS shipping_limit_at,
         {_money('price')} AS price, {_money('freight_value')} AS freight_value, loaded_at
  FROM raw_order_items WHERE {_fits(_ITEM_TYPES)}),
stg_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_at, price, freight_value
  FROM stg_order_items_l),
stg_payments AS (
  SELECT order_id, {_int('payment_sequential')} AS payment_sequential,
         lower({_t('payment_type')}) AS payment_type,
         {_int('payment_installments')} AS payment_installments,
         {_money('payment_value')} AS payment_value
  FROM raw_payments WHERE {_fits(_PAYMENT_TYPES)}),
stg_order_reviews AS (
  SELECT review_id, order_id, {_int('review_score')} AS review_score,
         nullif({_t('review_comment_title')}, '') AS review_comment_title,
         nullif({_t('review_comment_message')}, '') AS review_comment_message,
         {_ts('review_creation_date')} AS review_created_at,
         {_ts('review_answer_timestamp')} AS review_answered_at
  FROM raw_reviews WHERE {_fits(_REVIEW_TYPES)}),
stg_products_l AS (
  SELECT product_id, {_t('product_category_name')} AS product_category_name,
         {_int('product_name_length')} AS product_name_length,
         {_int('product_description_length')} AS product_description_length,
         {_int('product_photos_qty')} AS product_photos_qty,
         {_money('product_weight_g')} AS product_weight_g,
         {_money('product_length_cm')} AS product_length_cm,
         {_money('product_height_cm')} AS product_height_cm,
         {_money('product_width_cm')} AS product_width_cm, loaded_at
  FROM raw_products WHERE {_fits(_PRODUCT_TYPES)}),
stg_products AS (
  SELECT * EXCLUDE (loaded_at) FROM stg_products_l),
stg_category_translation AS (
  SELECT {_t('product_category_name')} AS product_category_name,
         {_t('product_category_name_english')} AS product_category_name_english
  FROM raw_category_names),
stg_sellers AS (
  SELECT seller_id, seller_zip_code_prefix, {_t('seller_city')} AS seller_city,
         upper({_t('seller_state')}) AS seller_state
  FROM raw_sellers)"""

MODEL_CTES = """
payment_totals AS (
  SELECT order_id, CAST(sum(payment_value) AS DECIMAL(21,2)) AS total_payment_value,
         CAST(max(payment_installments) AS INTEGER) AS max_installments,
         CAST(count(DISTINCT payment_type) AS BIGINT) AS order_payment_type_count
  FROM stg_payments GROUP BY order_id),
order_details AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, c.customer_unique_id,
         o.order_status, o.order_purchased_at, o.order_approved_at,
         o.order_delivered_to_carrier_at, o.order_delivered_at, o.order_estimated_delivery_at,
         o.loaded_at, p.total_payment_value, p.max_installments, p.order_payment_type_count,
         i.price AS item_price, i.freight_value AS item_freight,
         CAST(i.price + i.freight_value AS DECIMAL(11,2)) AS total_price_per_item,
         CAST(date_diff('day', CAST(o.order_purchased_at AS DATE), CAST(o.order_delivered_at AS DATE)) AS INTEGER)
           AS days_to_deliver_actual,
         CAST(date_diff('day', CAST(o.order_purchased_at AS DATE), CAST(o.order_estimated_delivery_at AS DATE)) AS INTEGER)
           AS days_to_deliver_estimated,
         o.order_delivered_at IS NOT NULL AS is_delivered,
         coalesce(o.order_delivered_at > o.order_estimated_delivery_at, false) AS is_late
  FROM stg_order_items i
  LEFT JOIN stg_orders o ON i.order_id = o.order_id
  LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
  LEFT JOIN payment_totals p ON i.order_id = p.order_id),
fct_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, order_purchased_at, order_delivered_at,
         loaded_at, item_price, item_freight, total_price_per_item, days_to_deliver_actual,
         days_to_deliver_estimated, is_delivered, is_late
  FROM order_details),
fct_orders AS (
  SELECT order_id, customer_unique_id, min(order_purchased_at) AS order_purchased_at,
         max(order_status) AS order_status,
         CAST(sum(total_price_per_item) AS DECIMAL(21,2)) AS order_revenue,
         CAST(sum(item_price) AS DECIMAL(21,2)) AS product_revenue,
         CAST(sum(item_freight) AS DECIMAL(21,2)) AS freight_revenue,
         CAST(count(*) AS BIGINT) AS total_items,
         CAST(count(DISTINCT product_id) AS BIGINT) AS num_distinct_products,
         max(days_to_deliver_actual) AS days_to_deliver_actual,
         max(days_to_deliver_estimated) AS days_to_deliver_estimated,
         bool_or(is_delivered) AS is_delivered, bool_or(is_late) AS is_late,
         max(loaded_at) AS loaded_at
  FROM order_details GROUP BY order_id, customer_unique_id),
people AS (
  SELECT customer_unique_id, count(*) AS customer_rows,
         min(customer_zip_code_prefix) AS customer_zip_code_prefix,
         min(customer_city) AS customer_city, min(customer_state) AS customer_state
  FROM stg_customers GROUP BY customer_unique_id),
person_orders AS (
  SELECT customer_unique_id, min(order_purchased_at) AS first_order_at,
         max(order_purchased_at) AS last_order_at, count(DISTINCT order_id) AS n_orders,
         sum(order_revenue) AS revenue,
         avg(CASE WHEN is_delivered THEN days_to_deliver_actual END) AS avg_act,
         avg(CASE WHEN is_delivered THEN days_to_deliver_estimated END) AS avg_est,
         count(*) FILTER (WHERE is_late) AS late, count(*) FILTER (WHERE is_delivered) AS delivered
  FROM fct_orders WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id),
metrics_base AS (
  SELECT p.*, o.first_order_at, o.last_order_at, coalesce(o.n_orders, 0) AS n,
         o.revenue, o.avg_act, o.avg_est, coalesce(o.late, 0) AS late0,
         coalesce(o.delivered, 0) AS delivered0
  FROM people p LEFT JOIN person_orders o ON p.customer_unique_id = o.customer_unique_id),
metrics_modes AS (
  SELECT *, 1 AS mult, false AS fanout FROM metrics_base
  UNION ALL
  SELECT *, customer_rows AS mult, true AS fanout FROM metrics_base),
metrics AS (
  SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, fanout,
         first_order_at, last_order_at, CAST(n AS BIGINT) AS lifetime_order_count,
         CAST(revenue * mult AS DECIMAL(21,2)) AS lifetime_revenue,
         CASE WHEN n > 0 AND revenue IS NOT NULL THEN CAST(
           sign(revenue) * ((abs(CAST(revenue * mult * 100 AS HUGEINT)) * 20000 + n) // (2 * n))
           AS DECIMAL(38,0)) / 1000000 END AS aov_raw,
         CAST(avg_act AS DOUBLE) AS avg_actual_delivery_days,
         CAST(avg_est AS DOUBLE) AS avg_estimated_delivery_days,
         CAST(late0 * mult AS BIGINT) AS late_delivery_count,
         CAST(delivered0 * mult AS BIGINT) AS delivered_order_count,
         CASE WHEN delivered0 > 0 THEN CAST(((late0 * 20000 + delivered0) // (2 * delivered0)) AS DECIMAL(38,0)) / 100 END
           AS late_pct_raw,
         n > 1 AS is_repeat_customer
  FROM metrics_modes),
customer_metrics AS (
  SELECT * EXCLUDE (aov_raw, late_pct_raw),
         CAST(aov_raw AS DECIMAL(18,6)) AS avg_order_value,
         CAST(late_pct_raw AS DECIMAL(5,2)) AS late_delivery_percentage
  FROM metrics),
customer_orders_all AS (
  SELECT fanout, customer_unique_id, first_order_at, last_order_at, lifetime_order_count,
         lifetime_revenue, avg_order_value, avg_actual_delivery_days, avg_estimated_delivery_days,
         late_delivery_count, delivered_order_count, late_delivery_percentage, is_repeat_customer
  FROM customer_metrics),
dim_customers_all AS (
  SELECT fanout, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
         first_order_at, last_order_at, lifetime_order_count, lifetime_revenue, avg_order_value,
         avg_actual_delivery_days, avg_estimated_delivery_days, late_delivery_count,
         delivered_order_count, late_delivery_percentage
  FROM customer_metrics),
dim_customers AS (SELECT * EXCLUDE (fanout) FROM dim_customers_all WHERE NOT fanout),
customer_orders AS (SELECT * EXCLUDE (fanout) FROM customer_orders_all WHERE NOT fanout),
customer_orders_fanout AS (SELECT * EXCLUDE (fanout) FROM customer_orders_all WHERE fanout),
dim_products AS (
  SELECT p.product_id, p.product_category_name, t.product_category_name_english AS product_category,
         p.product_name_length, p.product_description_length, p.product_photos_qty,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM stg_products p LEFT JOIN stg_category_translation t
    ON p.product_category_name = t.product_category_name),
dim_sellers AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM stg_sellers),
seller_state AS (
  SELECT seller_id, min(st) AS seller_state FROM (
    SELECT seller_id, upper(trim(seller_state, ' ')) AS st, loaded_at,
           max(loaded_at) OVER (PARTITION BY seller_id) AS mx FROM raw_sellers)
  WHERE loaded_at = mx GROUP BY seller_id),
product_category AS (
  SELECT l.product_id, (SELECT min(t.product_category_name_english) FROM stg_category_translation t
                        WHERE t.product_category_name = l.cat) AS product_category
  FROM (SELECT product_id, min(cat) AS cat FROM (
          SELECT product_id, trim(product_category_name, ' ') AS cat, loaded_at,
                 max(loaded_at) OVER (PARTITION BY product_id) AS mx FROM raw_products)
        WHERE loaded_at = mx GROUP BY product_id) l),
person_state AS (
  SELECT customer_unique_id, trim(customer_state, ' ') AS customer_state
  FROM dim_customers WHERE customer_unique_id IS NOT NULL)"""

PREFIX = "WITH " + STAGING_CTES.strip() + "," + MODEL_CTES

_MONTH = "CAST(date_trunc('month', {c}) AS DATE)"


def _q(body: str) -> str:
    return PREFIX + "\n" + body.strip()


STG_CUSTOMERS_SQL = _q("SELECT * FROM stg_customers")
STG_ORDERS_SQL = _q("SELECT * FROM stg_orders")
STG_ORDER_ITEMS_SQL = _q("SELECT * FROM stg_order_items")
STG_PAYMENTS_SQL = _q("SELECT * FROM stg_payments")
STG_ORDER_REVIEWS_SQL = _q("SELECT * FROM stg_order_reviews")
STG_PRODUCTS_SQL = _q("SELECT * FROM stg_products")
STG_CATEGORY_TRANSLATION_SQL = _q("SELECT * FROM stg_category_translation")
STG_SELLERS_SQL = _q("SELECT * FROM stg_sellers")
PAYMENT_TOTALS_SQL = _q("SELECT * FROM payment_totals")
ORDER_DETAILS_SQL = _q("SELECT * FROM order_details")
FCT_ORDERS_SQL = _q("SELECT * FROM fct_orders")
FCT_ORDER_ITEMS_SQL = _q("SELECT * FROM fct_order_items")
CUSTOMER_ORDERS_SQL = _q("SELECT * FROM customer_orders")
CUSTOMER_ORDERS_FANOUT_SQL = _q("SELECT * FROM customer_orders_fanout")
DIM_CUSTOMERS_SQL = _q("SELECT * FROM dim_customers")
DIM_CUSTOMERS_FANOUT_SQL = _q("SELECT * EXCLUDE (fanout) FROM dim_customers_all WHERE fanout")
DIM_PRODUCTS_SQL = _q("SELECT * FROM dim_products")
DIM_SELLERS_SQL = _q("SELECT * FROM dim_sellers")

CHECK_NOT_NULL_SQL = "SELECT * FROM raw_customers WHERE customer_unique_id IS NULL"
CHECK_UNIQUE_SQL = _q(
    "SELECT order_id, count(*) AS n FROM stg_orders WHERE order_id IS NOT NULL "
    "GROUP BY order_id HAVING count(*) > 1"
)
CHECK_ACCEPTED_VALUES_SQL = (
    "SELECT order_status, count(*) AS n FROM raw_orders WHERE order_status IS NOT NULL AND order_status NOT IN "
    "('created','approved','invoiced','processing','shipped','delivered','canceled','unavailable') "
    "GROUP BY order_status"
)
CHECK_UNIQUE_COMBINATION_SQL = _q(
    "SELECT review_id, order_id, count(*) AS n FROM stg_order_reviews GROUP BY review_id, order_id "
    "HAVING count(*) > 1"
)
CHECK_RELATIONSHIPS_SQL = _q(
    "SELECT order_id, order_item_id, product_id FROM fct_order_items f WHERE product_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)"
)
CHECK_NON_NEGATIVE_SQL = _q(
    "SELECT order_id, customer_unique_id, order_revenue FROM fct_orders WHERE order_revenue < 0"
)
CHECK_DELIVERED_HAS_DATE_SQL = _q(
    "SELECT order_id, customer_unique_id, order_purchased_at FROM fct_orders "
    "WHERE is_delivered AND days_to_deliver_actual IS NULL"
)


def _dup(table: str, key: str, cols: list[str]) -> str:
    collist = ", ".join(cols)
    return (
        f"SELECT '{table}' AS table_name, {key} AS record_id, count(*) AS copies, "
        f"count(DISTINCT loaded_at) AS loads, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {collist} FROM {table} x WHERE x.{key} = t.{key})) AS versions "
        f"FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
    )


DUPLICATE_DELIVERIES_REPORT_SQL = " UNION ALL ".join(
    [
        _dup(
            "raw_orders",
            "order_id",
            [
                "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                "order_delivered_carrier_date", "order_delivered_customer_date",
                "order_estimated_delivery_date",
            ],
        ),
        _dup(
            "raw_customers",
            "customer_id",
            ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
        ),
        _dup(
            "raw_products",
            "product_id",
            [
                "product_id", "product_category_name", "product_name_length", "product_description_length",
                "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                "product_width_cm",
            ],
        ),
        _dup("raw_sellers", "seller_id", ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]),
    ]
)

REVENUE_RECONCILIATION_SQL = _q(
    """
SELECT (SELECT CAST(sum(total_price_per_item) AS DECIMAL(38,2)) FROM fct_order_items) AS items_revenue,
       (SELECT CAST(sum(order_revenue) AS DECIMAL(38,2)) FROM fct_orders) AS orders_revenue,
       (SELECT CAST(sum(lifetime_revenue) AS DECIMAL(38,2)) FROM customer_orders) AS people_revenue,
       (SELECT CAST(sum(lifetime_revenue) AS DECIMAL(38,2)) FROM customer_orders_fanout) AS people_revenue_fanout,
       (SELECT CAST(sum(order_revenue) AS DECIMAL(38,2)) FROM fct_orders WHERE customer_unique_id IS NULL)
         AS orphan_revenue
"""
)

PAYMENT_MISMATCH_ORDERS_SQL = _q(
    """
SELECT coalesce(p.order_id, l.order_id) AS order_id, p.total_payment_value AS paid, l.line_value,
       CAST(p.total_payment_value - l.line_value AS DECIMAL(22,2)) AS difference
FROM payment_totals p
FULL OUTER JOIN (
  SELECT order_id, CASE WHEN count(*) FILTER (WHERE price IS NULL OR freight_value IS NULL) = 0
                        THEN CAST(sum(price + freight_value) AS DECIMAL(21,2)) END AS line_value
  FROM stg_order_items GROUP BY order_id) l ON p.order_id = l.order_id
WHERE p.total_payment_value IS DISTINCT FROM l.line_value
"""
)

LATE_ORDER_LOADS_SQL = _q(
    """
SELECT order_id, order_status, order_purchased_at, loaded_at,
       CAST(date_diff('day', CAST(order_purchased_at AS DATE), CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
FROM stg_orders
WHERE order_purchased_at IS NOT NULL
  AND date_diff('day', CAST(order_purchased_at AS DATE), CAST(loaded_at AS DATE)) > 30
"""
)

CURRENT_ORDERS_SNAPSHOT_SQL = _q(
    """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC NULLS LAST,
           order_status DESC NULLS LAST, order_delivered_at DESC NULLS LAST, customer_id DESC NULLS LAST,
           order_purchased_at DESC NULLS LAST, order_approved_at DESC NULLS LAST,
           order_delivered_to_carrier_at DESC NULLS LAST, order_estimated_delivery_at DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY order_id) AS copies,
         count(DISTINCT loaded_at) OVER (PARTITION BY order_id) AS loads
  FROM stg_orders) WHERE rn = 1
"""
)

ORDER_STATUS_TRANSITIONS_SQL = _q(
    """
SELECT from_status, to_status, count(*) AS n FROM (
  SELECT order_status AS from_status,
         lead(order_status) OVER w AS to_status, lead(1) OVER w AS has_next
  FROM (SELECT DISTINCT order_id, loaded_at, order_status FROM stg_orders)
  WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at NULLS FIRST, order_status NULLS FIRST))
WHERE has_next IS NOT NULL GROUP BY from_status, to_status
"""
)

PRODUCT_HISTORY_SQL = _q(
    """
SELECT v.product_id, v.product_category_name, v.product_weight_g, v.product_length_cm,
       v.product_height_cm, v.product_width_cm, v.loaded_at AS valid_from,
       (SELECT min(x.loaded_at) FROM stg_products_l x WHERE x.product_id = v.product_id
          AND x.loaded_at > v.loaded_at) AS valid_to,
       NOT EXISTS (SELECT 1 FROM stg_products_l y WHERE y.product_id = v.product_id
          AND y.loaded_at > v.loaded_at) AS is_current
FROM (SELECT DISTINCT * FROM stg_products_l) v
"""
)

MONTHLY_REVENUE_SQL = _q(
    f"""
SELECT {_MONTH.format(c='order_purchased_at')} AS month, count(DISTINCT order_id) AS orders,
       CAST(sum(order_revenue) AS DECIMAL(38,2)) AS order_revenue,
       CAST(sum(product_revenue) AS DECIMAL(38,2)) AS product_revenue,
       CAST(sum(freight_revenue) AS DECIMAL(38,2)) AS freight_revenue,
       count(DISTINCT order_id) FILTER (WHERE is_delivered) AS delivered_orders,
       count(DISTINCT order_id) FILTER (WHERE is_late) AS late_orders
FROM fct_orders GROUP BY 1
"""
)

REVENUE_BY_CATEGORY_MONTH_SQL = _q(
    f"""
SELECT {_MONTH.format(c='f.order_purchased_at')} AS month, pc.product_category, count(*) AS lines,
       CAST(sum(f.item_price) AS DECIMAL(38,2)) AS product_revenue,
       CAST(sum(f.item_freight) AS DECIMAL(38,2)) AS freight_revenue
FROM fct_order_items f LEFT JOIN product_category pc ON f.product_id = pc.product_id
GROUP BY 1, 2
"""
)

SELLER_SCORECARD_SQL = _q(
    """
SELECT s.seller_id, s.lines, s.orders, s.product_revenue, s.freight_revenue, s.delivered_orders,
       s.late_orders, CASE WHEN s.delivered_orders > 0 THEN s.late_orders / s.delivered_orders END AS late_share,
       r.avg_review_score
FROM (SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
             CAST(sum(item_price) AS DECIMAL(38,2)) AS product_revenue,
             CAST(sum(item_freight) AS DECIMAL(38,2)) AS freight_revenue,
             count(DISTINCT order_id) FILTER (WHERE is_delivered) AS delivered_orders,
             count(DISTINCT order_id) FILTER (WHERE is_late) AS late_orders
      FROM fct_order_items GROUP BY seller_id) s
LEFT JOIN (
  SELECT so.seller_id, avg(rv.review_score) AS avg_review_score
  FROM (SELECT DISTINCT seller_id, order_id FROM fct_order_items) so
  JOIN (SELECT DISTINCT review_id, order_id, review_score FROM stg_order_reviews) rv ON rv.order_id = so.order_id
  GROUP BY so.seller_id) r ON r.seller_id IS NOT DISTINCT FROM s.seller_id
"""
)

DELIVERY_PERFORMANCE_BY_STATE_SQL = _q(
    """
SELECT ps.customer_state, count(DISTINCT f.order_id) AS orders,
       count(DISTINCT f.order_id) FILTER (WHERE f.is_delivered) AS delivered_orders,
       count(DISTINCT f.order_id) FILTER (WHERE f.is_late) AS late_orders,
       CASE WHEN delivered_orders > 0 THEN late_orders / delivered_orders END AS late_share,
       avg(CASE WHEN f.is_delivered THEN f.days_to_deliver_actual END) AS avg_actual_days,
       avg(CASE WHEN f.is_delivered THEN f.days_to_deliver_estimated END) AS avg_estimated_days
FROM fct_orders f LEFT JOIN person_state ps ON f.customer_unique_id = ps.customer_unique_id
GROUP BY 1
"""
)

SHIPPING_LANES_SQL = _q(
    """
SELECT ss.seller_state, ps.customer_state, count(*) AS lines,
       count(*) FILTER (WHERE d.is_delivered) AS delivered_lines,
       count(*) FILTER (WHERE d.is_late) AS late_lines,
       avg(CASE WHEN d.is_delivered THEN d.days_to_deliver_actual END) AS avg_actual_days,
       CASE WHEN delivered_lines > 0 THEN late_lines / delivered_lines END AS late_share
FROM order_details d
LEFT JOIN seller_state ss ON d.seller_id = ss.seller_id
LEFT JOIN person_state ps ON d.customer_unique_id = ps.customer_unique_id
GROUP BY 1, 2
"""
)

REVIEW_SCORE_BY_DELIVERY_SQL = _q(
    """
SELECT f.is_delivered, f.is_late, count(*) AS reviews, count(r.review_score) AS scored,
       avg(r.review_score) AS avg_score,
       CASE WHEN count(r.review_score) > 0
            THEN (count(*) FILTER (WHERE r.review_score <= 2)) / count(r.review_score) END AS low_share,
       count(r.review_comment_message) AS commented
FROM fct_orders f JOIN stg_order_reviews r ON f.order_id = r.order_id
GROUP BY 1, 2
"""
)

PAYMENT_TYPE_MIX_SQL = _q(
    """
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value,
       avg(payment_installments) AS avg_installments, max(payment_installments) AS max_installments
FROM stg_payments GROUP BY 1
"""
)

TOP_SELLERS_BY_STATE_SQL = _q(
    """
SELECT seller_state, rank, seller_id, product_revenue FROM (
  SELECT ss.seller_state, r.seller_id, r.product_revenue,
         CAST(row_number() OVER (PARTITION BY ss.seller_state
              ORDER BY r.product_revenue DESC NULLS LAST, r.seller_id) AS INTEGER) AS rank
  FROM (SELECT seller_id, CAST(sum(item_price) AS DECIMAL(38,2)) AS product_revenue
        FROM fct_order_items GROUP BY seller_id) r
  LEFT JOIN seller_state ss ON r.seller_id = ss.seller_id) WHERE rank <= 5
"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = _q(
    """
SELECT product_category, rank, product_id, lines, product_revenue FROM (
  SELECT pc.product_category, r.product_id, r.lines, r.product_revenue,
         CAST(row_number() OVER (PARTITION BY pc.product_category ORDER BY r.lines DESC, r.product_id)
              AS INTEGER) AS rank
  FROM (SELECT product_id, count(*) AS lines, CAST(sum(item_price) AS DECIMAL(38,2)) AS product_revenue
        FROM fct_order_items GROUP BY product_id) r
  LEFT JOIN product_category pc ON r.product_id = pc.product_id) WHERE rank <= 10
"""
)

PURCHASE_TIME_PROFILE_SQL = _q(
    """
SELECT CAST(isodow(order_purchased_at) AS INTEGER) AS weekday, CAST(hour(order_purchased_at) AS INTEGER) AS hour,
       count(DISTINCT order_id) AS orders, CAST(sum(order_revenue) AS DECIMAL(38,2)) AS order_revenue
FROM fct_orders WHERE order_purchased_at IS NOT NULL GROUP BY 1, 2
"""
)

COHORT_RETENTION_SQL = _q(
    f"""
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(DISTINCT a.customer_unique_id) AS active_customers, any_value(s.cohort_size) AS cohort_size,
       count(DISTINCT a.customer_unique_id) / any_value(s.cohort_size) AS retention
FROM (SELECT DISTINCT customer_unique_id, {_MONTH.format(c='order_purchased_at')} AS month FROM fct_orders
      WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL) a
JOIN (SELECT customer_unique_id, min({_MONTH.format(c='order_purchased_at')}) AS cohort_month FROM fct_orders
      WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL GROUP BY 1) c
  ON a.customer_unique_id = c.customer_unique_id
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
        SELECT customer_unique_id, min({_MONTH.format(c='order_purchased_at')}) AS cohort_month FROM fct_orders
        WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL GROUP BY 1) GROUP BY 1) s
  ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
"""
)

CUSTOMER_RFM_SCORES_SQL = _q(
    """
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC NULLS FIRST, customer_unique_id) - 1)
            / count(*) OVER ()) + 1 AS INTEGER) AS r_score,
       CAST(floor(5 * (row_number() OVER (ORDER BY frequency, customer_unique_id) - 1)
            / count(*) OVER ()) + 1 AS INTEGER) AS f_score,
       CAST(floor(5 * (row_number() OVER (ORDER BY monetary NULLS FIRST, customer_unique_id) - 1)
            / count(*) OVER ()) + 1 AS INTEGER) AS m_score
FROM (SELECT customer_unique_id,
             CAST(date_diff('day', CAST(last_order_at AS DATE), DATE '2024-01-01') AS INTEGER) AS recency_days,
             lifetime_order_count AS frequency, lifetime_revenue AS monetary
      FROM customer_orders WHERE customer_unique_id IS NOT NULL AND lifetime_order_count >= 1)
"""
)

DAYS_BETWEEN_ORDERS_SQL = _q(
    """
SELECT customer_unique_id, order_id, previous_order_id,
       CAST(date_diff('day', CAST(prev_at AS DATE), CAST(order_purchased_at AS DATE)) AS INTEGER) AS gap_days
FROM (SELECT customer_unique_id, order_id, order_purchased_at,
             lag(order_id) OVER w AS previous_order_id, lag(order_purchased_at) OVER w AS prev_at
      FROM fct_orders WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL
      WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchased_at, order_id))
WHERE previous_order_id IS NOT NULL
"""
)

RUNNING_SELLER_REVENUE_SQL = _q(
    f"""
SELECT seller_id, month, lines, month_revenue,
       CAST(sum(month_revenue) OVER (PARTITION BY seller_id ORDER BY month) AS DECIMAL(38,2)) AS running_revenue
FROM (SELECT seller_id, {_MONTH.format(c='order_purchased_at')} AS month, count(*) AS lines,
             CAST(coalesce(sum(item_price), 0) AS DECIMAL(38,2)) AS month_revenue
      FROM fct_order_items WHERE order_purchased_at IS NOT NULL AND seller_id IS NOT NULL GROUP BY 1, 2)
"""
)

TOP_CUSTOMERS_BY_VALUE_SQL = _q(
    """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY lifetime_revenue DESC, customer_unique_id) AS INTEGER) AS rank,
         customer_unique_id, lifetime_order_count, lifetime_revenue
  FROM customer_orders WHERE customer_unique_id IS NOT NULL AND lifetime_revenue IS NOT NULL)
WHERE rank <= 100
"""
)

SELLER_MONTHLY_ACTIVITY_SQL = _q(
    f"""
SELECT month, count(*) AS lines, count(DISTINCT seller_id) AS active_sellers,
       count(DISTINCT seller_id) FILTER (WHERE month = first_month) AS new_sellers
FROM (SELECT seller_id, {_MONTH.format(c='order_purchased_at')} AS month,
             min({_MONTH.format(c='order_purchased_at')}) OVER (PARTITION BY seller_id) AS first_month
      FROM fct_order_items WHERE order_purchased_at IS NOT NULL AND seller_id IS NOT NULL)
GROUP BY 1
"""
)

BASKET_PAIRS_SQL = _q(
    """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(ca.n) AS orders_a, any_value(cb.n) AS orders_b
FROM (SELECT DISTINCT order_id, product_id FROM stg_order_items WHERE product_id IS NOT NULL) a
JOIN (SELECT DISTINCT order_id, product_id FROM stg_order_items WHERE product_id IS NOT NULL) b
  ON a.order_id IS NOT DISTINCT FROM b.order_id AND a.product_id < b.product_id
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM stg_order_items
      WHERE product_id IS NOT NULL GROUP BY 1) ca ON ca.product_id = a.product_id
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM stg_order_items
      WHERE product_id IS NOT NULL GROUP BY 1) cb ON cb.product_id = b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""
)

RAW_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in (
        "raw_orders", "raw_customers", "raw_order_items", "raw_payments", "raw_reviews",
        "raw_products", "raw_sellers", "raw_category_names",
    )
)

_T_CUTOFF = "TIMESTAMP '2023-01-01 00:00:00'"
_D_START = "TIMESTAMP '2022-10-01 00:00:00'"


def _restricted(where: str) -> str:
    """The shared prefix with every raw table restricted by ``where`` on loaded_at."""
    text = PREFIX
    for t in (
        "raw_orders", "raw_customers", "raw_order_items", "raw_payments",
        "raw_reviews", "raw_products", "raw_sellers", "raw_category_names",
    ):
        text = text.replace(f"FROM {t}", f"FROM (SELECT * FROM {t} WHERE loaded_at {where}) AS {t}")
    return text


HIGH_WATER_MARK_SQL = (
    _restricted(f"< {_T_CUTOFF}")
    + """
SELECT 'fct_orders' AS fact_name, coalesce(max(loaded_at), TIMESTAMP '1900-01-01') AS high_water_mark FROM fct_orders
UNION ALL
SELECT 'fct_order_items', coalesce(max(loaded_at), TIMESTAMP '1900-01-01') FROM fct_order_items
"""
)


UPSERT_BY_KEY_SQL = f"""
WITH t AS ({_restricted(f"< {_T_CUTOFF}")} SELECT * FROM fct_orders),
d AS ({_restricted(f">= {_D_START}")} SELECT * FROM fct_orders)
SELECT * FROM t WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM d WHERE order_id IS NOT NULL)
UNION ALL SELECT * FROM d
"""

UPSERT_BY_COMPOSITE_KEY_SQL = f"""
WITH t AS ({_restricted(f"< {_T_CUTOFF}")} SELECT * FROM fct_order_items),
d AS ({_restricted(f">= {_D_START}")} SELECT * FROM fct_order_items)
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.order_id = t.order_id AND d.order_item_id = t.order_item_id)
UNION ALL SELECT * FROM d
"""

FCT_ORDERS_INCREMENTAL_SQL = f"""
WITH t AS ({_restricted(f"< {_T_CUTOFF}")} SELECT * FROM fct_orders),
m AS (SELECT coalesce(max(loaded_at), TIMESTAMP '1900-01-01') AS m FROM t),
b AS ({PREFIX}
  SELECT order_id, customer_unique_id, min(order_purchased_at) AS order_purchased_at,
         max(order_status) AS order_status,
         CAST(sum(total_price_per_item) AS DECIMAL(21,2)) AS order_revenue,
         CAST(sum(item_price) AS DECIMAL(21,2)) AS product_revenue,
         CAST(sum(item_freight) AS DECIMAL(21,2)) AS freight_revenue,
         CAST(count(*) AS BIGINT) AS total_items,
         CAST(count(DISTINCT product_id) AS BIGINT) AS num_distinct_products,
         max(days_to_deliver_actual) AS days_to_deliver_actual,
         max(days_to_deliver_estimated) AS days_to_deliver_estimated,
         bool_or(is_delivered) AS is_delivered, bool_or(is_late) AS is_late, max(loaded_at) AS loaded_at
  FROM order_details WHERE loaded_at > (SELECT coalesce(max(loaded_at), TIMESTAMP '1900-01-01') FROM
     ({_restricted(f"< {_T_CUTOFF}")} SELECT * FROM fct_orders))
  GROUP BY order_id, customer_unique_id)
SELECT * FROM t WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM b WHERE order_id IS NOT NULL)
UNION ALL SELECT * FROM b
"""

FCT_ORDER_ITEMS_INCREMENTAL_SQL = f"""
WITH t AS ({_restricted(f"< {_T_CUTOFF}")} SELECT * FROM fct_order_items),
b AS ({PREFIX} SELECT * FROM fct_order_items WHERE loaded_at > (
     SELECT coalesce(max(loaded_at), TIMESTAMP '1900-01-01') FROM
     ({_restricted(f"< {_T_CUTOFF}")} SELECT * FROM fct_order_items)))
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.order_id = t.order_id AND b.order_item_id = t.order_item_id)
UNION ALL SELECT * FROM b
"""

PUBLISH_MODEL_VIEWS_SQL = _q(
    " UNION ALL ".join(
        f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}"
        for v in (
            "stg_customers", "stg_orders", "stg_order_items", "stg_payments", "stg_order_reviews",
            "stg_products", "stg_category_translation", "stg_sellers", "order_details",
            "customer_orders", "dim_customers", "dim_products", "dim_sellers",
        )
    )
)

REVIEW_ORDER_GROUPS_SQL = "WITH RECURSIVE " + PREFIX[len("WITH "):] + """
, links AS (SELECT DISTINCT review_id, order_id FROM stg_order_reviews
            WHERE review_id IS NOT NULL AND order_id IS NOT NULL),
pairs AS (SELECT DISTINCT a.order_id AS src, b.order_id AS dst FROM links a JOIN links b ON a.review_id = b.review_id),
reach(src, dst) AS (SELECT src, dst FROM pairs UNION SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src)
SELECT src AS order_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2
"""

STREAM_DAILY_ORDER_COUNTS_SQL = _q(
    """
SELECT CAST(order_purchased_at AS DATE) AS purchase_date, order_status, count(*) AS order_rows
FROM stg_orders
WHERE order_purchased_at IS NOT NULL
  AND loaded_at < CAST(CAST(order_purchased_at AS DATE) + INTERVAL 4 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""
)

STREAM_SELLER_RUNNING_TOTALS_SQL = _q(
    """
SELECT seller_id, count(*) AS lines, count(price) AS priced_lines,
       CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS product_revenue, max(loaded_at) AS last_loaded_at
FROM stg_order_items_l GROUP BY seller_id
"""
)


def _monitor(table: str, typed: dict[str, str]) -> str:
    bad = f"NOT ({_fits(typed)})" if typed else "false"
    return (
        f"SELECT '{table}' AS table_name, loaded_at, count(*) AS rows, "
        f"count(*) FILTER (WHERE {bad}) AS rejected_rows FROM {table} GROUP BY loaded_at"
    )


STREAM_QUALITY_MONITOR_SQL = " UNION ALL ".join(
    [
        _monitor("raw_orders", _ORDER_TYPES),
        _monitor("raw_customers", {}),
        _monitor("raw_order_items", _ITEM_TYPES),
        _monitor("raw_payments", _PAYMENT_TYPES),
        _monitor("raw_reviews", _REVIEW_TYPES),
        _monitor("raw_products", _PRODUCT_TYPES),
        _monitor("raw_sellers", {}),
        _monitor("raw_category_names", {}),
    ]
)


def _rejects(table: str, columns: list[str], typed: dict[str, str]) -> str:
    fields = ", ".join(f"CAST({c} AS VARCHAR)" for c in columns)
    bad = ", ".join(
        f"CASE WHEN NOT ({c} IS NULL OR {_PARSE[typed[c]](c)} IS NOT NULL) THEN '{c}' END"
        for c in columns
        if c in typed
    )
    return (
        f"SELECT '{table}' AS table_name, loaded_at, [{fields}] AS fields, "
        f"list_filter([{bad}], lambda x: x IS NOT NULL) AS bad_columns FROM {table} WHERE NOT ({_fits(typed)})"
    )


QUARANTINE_LOAD_REJECTS_SQL = " UNION ALL ".join(
    [
        _rejects(
            "raw_orders",
            [
                "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
            ],
            _ORDER_TYPES,
        ),
        _rejects(
            "raw_order_items",
            ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
            _ITEM_TYPES,
        ),
        _rejects(
            "raw_payments",
            ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
            _PAYMENT_TYPES,
        ),
        _rejects(
            "raw_reviews",
            [
                "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                "review_creation_date", "review_answer_timestamp",
            ],
            _REVIEW_TYPES,
        ),
        _rejects(
            "raw_products",
            [
                "product_id", "product_category_name", "product_name_length", "product_description_length",
                "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                "product_width_cm",
            ],
            _PRODUCT_TYPES,
        ),
    ]
)


def _typed_load(table: str, columns: list[str], typed: dict[str, str]) -> str:
    cols = ", ".join(f"{_PARSE[typed[c]](c)} AS {c}" if c in typed else c for c in columns)
    where = f" WHERE {_fits(typed)}" if typed else ""
    return f"SELECT {cols}, loaded_at FROM {table}{where}"


_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]
_ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]

LOAD_RAW_ORDERS_SQL = _typed_load("raw_orders", _ORDER_COLUMNS, _ORDER_TYPES)
LOAD_RAW_ORDER_ITEMS_SQL = _typed_load("raw_order_items", _ITEM_COLUMNS, _ITEM_TYPES)
LOAD_NEW_FILES_ONCE_SQL = LOAD_RAW_ORDER_ITEMS_SQL
LOAD_RAW_CUSTOMERS_SQL = (
    "SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, loaded_at "
    "FROM raw_customers"
)
CSV_SCAN_REVIEWS_SQL = (
    "SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, "
    "review_creation_date, review_answer_timestamp FROM raw_reviews"
)
LAND_PARTITIONED_BATCH_SQL = (
    "SELECT " + ", ".join(_ORDER_COLUMNS) + ", CAST(loaded_at AS DATE) AS load_date FROM raw_orders"
)


def _current(source: str, key: str, columns: str) -> str:
    """The row of each key loaded last; among several, the greatest by its columns in order, NULL lowest."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["loaded_at", *columns.split()])
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


_WIDE_CTE = f""",
customers_l AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, {_t('customer_city')} AS customer_city,
         upper(customer_state) AS customer_state, loaded_at FROM raw_customers),
sellers_l AS (
  SELECT seller_id, seller_zip_code_prefix, {_t('seller_city')} AS seller_city,
         upper({_t('seller_state')}) AS seller_state, loaded_at FROM raw_sellers),
order_lines_wide AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, c.customer_unique_id, o.order_status,
         o.order_purchased_at, i.shipping_limit_at, o.order_delivered_to_carrier_at, o.order_delivered_at,
         o.order_estimated_delivery_at, i.price AS item_price, i.freight_value AS item_freight,
         CAST(i.price + i.freight_value AS DECIMAL(11,2)) AS total_price_per_item,
         o.order_delivered_at IS NOT NULL AS is_delivered,
         coalesce(o.order_delivered_at > o.order_estimated_delivery_at, false) AS is_late,
         (SELECT min(t.product_category_name_english) FROM stg_category_translation t
          WHERE t.product_category_name = p.product_category_name) AS product_category,
         s.seller_state, {_t('c.customer_state')} AS customer_state
  FROM {_current("stg_order_items_l", "order_id, order_item_id", "product_id seller_id shipping_limit_at price freight_value")} i
  LEFT JOIN {_current(
      "stg_orders", "order_id", "customer_id order_status order_purchased_at order_approved_at "
      "order_delivered_to_carrier_at order_delivered_at order_estimated_delivery_at")} o ON o.order_id = i.order_id
  LEFT JOIN {_current(
      "customers_l", "customer_id", "customer_unique_id customer_zip_code_prefix customer_city customer_state")} c
    ON c.customer_id = o.customer_id
  LEFT JOIN {_current(
      "stg_products_l", "product_id", "product_category_name product_name_length product_description_length "
      "product_photos_qty product_weight_g product_length_cm product_height_cm product_width_cm")} p
    ON p.product_id = i.product_id
  LEFT JOIN {_current("sellers_l", "seller_id", "seller_zip_code_prefix seller_city seller_state")} s
    ON s.seller_id = i.seller_id)
"""

ORDER_LINES_WIDE_SQL = PREFIX + _WIDE_CTE + "SELECT * FROM order_lines_wide"

LATE_DELIVERY_CAUSES_SQL = PREFIX + _WIDE_CTE + """
SELECT seller_id, count(*) AS lines, count(*) FILTER (late_handover) AS late_handovers,
       count(*) FILTER (is_late) AS late_lines,
       count(*) FILTER (is_late AND late_handover) AS seller_late_lines,
       count(*) FILTER (is_late AND NOT late_handover) AS carrier_late_lines,
       count(*) FILTER (is_late AND late_handover IS NULL) AS unknown_late_lines,
       count(*) FILTER (is_late AND late_handover) / nullif(count(*) FILTER (is_late), 0) AS seller_late_share
FROM (SELECT *, order_delivered_to_carrier_at > shipping_limit_at AS late_handover FROM order_lines_wide)
GROUP BY seller_id
"""

SELLER_RECORD_AT_PURCHASE_SQL = PREFIX + _WIDE_CTE + """
SELECT a.order_id, a.order_item_id, a.seller_id, a.order_purchased_at,
       count(b.order_id) AS prior_delivered_lines, count(b.order_id) FILTER (b.is_late) AS prior_late_lines,
       count(b.order_id) FILTER (b.is_late) / nullif(count(b.order_id), 0) AS prior_late_share
FROM order_lines_wide a LEFT JOIN order_lines_wide b
  ON b.seller_id = a.seller_id AND b.order_id <> a.order_id AND b.order_delivered_at < a.order_purchased_at
WHERE a.order_purchased_at IS NOT NULL
GROUP BY ALL
"""

_SOURCES = (
    "raw_orders", "raw_customers", "raw_order_items", "raw_payments", "raw_reviews", "raw_products", "raw_sellers",
    "raw_category_names",
)

LOAD_GAPS_SQL = f"""
WITH loaded AS ({" UNION ".join(f"SELECT '{t}' AS table_name, CAST(loaded_at AS DATE) AS day FROM {t}" for t in _SOURCES)}),
expected AS (
  SELECT t.table_name, CAST(d.day AS DATE) AS day, d.last
  FROM (SELECT unnest({list(_SOURCES)}) AS table_name) t,
       (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day, max(day) AS last FROM loaded) d),
missing AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY table_name ORDER BY day) AS INTEGER) AS run
  FROM expected e WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.table_name = e.table_name AND l.day = e.day))
SELECT table_name, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS missing_days,
       max(day) = max(last) AS is_open
FROM missing GROUP BY table_name, run
"""

REVIEW_WORDS_BY_SCORE_SQL = _q(
    r"""
, reviews AS (
  SELECT DISTINCT review_id, review_score, review_comment_message AS message FROM stg_order_reviews
  WHERE review_comment_message IS NOT NULL AND review_score IN (1, 2, 4, 5)),
words AS (
  SELECT review_score <= 2 AS low,
         unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(message)), '\p{L}+'))) AS word
  FROM reviews)
SELECT word, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS high_reviews,
       count(*) FILTER (low) / nullif((SELECT count(*) FROM reviews WHERE review_score <= 2), 0) AS low_share,
       count(*) FILTER (NOT low) / nullif((SELECT count(*) FROM reviews WHERE review_score >= 4), 0) AS high_share
FROM words GROUP BY word
"""
)

REPEAT_PURCHASE_SURVIVAL_SQL = _q(
    """, numbered AS (
  SELECT customer_unique_id, is_late, CAST(order_purchased_at AS DATE) AS day,
         row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchased_at, order_id) AS n
  FROM fct_orders WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL),
buyers AS (
  SELECT a.is_late AS first_late, b.day IS NOT NULL AS again,
         CAST(date_diff('day', a.day, coalesce(b.day, (SELECT max(day) FROM numbered))) AS INTEGER) AS days
  FROM numbered a LEFT JOIN numbered b ON b.customer_unique_id = a.customer_unique_id AND b.n = 2 WHERE a.n = 1),
steps AS (
  SELECT first_late, days, CAST(count(*) AS BIGINT) AS repeats,
         (SELECT count(*) FROM buyers p WHERE p.first_late = r.first_late AND p.days >= r.days) AS at_risk
  FROM buyers r WHERE again GROUP BY first_late, days)
SELECT first_late, days, at_risk, repeats,
       product(1 - repeats / at_risk) OVER (PARTITION BY first_late ORDER BY days) AS not_repeated_share
FROM steps
"""
)

NEAR_EQUAL_PRODUCTS_SQL = PREFIX + f""",
current AS (SELECT * FROM {_current(
    "stg_products_l", "product_id", "product_category_name product_name_length product_description_length "
    "product_photos_qty product_weight_g product_length_cm product_height_cm product_width_cm")}),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b,
         greatest(abs(a.product_length_cm - b.product_length_cm), abs(a.product_height_cm - b.product_height_cm),
                  abs(a.product_width_cm - b.product_width_cm)) AS size_gap_cm,
         abs(a.product_weight_g - b.product_weight_g) AS weight_gap_g,
         greatest(a.product_weight_g, b.product_weight_g) AS heavier
  FROM current a JOIN current b ON a.product_id < b.product_id AND lower(a.product_category_name) = lower(b.product_category_name)
  WHERE a.product_length_cm + b.product_length_cm + a.product_height_cm + b.product_height_cm
        + a.product_width_cm + b.product_width_cm IS NOT NULL)
SELECT product_a, product_b, size_gap_cm, weight_gap_g FROM pairs WHERE size_gap_cm <= 2 AND weight_gap_g * 10 <= heavier
"""
