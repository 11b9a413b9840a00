"""Business reports over the star schema.

Each report is one declarative plan over the facts and dimensions.  Reports
that attach a dimension attribute to many fact rows aggregate the facts down
to the dimension's key first and join afterwards, so a hot seller, product
or person never drags all of its lines through a join; the final regrouping
then works on small partial results.  Distinct counts of orders are taken
where the grain allows it as plain counts over a pre-deduplicated key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.metrics import calendar_days, month_start, money_sum, ratio
from mercato.functions.parsing import strip_spaces
from mercato.operators.joins import join_dimension
from mercato.operators.ranking import global_position, with_previous_row


def monthly_revenue(fct_orders: DataFrame) -> DataFrame:
    """Orders, revenue and delivery outcomes per purchase month (NULL month kept)."""
    by_order = fct_orders.groupBy(month_start("order_purchased_at").alias("month"), "order_id").agg(
        F.sum("order_revenue").alias("order_revenue"),
        F.sum("product_revenue").alias("product_revenue"),
        F.sum("freight_revenue").alias("freight_revenue"),
        F.bool_or("is_delivered").alias("is_delivered"),
        F.bool_or("is_late").alias("is_late"),
    )
    return by_order.groupBy("month").agg(
        F.count("order_id").alias("orders"),
        money_sum("order_revenue").alias("order_revenue"),
        money_sum("product_revenue").alias("product_revenue"),
        money_sum("freight_revenue").alias("freight_revenue"),
        F.count_if("is_delivered").alias("delivered_orders"),
        F.count_if("is_late").alias("late_orders"),
    )


def revenue_by_category_month(fct_order_items: DataFrame, product_category: DataFrame) -> DataFrame:
    """Lines and revenue per (purchase month, English category)."""
    per_product = fct_order_items.groupBy(
        month_start("order_purchased_at").alias("month"), "product_id"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("item_price").alias("product_revenue"),
        F.sum("item_freight").alias("freight_revenue"),
    )
    tagged = per_product.join(product_category, "product_id", "left")
    return tagged.groupBy("month", "product_category").agg(
        F.sum("lines").alias("lines"),
        money_sum("product_revenue").alias("product_revenue"),
        money_sum("freight_revenue").alias("freight_revenue"),
    )


def seller_scorecard(fct_order_items: DataFrame, stg_order_reviews: DataFrame) -> DataFrame:
    """Per seller: lines, orders, revenue, lateness and average review score."""
    per_order = fct_order_items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("item_price").alias("product_revenue"),
        F.sum("item_freight").alias("freight_revenue"),
        F.bool_or("is_delivered").alias("is_delivered"),
        F.bool_or("is_late").alias("is_late"),
    )
    totals = per_order.groupBy("seller_id").agg(
        F.sum("lines").alias("lines"),
        F.count("order_id").alias("orders"),
        money_sum("product_revenue").alias("product_revenue"),
        money_sum("freight_revenue").alias("freight_revenue"),
        F.count_if("is_delivered").alias("delivered_orders"),
        F.count_if("is_late").alias("late_orders"),
    )
    reviews = (
        stg_order_reviews.select("review_id", "order_id", "review_score")
        .where(F.col("order_id").isNotNull())
        .distinct()
    )
    review_sums = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n")
    )
    seller_orders = per_order.select("seller_id", "order_id").where(F.col("order_id").isNotNull())
    scored = (
        seller_orders.join(review_sums, "order_id")
        .groupBy("seller_id")
        .agg(F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"))
    )
    return totals.join(scored, "seller_id", "left").select(
        "seller_id",
        "lines",
        "orders",
        "product_revenue",
        "freight_revenue",
        "delivered_orders",
        "late_orders",
        ratio("late_orders", "delivered_orders").alias("late_share"),
        ratio("score_sum", "score_n").alias("avg_review_score"),
    )


def _person_state(dim_customers: DataFrame) -> DataFrame:
    return dim_customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", strip_spaces("customer_state").alias("customer_state")
    )


def orders_with_state(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Order-fact rows with the person's trimmed state (NULL without person or state)."""
    return fct_orders.join(_person_state(dim_customers), "customer_unique_id", "left")


def delivery_performance_by_state(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Delivery speed and lateness per customer state."""
    per_order = orders_with_state(fct_orders, dim_customers).groupBy("customer_state", "order_id").agg(
        F.bool_or("is_delivered").alias("is_delivered"),
        F.bool_or("is_late").alias("is_late"),
        F.sum(F.when(F.col("is_delivered"), F.col("days_to_deliver_actual"))).alias("act_sum"),
        F.count(F.when(F.col("is_delivered"), F.col("days_to_deliver_actual"))).alias("act_n"),
        F.sum(F.when(F.col("is_delivered"), F.col("days_to_deliver_estimated"))).alias("est_sum"),
        F.count(F.when(F.col("is_delivered"), F.col("days_to_deliver_estimated"))).alias("est_n"),
    )
    totals = per_order.groupBy("customer_state").agg(
        F.count("order_id").alias("orders"),
        F.count_if("is_delivered").alias("delivered_orders"),
        F.count_if("is_late").alias("late_orders"),
        F.sum("act_sum").alias("act_sum"),
        F.sum("act_n").alias("act_n"),
        F.sum("est_sum").alias("est_sum"),
        F.sum("est_n").alias("est_n"),
    )
    return totals.select(
        "customer_state",
        "orders",
        "delivered_orders",
        "late_orders",
        ratio("late_orders", "delivered_orders").alias("late_share"),
        ratio("act_sum", "act_n").alias("avg_actual_days"),
        ratio("est_sum", "est_n").alias("avg_estimated_days"),
    )


def shipping_lanes(
    order_details: DataFrame, seller_state: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Lines, delivery time and lateness per (seller state, customer state)."""
    delivered = F.col("is_delivered")
    per_pair = order_details.groupBy("seller_id", "customer_unique_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delivered).alias("delivered_lines"),
        F.count_if("is_late").alias("late_lines"),
        F.sum(F.when(delivered, F.col("days_to_deliver_actual"))).alias("act_sum"),
        F.count(F.when(delivered, F.col("days_to_deliver_actual"))).alias("act_n"),
    )
    with_person_state = per_pair.join(_person_state(dim_customers), "customer_unique_id", "left")
    per_seller = with_person_state.groupBy("seller_id", "customer_state").agg(
        *[F.sum(c).alias(c) for c in ("lines", "delivered_lines", "late_lines", "act_sum", "act_n")]
    )
    lanes = per_seller.join(seller_state, "seller_id", "left").groupBy("seller_state", "customer_state").agg(
        *[F.sum(c).alias(c) for c in ("lines", "delivered_lines", "late_lines", "act_sum", "act_n")]
    )
    return lanes.select(
        "seller_state",
        "customer_state",
        "lines",
        "delivered_lines",
        "late_lines",
        ratio("act_sum", "act_n").alias("avg_actual_days"),
        ratio("late_lines", "delivered_lines").alias("late_share"),
    )


def review_score_by_delivery(fct_orders: DataFrame, stg_order_reviews: DataFrame) -> DataFrame:
    """Review counts and scores per (is_delivered, is_late) of the reviewed order."""
    reviews = stg_order_reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored"),
        F.sum("review_score").alias("score_sum"),
        F.count_if(F.col("review_score") <= 2).alias("low"),
        F.count("review_comment_message").alias("commented"),
    )
    facts = fct_orders.groupBy("order_id", "is_delivered", "is_late").agg(F.count(F.lit(1)).alias("k"))
    paired = facts.join(reviews, "order_id")
    out = paired.groupBy("is_delivered", "is_late").agg(
        F.sum(F.col("k") * F.col("reviews")).alias("reviews"),
        F.sum(F.col("k") * F.col("scored")).alias("scored"),
        F.sum(F.col("k") * F.col("score_sum")).alias("score_sum"),
        F.sum(F.col("k") * F.col("low")).alias("low"),
        F.sum(F.col("k") * F.col("commented")).alias("commented"),
    )
    return out.select(
        "is_delivered",
        "is_late",
        "reviews",
        "scored",
        ratio("score_sum", "scored").alias("avg_score"),
        ratio("low", "scored").alias("low_share"),
        "commented",
    )


def payment_type_mix(stg_payments: DataFrame) -> DataFrame:
    """Count, value and installments per staged payment type (NULL type kept)."""
    return stg_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        money_sum("payment_value").alias("total_value"),
        F.avg("payment_installments").cast("double").alias("avg_installments"),
        F.max("payment_installments").alias("max_installments"),
    )


def top_sellers_by_state(
    fct_order_items: DataFrame, seller_state: DataFrame, k: int = 5
) -> DataFrame:
    """The k sellers with the highest product revenue in each seller state."""
    revenue = fct_order_items.groupBy("seller_id").agg(money_sum("item_price").alias("product_revenue"))
    ranked = revenue.join(seller_state, "seller_id", "left")
    order = Window.partitionBy("seller_state").orderBy(
        F.col("product_revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_first()
    )
    return (
        ranked.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("seller_state", "rank", "seller_id", "product_revenue")
    )


def top_products_per_category(
    fct_order_items: DataFrame, product_category: DataFrame, k: int = 10
) -> DataFrame:
    """The k products with the most order lines in each English category."""
    per_product = fct_order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("item_price").alias("product_revenue")
    )
    tagged = per_product.join(product_category, "product_id", "left")
    order = Window.partitionBy("product_category").orderBy(
        F.col("lines").desc(), F.col("product_id").asc_nulls_first()
    )
    return (
        tagged.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("product_category", "rank", "product_id", "lines", "product_revenue")
    )


def purchase_time_profile(fct_orders: DataFrame) -> DataFrame:
    """Orders and revenue per (ISO weekday, hour) of purchase, wall-clock time."""
    timed = fct_orders.where(F.col("order_purchased_at").isNotNull())
    weekday = ((F.dayofweek("order_purchased_at") + 5) % 7 + 1).cast("int")
    per_order = timed.groupBy(
        weekday.alias("weekday"), F.hour("order_purchased_at").cast("int").alias("hour"), "order_id"
    ).agg(F.sum("order_revenue").alias("order_revenue"))
    return per_order.groupBy("weekday", "hour").agg(
        F.count("order_id").alias("orders"), money_sum("order_revenue").alias("order_revenue")
    )


def _person_orders(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchased_at").isNotNull()
    )


def cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again n months later."""
    orders = _person_orders(fct_orders).select(
        "customer_unique_id", month_start("order_purchased_at").alias("month")
    )
    active = orders.distinct()
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "customer_unique_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        "customer_unique_id",
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "active_customers",
        "cohort_size",
        ratio("active_customers", "cohort_size").alias("retention"),
    )


def customer_rfm_scores(customer_orders: DataFrame, as_of: str = "2024-01-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores for every person with orders.

    The three global rankings use range-partitioned sorts (one per score), so
    no single task holds all persons.
    """
    people = customer_orders.where(
        F.col("customer_unique_id").isNotNull() & (F.col("lifetime_order_count") >= 1)
    ).select(
        "customer_unique_id",
        calendar_days("last_order_at", F.lit(as_of).cast("date")).cast("int").alias("recency_days"),
        F.col("lifetime_order_count").alias("frequency"),
        F.col("lifetime_revenue").alias("monetary"),
    )
    return ranked_quintiles(people)


def ranked_quintiles(people: DataFrame) -> DataFrame:
    """Attach r/f/m scores by global position using distributed rank-by-sort.

    The person table is checkpointed once, so the three sorts read it back
    instead of recomputing the person metrics three times.
    """
    from mercato.plans.store import shared_root

    shared_root(people.sparkSession)
    people = people.checkpoint(eager=True)
    n = people.count()
    key = "customer_unique_id"
    r = global_position(
        people, [F.col("recency_days").desc_nulls_first(), F.col(key).asc()], "r_pos"
    )
    f = global_position(people.select(key, "frequency"), [F.col("frequency").asc(), F.col(key).asc()], "f_pos")
    m = global_position(
        people.select(key, "monetary"), [F.col("monetary").asc_nulls_first(), F.col(key).asc()], "m_pos"
    )

    def score(pos: str) -> F.Column:
        return (F.floor((F.col(pos) - 1) * 5 / F.lit(max(n, 1))) + 1).cast("int")

    return (
        r.join(f.select(key, "f_pos"), key)
        .join(m.select(key, "m_pos"), key)
        .select(
            key,
            "recency_days",
            "frequency",
            "monetary",
            score("r_pos").alias("r_score"),
            score("f_pos").alias("f_score"),
            score("m_pos").alias("m_score"),
        )
    )


def days_between_orders(fct_orders: DataFrame) -> DataFrame:
    """For each repeat order of a person: the previous order and calendar days since it.

    The previous order comes from one global sort rather than a window per
    person, so the person with by far the most orders is not one task's work.
    """
    orders = _person_orders(fct_orders).select("customer_unique_id", "order_id", "order_purchased_at")
    prev = with_previous_row(
        orders, ["customer_unique_id"], ["order_purchased_at", "order_id"], ["order_id", "order_purchased_at"]
    )
    return prev.where(F.col("previous_order_id").isNotNull()).select(
        "customer_unique_id",
        "order_id",
        "previous_order_id",
        calendar_days("previous_order_purchased_at", "order_purchased_at").cast("int").alias("gap_days"),
    )


def repeat_purchase_survival(fct_orders: DataFrame) -> DataFrame:
    """Share of buyers who have not ordered again after each number of days, by whether their first order was late.

    Buyers with one order are followed until the last purchase of all; from
    then on they no longer count as at risk (Kaplan-Meier).  Only a person's
    first two orders matter, and each task passes on no more than those.
    """
    orders = _person_orders(fct_orders).select("customer_unique_id", "order_id", "order_purchased_at", "is_late")
    end = F.lit(orders.agg(F.max(F.to_date("order_purchased_at"))).first()[0]).cast("date")
    number = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy("order_purchased_at", "order_id"))
    first, second = ((lambda c, n=n: F.max(F.when(F.col("number") == n, F.col(c)))) for n in (1, 2))
    people = orders.withColumn("number", number).where("number <= 2").groupBy("customer_unique_id").agg(
        first("is_late").alias("first_late"), F.to_date(first("order_purchased_at")).alias("began"), F.to_date(second("order_purchased_at")).alias("again")
    )
    days = F.date_diff(F.coalesce("again", end), "began").alias("days")
    # One row for each group and number of days.
    left = people.groupBy("first_late", days).agg(F.count("*").alias("people"), F.count("again").alias("repeats"))
    later = Window.partitionBy("first_late").orderBy(F.desc("days"))
    at_risk = left.withColumn("at_risk", F.sum("people").over(later)).where("repeats > 0")
    so_far = Window.partitionBy("first_late").orderBy("days")
    return at_risk.select("first_late", "days", "at_risk", "repeats", F.product(1 - F.col("repeats") / F.col("at_risk")).over(so_far).alias("not_repeated_share"))


def running_seller_revenue(fct_order_items: DataFrame) -> DataFrame:
    """Each seller's monthly product revenue and its running total."""
    lines = fct_order_items.where(
        F.col("order_purchased_at").isNotNull() & F.col("seller_id").isNotNull()
    )
    monthly = lines.groupBy("seller_id", month_start("order_purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(money_sum("item_price"), F.lit(0).cast(T.DecimalType(38, 2))).alias("month_revenue"),
    )
    w = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn(
        "running_revenue", F.sum("month_revenue").over(w).cast(T.DecimalType(38, 2))
    )


def top_customers_by_value(customer_orders: DataFrame, k: int = 100) -> DataFrame:
    """The k persons with the highest lifetime revenue."""
    people = customer_orders.where(
        F.col("customer_unique_id").isNotNull() & F.col("lifetime_revenue").isNotNull()
    )
    top = people.orderBy(F.col("lifetime_revenue").desc(), F.col("customer_unique_id").asc()).limit(k)
    w = Window.orderBy(F.col("lifetime_revenue").desc(), F.col("customer_unique_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_unique_id",
        "lifetime_order_count",
        "lifetime_revenue",
    )


def seller_monthly_activity(fct_order_items: DataFrame) -> DataFrame:
    """Lines, active sellers and newly active sellers per purchase month."""
    lines = fct_order_items.where(
        F.col("order_purchased_at").isNotNull() & F.col("seller_id").isNotNull()
    )
    seller_months = lines.groupBy("seller_id", month_start("order_purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    first = seller_months.groupBy("seller_id").agg(F.min("month").alias("first_month"))
    tagged = seller_months.join(first, "seller_id")
    return tagged.groupBy("month").agg(
        F.sum("lines").alias("lines"),
        F.count("seller_id").alias("active_sellers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_sellers"),
    )


def lane_lateness_by_month(
    order_details: DataFrame, seller_state: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Per (purchase month, seller state, customer state): delivered and late lines, late share,
    and the 90th percentile of days past the estimate among late lines.

    Lines are counted per (month, seller, person, days over) before the state
    lookups, so the hot seller is combined map-side; the percentile weighs
    each number of days by its lines.
    """
    delivered = order_details.where(F.col("is_delivered") & F.col("order_purchased_at").isNotNull())
    over = (F.col("days_to_deliver_actual") - F.col("days_to_deliver_estimated")).cast("int")
    counts = delivered.groupBy(
        month_start("order_purchased_at").alias("month"), "seller_id", "customer_unique_id", "is_late", over.alias("days_over")
    ).agg(F.count(F.lit(1)).alias("lines"))
    by_state = join_dimension(counts, seller_state, "seller_id").groupBy(
        "month", "seller_state", "customer_unique_id", "is_late", "days_over"
    ).agg(F.sum("lines").alias("lines"))
    lanes = by_state.join(_person_state(dim_customers), "customer_unique_id", "left").groupBy(
        "month", "seller_state", "customer_state", "is_late", "days_over"
    ).agg(F.sum("lines").alias("lines"))
    # At most one row per number of days in a lane: the first one that nine tenths of the late lines do not exceed.
    late = F.coalesce(F.sum(F.when(F.col("is_late"), F.col("lines"))), F.lit(0))
    lane = Window.partitionBy("month", "seller_state", "customer_state", "is_late")
    reached = F.sum("lines").over(lane.orderBy("days_over")) >= 0.9 * F.sum("lines").over(lane)
    return lanes.withColumn("reached", reached).groupBy("month", "seller_state", "customer_state").agg(
        F.sum("lines").alias("delivered_lines"),
        late.alias("late_lines"),
        ratio(late, F.sum("lines")).alias("late_share"),
        F.min(F.when(F.col("is_late") & F.col("reached"), F.col("days_over"))).alias("p90_days_over"),
    )
