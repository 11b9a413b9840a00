"""One wide table of order lines, each record counted once, and what is learned from it.

Raw tables keep every delivery of a record.  Here only the current delivery of
each line, order, customer, product and seller counts, so lines never multiply.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.metrics import is_delivered, is_late, month_start, ratio
from mercato.functions.parsing import strip_spaces
from mercato.operators.dimensions import MAX_BROADCAST_TRANSLATIONS
from mercato.operators.joins import broadcast_if_small, join_dimension
from mercato.schemas import LOADED_AT


def current_rows(staged: DataFrame, *key: str) -> DataFrame:
    """Of the rows that share a key, the one loaded last; among several, the greatest (NULL lowest)."""
    rest = [c for c in staged.columns if c not in (LOADED_AT, *key)]
    latest = staged.groupBy(*key).agg(F.max(F.struct(LOADED_AT, *rest)).alias("row"))
    return latest.select(*key, "row.*")


def order_lines_wide(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    translation: DataFrame,
) -> DataFrame:
    """Every current order line with its order, customer, product and seller; missing ones leave NULLs.

    All inputs are staged rows that keep their load stamp, except the
    category translation.
    """
    people = current_rows(customers, "customer_id").select(
        "customer_id", "customer_unique_id", F.upper(strip_spaces("customer_state")).alias("customer_state")
    )
    placed = current_rows(orders, "order_id").join(people, "customer_id", "left").drop("customer_id", LOADED_AT)
    english = translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category")
    )
    categories = (
        current_rows(products, "product_id")
        .join(broadcast_if_small(english, MAX_BROADCAST_TRANSLATIONS), "product_category_name", "left")
        .select("product_id", "product_category")
    )
    states = current_rows(sellers, "seller_id").select("seller_id", "seller_state")
    lines = current_rows(items, "order_id", "order_item_id").drop(LOADED_AT).join(placed, "order_id", "left")
    lines = join_dimension(join_dimension(lines, categories, "product_id"), states, "seller_id")
    return lines.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_unique_id",
        "order_status",
        "order_purchased_at",
        "shipping_limit_at",
        "order_delivered_to_carrier_at",
        "order_delivered_at",
        "order_estimated_delivery_at",
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("item_freight"),
        (F.col("price") + F.col("freight_value")).alias("total_price_per_item"),
        is_delivered("order_delivered_at").alias("is_delivered"),
        is_late("order_delivered_at", "order_estimated_delivery_at").alias("is_late"),
        "product_category",
        "seller_state",
        "customer_state",
    )


def late_delivery_causes(wide: DataFrame) -> DataFrame:
    """Per seller: late lines by whether the seller missed the shipping deadline or the carrier took too long."""
    handover = F.col("order_delivered_to_carrier_at") > F.col("shipping_limit_at")
    late = F.col("is_late")
    causes = wide.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(handover).alias("late_handovers"),
        F.count_if(late).alias("late_lines"),
        F.count_if(late & handover).alias("seller_late_lines"),
        F.count_if(late & ~handover).alias("carrier_late_lines"),
        F.count_if(late & handover.isNull()).alias("unknown_late_lines"),
    )
    return causes.withColumn("seller_late_share", ratio("seller_late_lines", "late_lines"))


def seller_record_at_purchase(wide: DataFrame) -> DataFrame:
    """Every line with its seller's deliveries, and late ones, completed before the line was bought.

    Running totals are taken in two steps, over a seller's days and then
    within each day, so a seller with a large share of all lines is spread
    over as many tasks as it has days.
    """
    sold = wide.groupBy("seller_id", "order_id", "order_purchased_at", "order_delivered_at").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_late").alias("late")
    )
    none = F.lit(0).cast("long")
    deliveries = sold.where(F.col("order_delivered_at").isNotNull()).select(
        "seller_id", F.lit(None).cast("string").alias("order_id"), F.col("order_delivered_at").alias("at"),
        F.lit(1).alias("kind"), "lines", "late", none.alias("own_lines"), none.alias("own_late"),
    )
    own = F.coalesce(F.col("order_delivered_at") < F.col("order_purchased_at"), F.lit(False))
    purchases = sold.where(F.col("order_purchased_at").isNotNull()).select(
        "seller_id", "order_id", F.col("order_purchased_at").alias("at"), F.lit(0).alias("kind"),
        none.alias("lines"), none.alias("late"),
        F.when(own, F.col("lines")).otherwise(0).alias("own_lines"), F.when(own, F.col("late")).otherwise(0).alias("own_late"),
    )
    events = deliveries.unionByName(purchases).withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("seller_id", "day").agg(F.sum("lines").alias("lines"), F.sum("late").alias("late")).select(
        "seller_id", "day", F.sum("lines").over(earlier).alias("lines_before"), F.sum("late").over(earlier).alias("late_before")
    )
    # At equal times the purchase comes first: only deliveries strictly before it count.
    so_far = Window.partitionBy("seller_id", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: (F.sum(c).over(so_far) + F.coalesce(f"{c}_before", none) - F.col(f"own_{c}")).alias(f"prior_{c}")
    records = (
        events.join(days, ["seller_id", "day"])
        .select("seller_id", "order_id", "kind", total("lines"), total("late"))
        .where(F.col("kind") == 0).drop("kind")
    )
    bought = wide.where(F.col("order_purchased_at").isNotNull())
    return bought.join(records, ["order_id", "seller_id"], "left").select(
        "order_id",
        "order_item_id",
        "seller_id",
        "order_purchased_at",
        F.coalesce("prior_lines", none).alias("prior_delivered_lines"),
        F.coalesce("prior_late", none).alias("prior_late_lines"),
        ratio("prior_late", "prior_lines").alias("prior_late_share"),
    )


def category_demand_forecast(wide: DataFrame, start: _dt.date = _dt.date(2023, 10, 1), months: int = 3) -> DataFrame:
    """Expected order lines per category in each of the ``months`` months from ``start``.

    All lines together follow a straight trend times the usual ratio of their
    calendar month to it; a category gets its share of the last twelve months.
    Only purchases before ``start`` are used.
    """
    month = month_start("order_purchased_at")
    known = wide.where(F.col("order_purchased_at") < F.lit(start)).groupBy("product_category", month.alias("month")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    index = lambda c: F.months_between(c, F.lit(start)).cast("int")
    totals = known.groupBy(index(F.col("month")).alias("at")).agg(F.sum("lines").cast("double").alias("lines"))
    # One row per month: the trend and the ratios are a few numbers.
    trend = totals.agg(
        F.regr_slope("lines", "at").alias("slope"), F.regr_intercept("lines", "at").alias("level"), F.avg("lines").alias("mean")
    ).first()
    slope, level = (trend.slope, trend.level) if trend.slope is not None else (0.0, trend.mean or 0.0)
    expected = lambda at: F.greatest(F.lit(level) + F.lit(slope) * at, F.lit(0.0))
    usual = totals.groupBy(F.pmod("at", F.lit(12)).alias("season")).agg(F.avg(F.try_divide("lines", expected(F.col("at")))).alias("ratio"))
    ahead = wide.sparkSession.range(months).select(F.col("id").cast("int").alias("at"), F.pmod("id", F.lit(12)).cast("int").alias("season"))
    per_month = ahead.join(usual, "season", "left").select("at", (expected(F.col("at")) * F.coalesce("ratio", F.lit(1.0))).alias("total"))
    expectations = [(r.at, r.total) for r in per_month.collect()]
    recent = F.when(index(F.col("month")) >= -12, F.col("lines")).otherwise(0)
    shares = known.groupBy("product_category").agg(F.sum(recent).alias("recent"))
    everything = shares.agg(F.sum("recent")).first()[0] or 1
    rows = F.array(*(F.struct(F.add_months(F.lit(start), at).alias("month"), F.lit(total / everything).alias("rate")) for at, total in expectations))
    return shares.select("product_category", "recent", F.explode(rows).alias("ahead")).select(
        "product_category", "ahead.month", (F.col("recent") * F.col("ahead.rate")).alias("forecast_lines")
    )
