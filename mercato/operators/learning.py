"""Models learned from the star schema with Spark ML.

Feature tables are built with DataFrame joins and aggregations (one row per
order or per person), and training, scoring and clustering run as
distributed Spark ML jobs, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import calendar_days
from mercato.functions.parsing import strip_spaces
from mercato.plans.store import shared_root

SPLIT_AT = "2023-07-01 00:00:00"
#: Examples that one task keeps in memory while a classifier is trained.
TASK_EXAMPLES = 100_000


def _split(df: DataFrame, ts: str = "order_purchased_at") -> tuple[DataFrame, DataFrame]:
    cut = F.lit(SPLIT_AT).cast("timestamp_ntz")
    return df.where(F.col(ts) < cut), df.where(F.col(ts) >= cut)


def spread(examples: DataFrame, per_task: int = TASK_EXAMPLES) -> DataFrame:
    """``examples`` in enough partitions that none holds many more than ``per_task`` of them.

    Stored examples take far less room than the vectors made of them, so
    partitions cut by file size are too large for training.
    """
    wanted = -(-examples.count() // per_task)
    return examples.repartition(wanted) if wanted > examples.rdd.getNumPartitions() else examples


def _time_features(ts: str = "order_purchased_at") -> list:
    return [
        F.month(ts).cast("double").alias("f_month"),
        F.dayofweek(ts).cast("double").alias("f_weekday"),
        F.hour(ts).cast("double").alias("f_hour"),
        F.dayofmonth(ts).cast("double").alias("f_day"),
    ]


def _classifier(categorical: list[str], numeric: list[str], label: str, seed: int = 7) -> Pipeline:
    indexer = StringIndexer(
        inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in categorical],
        outputCols=[f"{c}_oh" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_oh" for c in categorical], outputCol="features", handleInvalid="keep"
    )
    model = GBTClassifier(labelCol=label, featuresCol="features", maxIter=25, maxDepth=4, seed=seed)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def _probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def order_purchase_features(
    fct_orders: DataFrame,
    dim_customers: DataFrame,
    line_details: DataFrame,
    seller_state: DataFrame,
    product_category: DataFrame,
) -> DataFrame:
    """Per order: facts known at purchase time (no delivery outcome)."""
    person_state = dim_customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", strip_spaces("customer_state").alias("customer_state")
    )
    per_line = (
        line_details.select("order_id", "seller_id", "product_id")
        .join(seller_state, "seller_id", "left")
        .join(product_category, "product_id", "left")
    )
    per_order = per_line.groupBy("order_id").agg(
        F.min("seller_state").alias("seller_state"),
        F.count_distinct("seller_state").cast("double").alias("f_seller_states"),
        F.min("product_category").alias("product_category"),
        F.count_distinct("seller_id").cast("double").alias("f_sellers"),
    )
    return (
        fct_orders.join(person_state, "customer_unique_id", "left")
        .join(per_order, "order_id", "left")
        .select(
            "order_id",
            "customer_unique_id",
            "order_purchased_at",
            "is_late",
            "is_delivered",
            F.col("days_to_deliver_estimated").cast("double").alias("f_estimated_days"),
            *_time_features(),
            F.col("total_items").cast("double").alias("f_items"),
            F.col("num_distinct_products").cast("double").alias("f_products"),
            F.coalesce(F.col("product_revenue"), F.lit(0)).cast("double").alias("f_product_revenue"),
            F.coalesce(F.col("freight_revenue"), F.lit(0)).cast("double").alias("f_freight_revenue"),
            "f_seller_states",
            "f_sellers",
            F.coalesce(F.col("customer_state"), F.lit("?")).alias("customer_state"),
            F.coalesce(F.col("seller_state"), F.lit("?")).alias("seller_state"),
            F.coalesce(F.col("product_category"), F.lit("?")).alias("product_category"),
            (F.col("customer_state") == F.col("seller_state")).cast("double").alias("f_same_state"),
        )
        .fillna(0.0, subset=["f_same_state", "f_seller_states", "f_sellers"])
    )


def late_delivery_classifier(features: DataFrame) -> DataFrame:
    """Train on delivered orders bought before the split, score those bought after."""
    examples = features.where(
        F.col("is_delivered")
        & F.col("order_purchased_at").isNotNull()
        & F.col("f_estimated_days").isNotNull()
    ).withColumn("label", F.col("is_late").cast("double"))
    numeric = [
        "f_estimated_days", "f_month", "f_weekday", "f_hour", "f_day", "f_items", "f_products",
        "f_product_revenue", "f_freight_revenue", "f_seller_states", "f_sellers", "f_same_state",
    ]
    train, test = _split(examples.fillna(-1.0, subset=numeric))
    model = _classifier(["customer_state", "seller_state", "product_category"], numeric, "label").fit(spread(train))
    scored = model.transform(test)
    return scored.select("order_id", "customer_unique_id", _probability(scored).alias("p_late"))


def low_review_classifier(fct_orders: DataFrame, stg_order_reviews: DataFrame) -> DataFrame:
    """Chance that a review scores 1 or 2, learned from the order's delivery record."""
    reviews = (
        stg_order_reviews.where(F.col("review_score").between(1, 5))
        .select("review_id", "order_id", "review_score")
        .distinct()
    )
    orders = fct_orders.select(
        "order_id",
        "order_purchased_at",
        F.coalesce(F.col("order_status"), F.lit("?")).alias("order_status"),
        F.coalesce(F.col("order_revenue"), F.lit(0)).cast("double").alias("f_revenue"),
        F.coalesce(F.col("product_revenue"), F.lit(0)).cast("double").alias("f_product_revenue"),
        F.coalesce(F.col("freight_revenue"), F.lit(0)).cast("double").alias("f_freight_revenue"),
        F.col("total_items").cast("double").alias("f_items"),
        F.col("num_distinct_products").cast("double").alias("f_products"),
        F.col("days_to_deliver_actual").cast("double").alias("f_actual_days"),
        F.col("days_to_deliver_estimated").cast("double").alias("f_estimated_days"),
        (F.col("days_to_deliver_actual") - F.col("days_to_deliver_estimated"))
        .cast("double")
        .alias("f_days_over"),
        F.col("is_delivered").cast("double").alias("f_delivered"),
        F.col("is_late").cast("double").alias("f_late"),
        *_time_features(),
    )
    examples = reviews.join(orders, "order_id").withColumn(
        "label", (F.col("review_score") <= 2).cast("double")
    )
    numeric = [
        "f_revenue", "f_product_revenue", "f_freight_revenue", "f_items", "f_products", "f_actual_days",
        "f_estimated_days", "f_days_over", "f_delivered", "f_late", "f_month", "f_weekday", "f_hour", "f_day",
    ]
    # Undelivered orders have no day counts; -1 marks them (f_delivered says why).
    examples = examples.fillna(-1.0, subset=numeric)
    train, test = _split(examples.where(F.col("order_purchased_at").isNotNull()))
    model = _classifier(["order_status"], numeric, "label").fit(train)
    scored = model.transform(test)
    return scored.select("review_id", "order_id", _probability(scored).alias("p_low"))


def customer_segments(customer_orders: DataFrame, k: int = 5, as_of: str = "2024-01-01") -> DataFrame:
    """K-means segments of persons with orders on recency, frequency, revenue and delivery.

    A person whose orders all lack a purchase time has no recency; the model
    sees recency 0 plus an indicator that recency is unknown, so such persons
    are segmented too rather than dropped.
    """
    recency = calendar_days("last_order_at", F.lit(as_of).cast("date")).cast("double")
    people = customer_orders.where(
        F.col("customer_unique_id").isNotNull() & (F.col("lifetime_order_count") >= 1)
    ).select(
        "customer_unique_id",
        recency.alias("recency_days"),
        F.col("last_order_at").isNull().cast("double").alias("recency_unknown"),
        F.coalesce(recency, F.lit(0.0)).alias("_recency"),
        F.col("lifetime_order_count").cast("double").alias("frequency"),
        F.log1p(F.greatest(F.coalesce(F.col("lifetime_revenue"), F.lit(0)).cast("double"), F.lit(0.0))).alias(
            "log_revenue"
        ),
        F.coalesce(F.col("avg_actual_delivery_days"), F.lit(0.0)).alias("avg_delivery_days"),
        F.coalesce(F.col("late_delivery_percentage"), F.lit(0)).cast("double").alias("late_percentage"),
        F.col("delivered_order_count").cast("double").alias("delivered_orders"),
    )
    features = [
        "_recency", "recency_unknown", "frequency", "log_revenue", "avg_delivery_days",
        "late_percentage", "delivered_orders",
    ]
    # Scaling, clustering and the result each read all persons, which are computed once.
    shared_root(people.sparkSession)
    people = people.checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=11),
        ]
    )
    model = pipeline.fit(people)
    out = ["recency_days", "frequency", "log_revenue", "avg_delivery_days", "late_percentage", "delivered_orders"]
    return model.transform(people).select("customer_unique_id", "segment", *out)
