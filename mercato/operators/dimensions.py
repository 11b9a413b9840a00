"""Product and seller dimensions, and latest-version lookups used by reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import latest_first
from mercato.functions.parsing import strip_spaces
from mercato.operators.joins import broadcast_if_small

# A category translation larger than this is joined with a shuffle instead of
# being broadcast.
MAX_BROADCAST_TRANSLATIONS = 100_000

DIM_PRODUCTS_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_category",
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def dim_products(stg_products: DataFrame, stg_category_translation: DataFrame) -> DataFrame:
    """Staged products with the English category; unmatched or NULL category gives NULL."""
    names = stg_category_translation.select(
        "product_category_name", F.col("product_category_name_english").alias("product_category")
    )
    names = broadcast_if_small(names, MAX_BROADCAST_TRANSLATIONS)
    return stg_products.join(names, "product_category_name", "left").select(*DIM_PRODUCTS_COLUMNS)


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """Seller id and staged location, one row per staged seller row."""
    return stg_sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def latest_seller_state(raw_sellers: DataFrame) -> DataFrame:
    """Per seller: state of the latest-loaded row, trimmed and upper-cased.

    Rows tied on the latest stamp give their smallest non-NULL state.
    """
    state = F.upper(strip_spaces("seller_state"))
    return raw_sellers.groupBy("seller_id").agg(
        F.min_by(state, latest_first("loaded_at", state.isNull(), state)).alias(
            "seller_state"
        )
    )


def latest_product_category(raw_products: DataFrame, stg_category_translation: DataFrame) -> DataFrame:
    """Per product: English category of its latest-loaded row.

    The latest row's trimmed category text is matched
    exactly to the translation (rows tied on the latest stamp give their
    smallest non-NULL text); with several matches the smallest English name
    wins; without a match the category is NULL.
    """
    category = strip_spaces("product_category_name")
    latest = raw_products.groupBy("product_id").agg(
        F.min_by(category, latest_first("loaded_at", category.isNull(), category)).alias("product_category_name")
    )
    english = stg_category_translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category")
    )
    english = broadcast_if_small(english, MAX_BROADCAST_TRANSLATIONS)
    return latest.join(english, "product_category_name", "left").select("product_id", "product_category")
