"""Reports on free text: spellings of cities, and the words of reviews.

Spark has no function for Unicode normal forms, so these are taken in Arrow
batches; everything else uses built-in functions.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.metrics import ratio
from mercato.functions.parsing import strip_spaces

#: Characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def clean_name(text: str) -> str:
    """Lower-cased and composed, with single spaces."""
    return _WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", text.lower())).strip(" ")


def without_marks(text: str) -> str:
    """Decomposed, without accents and other combining marks."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")


@F.pandas_udf(T.StructType([T.StructField("clean", T.StringType()), T.StructField("plain", T.StringType())]))
def _name_forms(texts: pd.Series) -> pd.DataFrame:
    clean = texts.map(clean_name)
    return pd.DataFrame({"clean": clean, "plain": clean.map(without_marks)})


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def city_name_catalog(stg_customers: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """Each spelling of a city in a state, its number of addresses, and the city's most frequent clean name.

    Case, accents and white space do not tell cities apart.  Forms are computed
    once per spelling, after counting.
    """
    place = lambda df, of: df.select(F.upper(strip_spaces(f"{of}_state")).alias("state"), F.col(f"{of}_city").alias("city_text"))
    addresses = place(stg_customers, "customer").unionByName(place(stg_sellers, "seller"))
    spellings = addresses.where(F.col("city_text").isNotNull()).groupBy("state", "city_text").agg(F.count(F.lit(1)).alias("address_rows"))
    formed = spellings.withColumn("form", _name_forms("city_text")).select("state", "city_text", "address_rows", "form.*")
    formed = formed.where(F.col("plain") != "")
    names = formed.groupBy("state", "plain", "clean").agg(F.sum("address_rows").alias("n"))
    standard = names.groupBy(F.col("state").alias("_state"), F.col("plain").alias("_plain")).agg(
        F.min_by("clean", F.struct(-F.col("n"), F.col("clean"))).alias("standard_name")
    )
    same_city = F.col("state").eqNullSafe(F.col("_state")) & (F.col("plain") == F.col("_plain"))
    return formed.join(standard, same_city).select("state", "city_text", "address_rows", "standard_name")


def review_words_by_score(stg_order_reviews: DataFrame) -> DataFrame:
    """Each word with the number and share of low (1, 2) and high (4, 5) reviews that use it.

    A review that covers several orders counts once, and so does a word that
    it repeats.
    """
    message = "review_comment_message"
    reviews = stg_order_reviews.where(F.col(message).isNotNull() & F.col("review_score").isin(1, 2, 4, 5))
    reviews = reviews.select("review_id", "review_score", message).distinct()
    low = F.col("review_score") <= 2
    sizes = reviews.agg(F.count_if(low).alias("low"), F.count_if(~low).alias("high")).first()
    letters = F.regexp_extract_all(F.lower(_composed(message)), F.lit(r"\p{L}+"), F.lit(0))
    words = reviews.select("review_score", F.explode(F.array_distinct(letters)).alias("word"))
    counts = words.groupBy("word").agg(F.count_if(low).alias("low_reviews"), F.count_if(~low).alias("high_reviews"))
    return counts.select(
        "word", "low_reviews", "high_reviews",
        ratio("low_reviews", F.lit(sizes.low)).alias("low_share"), ratio("high_reviews", F.lit(sizes.high)).alias("high_share"),
    )
