"""Products that may be the same article listed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.wide_lines import current_rows

SIZES = ("product_length_cm", "product_height_cm", "product_width_cm")


def near_equal_products(stg_products: DataFrame, size_cm: str = "2.00", weight_percent: int = 10) -> DataFrame:
    """Pairs of products of one category whose sizes and weights are nearly the same.

    Products lie in a grid whose cells are as wide as sizes may differ, so a
    product's partners are in its own cell or a neighbouring one, and pairs
    are found by an equi-join.  ``stg_products`` keeps its load stamp; the
    current row of each product counts.
    """
    size = F.lit(size_cm).cast("decimal(10,2)")
    rows = current_rows(stg_products, "product_id").select("product_id", F.lower("product_category_name").alias("category"), "product_weight_g", *SIZES).dropna()
    cells = [F.floor(F.col(c) / size).cast("long") for c in SIZES]
    near = rows
    for i, cell in enumerate(cells):
        near = near.withColumn(f"cell_{i}", F.explode(F.sequence(cell - 1, cell + 1)))
    own = rows.select(*(F.col(c).alias(f"{c}_b") for c in rows.columns), *(cell.alias(f"cell_{i}") for i, cell in enumerate(cells)))
    own = own.withColumnRenamed("category_b", "category")
    pairs = near.join(own, ["category", *(f"cell_{i}" for i in range(len(SIZES)))]).where("product_id < product_id_b")
    gap = F.greatest(*(F.abs(F.col(c) - F.col(f"{c}_b")) for c in SIZES))
    weight_gap = F.abs(F.col("product_weight_g") - F.col("product_weight_g_b"))
    close = (gap <= size) & (weight_gap * 100 <= F.greatest("product_weight_g", "product_weight_g_b") * weight_percent)
    return pairs.where(close).select(
        F.col("product_id").alias("product_a"), F.col("product_id_b").alias("product_b"),
        gap.cast("decimal(11,2)").alias("size_gap_cm"), weight_gap.cast("decimal(11,2)").alias("weight_gap_g"),
    )
