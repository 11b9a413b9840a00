"""How far the amounts of each load depart from all earlier loads.

Each load leaves a small summary of its amounts: their number and a KLL
sketch, from which shares and quantiles can be read.  Summaries are merged, so
later loads are judged without the rows of earlier ones.  The distance is the
largest gap between the two shares of amounts up to any given one
(Kolmogorov-Smirnov).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.plans.store import read_if_written
from mercato.schemas import LOADED_AT

#: Items kept at the sketch's top level; shares are off by about 0.3 percent.
SKETCH_ITEMS = 1600
#: Quantiles by which two loads are compared.
STEPS = 250

KEY = ["column_name", LOADED_AT]


def summaries(columns: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """(column_name, loaded_at, load_values, sketch) for each load with values; ``columns`` names a table and its column."""
    values = None
    for name, (rows, column) in columns.items():
        own = rows.select(F.lit(name).alias("column_name"), LOADED_AT, F.col(column).cast("double").alias("value")).where("value IS NOT NULL")
        values = own if values is None else values.unionByName(own)
    # Each task sums up its own rows, so a very large load is no single task's work.
    return values.groupBy(*KEY).agg(F.count("*").alias("load_values"), F.kll_sketch_agg_double("value", F.lit(SKETCH_ITEMS)).alias("sketch"))


def add_summaries(path: str, columns: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """All summaries stored at ``path``, after those of new loads were added."""
    new = summaries(columns)
    known = read_if_written(new.sparkSession, path)
    if known is not None:
        new = new.join(known.select(*KEY), KEY, "left_anti")
    new.coalesce(1).write.mode("append").parquet(path)
    return new.sparkSession.read.parquet(path)


def drift(stored: DataFrame) -> DataFrame:
    """Each load's values, those of all earlier loads, and the distance between them; NULL for the first.

    There is one row for each column and load, so one task can take a column's loads in order.
    """
    earlier = Window.partitionBy("column_name").orderBy(LOADED_AT).rowsBetween(Window.unboundedPreceding, -1)
    both = stored.select(
        *KEY, "load_values", "sketch", F.coalesce(F.sum("load_values").over(earlier), F.lit(0)).alias("earlier_values"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_ITEMS)).over(earlier).alias("before"),
    )
    # The share of amounts up to x is that of the quantiles up to x, to within one step.
    steps = F.lit([i / STEPS for i in range(1, STEPS + 1)])
    points = lambda sketch, own: F.transform(F.kll_sketch_get_quantile_double(sketch, steps), lambda x: F.struct(x.alias("amount"), F.lit(own).alias("own")))
    quantiles = both.where("before IS NOT NULL AND earlier_values > 0").select(*KEY, F.inline(F.concat(points("sketch", 1), points("before", -1))))
    so_far = Window.partitionBy(*KEY).orderBy("amount")
    gaps = quantiles.groupBy(*KEY, "amount").agg(F.sum("own").alias("more")).withColumn("gap", F.abs(F.sum("more").over(so_far)))
    distances = gaps.groupBy(*KEY).agg((F.max("gap") / STEPS).alias("distance"))
    return both.select(*KEY, "load_values", "earlier_values").join(distances, KEY, "left")
