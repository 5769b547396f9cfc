"""Exact medians of groups of any size, without bringing a group together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def middle_values(rows: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """The two middle values of a whole-number column for each key, as ``lower`` and
    ``upper`` (the same one for an odd number of rows). Nulls don't count.

    Values are first counted in steps of ``width``; only the steps that hold the
    middle are then looked at value by value.
    """
    rows = rows.filter(F.col(value).isNotNull()).select(key, value, F.floor(F.col(value) / width).alias("step"))
    whole = Window.partitionBy(key)
    earlier = Window.unboundedPreceding, -1
    steps = (rows.groupBy(key, "step").agg(F.count(F.lit(1)).alias("n"))
             .select(key, "step", "n", F.sum("n").over(whole).alias("total"),
                     F.coalesce(F.sum("n").over(whole.orderBy("step").rowsBetween(*earlier)), F.lit(0)).alias("below"))
             .withColumns({"lower_rank": F.floor((F.col("total") + 1) / 2), "upper_rank": F.floor(F.col("total") / 2) + 1})
             .filter("below < upper_rank AND below + n >= lower_rank").drop("n", "total"))
    up_to = F.col("below") + F.sum("n").over(Window.partitionBy(key, "step").orderBy(value))
    return (rows.join(steps, [key, "step"])
            .groupBy(key, "step", value, "below", "lower_rank", "upper_rank").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("up_to", up_to)
            .groupBy(key).agg(F.min(F.when(F.col("up_to") >= F.col("lower_rank"), F.col(value))).alias("lower"),
                              F.min(F.when(F.col("up_to") >= F.col("upper_rank"), F.col(value))).alias("upper")))
