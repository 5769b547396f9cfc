"""A running profile of all observations, kept up month by month.

Each month (and the archive before them) is summed up once by mergeable sketches:
KLL for quantiles, HyperLogLog for the number of stations. The profile up to any
month is merged from these few stored rows; old observations are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rank errors stay near 0.2%, and the number of stations within about 1%.
QUANTILE_K = 2000
STATION_BITS = 14
ARCHIVE = "archive"
SUMMARY_SCHEMA = ("measure string, hour int, n_rows long, min_value double, max_value double, "
                  "quantiles binary, stations binary, part string")


def add_summaries(obs: DataFrame, path: str) -> None:
    """Store one summary for each month of ``obs``, or one for the archive's rows,
    which have no date. Only summaries of months found in ``obs`` are replaced."""
    dated = "obs_date" in obs.columns
    part = F.date_format("obs_date", "yyyy-MM") if dated else F.lit(ARCHIVE)
    (obs.withColumn("part", part).filter(F.col("part").isNotNull())
     .groupBy("measure", F.col("hour").cast("int").alias("hour"), "part")
     .agg(F.count(F.lit(1)).alias("n_rows"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
          F.kll_sketch_agg_double("value", F.lit(QUANTILE_K)).alias("quantiles"),
          F.hll_sketch_agg("station_id", F.lit(STATION_BITS)).alias("stations"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))


def running_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The profile of each measure and hour up to each stored month, archive included."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    months = stored.filter(F.col("part") != ARCHIVE).select("measure", "hour", F.col("part").alias("year_month"))
    covered = (F.col("part") == ARCHIVE) | (F.col("part") <= F.col("year_month"))
    merged = (months.join(stored, ["measure", "hour"]).filter(covered).groupBy("measure", "hour", "year_month")
              .agg(F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
                   F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
                   F.kll_merge_agg_double("quantiles", F.lit(QUANTILE_K)).alias("quantiles")))
    points = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return merged.select("measure", "hour", "year_month", "n_rows", "approx_stations", "min_value", "max_value",
                         *[F.kll_sketch_get_quantile_double("quantiles", F.lit(q)).alias(name)
                           for name, q in points.items()])
