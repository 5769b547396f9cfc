"""Profiles of the cleaned observations.

Every profile is a grouped aggregate with partial (map-side) aggregation,
so a measure or station that holds a large share of the rows is combined
before the shuffle. Approximate profiles use Spark's mergeable sketches
(quantile summaries, HyperLogLog++), whose size does not grow with the
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.observations import is_complete
from stationcast.schemas import MEASURES


def observation_profile(obs: DataFrame) -> DataFrame:
    """Per measure and hour: rows, distinct stations, mean, min and max."""
    return (obs.groupBy("measure", "hour")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("station_id").alias("n_stations"),
                 F.avg("value").alias("mean_value"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


def monthly_means(obs: DataFrame) -> DataFrame:
    """Mean value per station, measure, calendar month (yyyy-MM) and hour."""
    return (obs.filter(F.col("obs_date").isNotNull())
            .groupBy("station_id", "measure",
                     F.date_format("obs_date", "yyyy-MM").alias("year_month"), "hour")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("value").alias("mean_value")))


def station_coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station of the dimension and measure: parsed days, complete days
    and observations (complete days times the measure's readings per day).
    Stations without lines get zeros."""
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    aggs += [F.count(F.when(is_complete(m), 1)).alias(f"n_{m.name}") for m in MEASURES]
    per_station = readings.groupBy("station_id").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(m.name).alias("measure"),
                                 F.col(f"n_{m.name}").alias("n_complete"),
                                 (F.col(f"n_{m.name}") * len(m.readings)).alias("n_observations"))
                        for m in MEASURES])
    counted = per_station.select("station_id", "n_lines", F.inline(entries))
    grid = stations.select("station_id",
                           F.explode(F.array(*[F.lit(m.name) for m in MEASURES])).alias("measure"))
    return (grid.join(counted, ["station_id", "measure"], "left")
            .select("station_id", "measure",
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("n_complete", F.lit(0)).cast("long").alias("n_complete"),
                    F.coalesce("n_observations", F.lit(0)).cast("long").alias("n_observations")))


def approx_value_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per measure and hour.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank
    error is at most 1/accuracy of the group's rows (0.01% here), far
    inside the 1% the profile needs, with memory independent of the rows.
    """
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (obs.groupBy("measure", "hour")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("measure", "hour", "n_rows",
                    F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def approx_station_days(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct (station, day) pairs per measure with
    HyperLogLog++ (relative standard deviation ``rsd``)."""
    return (obs.filter(F.col("obs_date").isNotNull())
            .groupBy("measure")
            .agg(F.approx_count_distinct(F.struct("station_id", "obs_date"), rsd)
                 .alias("approx_station_days")))
