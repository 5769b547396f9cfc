"""Compare scored requests with what the station measured at that time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.timefns import local_wall_clock
from stationcast.schemas import MEASURES

MOST_HOURS = 3


def _seconds(wall: Column) -> Column:
    """Seconds of a clock time since 1970, with fractions, read without any zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, wall) / F.lit(1e6)


def readings_around_days(obs: DataFrame, most_hours: int = MOST_HOURS) -> DataFrame:
    """One row for each station and date with the readings of that date and of
    the hours around it, as one list for each measure. Readings at one time count
    as their mean, so a list holds a few entries only."""
    at = F.unix_date("obs_date").cast("long") * 24 + F.col("hour")
    means = (obs.filter(F.col("obs_date").isNotNull())
             .groupBy("station_id", "measure", at.alias("at")).agg(F.avg("value").alias("value")))
    days = F.array_distinct(F.transform(F.array(F.lit(-most_hours), F.lit(0), F.lit(most_hours)),
                                        lambda hours: F.floor((F.col("at") + hours) / 24)))
    reading = F.struct((F.col("at") * 3600).alias("at"), "value")
    return (means.withColumn("day", F.explode(days)).groupBy("station_id", "day")
            .agg(*[F.collect_list(F.when(F.col("measure") == m.name, reading)).alias(f"{m.name}_readings")
                   for m in MEASURES]))


def _nearest(readings: Column, at: Column, most_hours: int) -> Column:
    """The value nearest in time within the limit, the earlier one of two as near."""
    within = F.filter(readings, lambda r: F.abs(r["at"] - at) <= most_hours * 3600)
    return F.array_min(F.transform(within, lambda r: F.struct(
        F.abs(r["at"] - at).alias("apart"), r["at"].alias("at"), r["value"].alias("value"))))["value"]


def forecast_verification(report: DataFrame, obs: DataFrame, zone: str,
                          most_hours: int = MOST_HOURS) -> DataFrame:
    """Errors of scored requests for each station, month of local time and measure.

    A request is compared with the station's reading nearest to its local time, up
    to ``most_hours`` away. It meets the readings of its own date only, which hold
    those around midnight too, so no request is repeated and no pairs are formed.
    """
    local = local_wall_clock(F.col("ts"), zone)
    requests = report.select("station_id", *[m.name for m in MEASURES], _seconds(local).alias("at"),
                             F.date_format(local, "yyyy-MM").alias("year_month"))
    matched = (requests.withColumn("day", F.floor(F.col("at") / 86_400))
               .join(readings_around_days(obs, most_hours), ["station_id", "day"], "left"))
    pairs = F.array(*[F.struct(F.lit(m.name).alias("measure"),
                               (F.col(m.name) - _nearest(F.col(f"{m.name}_readings"), F.col("at"), most_hours))
                               .alias("error")) for m in MEASURES])
    error = F.col("error")
    return (matched.select("station_id", "year_month", F.inline(pairs))
            .groupBy("station_id", "year_month", "measure")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count(error).alias("n_matched"),
                 F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
                 F.sqrt(F.avg(error * error)).alias("rmse")))
