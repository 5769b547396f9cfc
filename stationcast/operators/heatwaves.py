"""Find heatwaves: days unusually hot for the place and against the month before.

The measure is an excess heat factor: how far the mean of three days exceeds what
95% of the station's days stay below, times how far it exceeds the 30 days before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 3
DAYS_BEFORE = 30
HOT_SHARE = 0.95
_LEAST_EXCESS = 1e-6


def daily_means(obs: DataFrame) -> DataFrame:
    """Mean of the lowest and highest temperature, and the highest, per station and date."""
    temperature = obs.filter((F.col("measure") == "temperature") & F.col("obs_date").isNotNull()
                             & F.col("hour").isin(3, 12))
    return (temperature.groupBy("station_id", "obs_date")
            .agg(F.avg("value").alias("mean"), F.max(F.when(F.col("hour") == 12, F.col("value"))).alias("highest")))


def heatwaves(obs: DataFrame) -> DataFrame:
    """One row for each station and heatwave, the longest run of consecutive dates
    that each lie in a hot three-day period. A station's dates are few, so they are
    put in order together."""
    days = daily_means(obs).withColumn("day", F.unix_date("obs_date"))
    usual = days.groupBy("station_id").agg(
        F.expr(f"percentile_disc({HOT_SHARE}) WITHIN GROUP (ORDER BY mean)").alias("rarely_above"))
    station = Window.partitionBy("station_id")
    by_day = station.orderBy("day")
    period, before = by_day.rangeBetween(0, PERIOD_DAYS - 1), by_day.rangeBetween(-DAYS_BEFORE, -1)
    excess = ((F.col("period_mean") - F.col("rarely_above"))
              * F.greatest(F.lit(1.0), F.col("period_mean") - F.col("mean_before")))
    full = ((F.col("period_days") == PERIOD_DAYS) & F.col("mean_before").isNotNull()
            & (F.col("day") >= F.col("first_day") + DAYS_BEFORE))
    periods = (days.select("*", F.avg("mean").over(period).alias("period_mean"),
                           F.count("mean").over(period).alias("period_days"),
                           F.avg("mean").over(before).alias("mean_before"), F.min("day").over(station).alias("first_day"))
               .join(usual, "station_id").withColumn("excess", F.when(full, excess)))
    # A date lies in the periods that begin on it or up to two days before.
    hot = (periods.withColumn("hottest", F.max("excess").over(by_day.rangeBetween(1 - PERIOD_DAYS, 0)))
           .filter(F.col("hottest") > _LEAST_EXCESS)
           .withColumn("run", F.col("day") - F.row_number().over(by_day)))
    return (hot.groupBy("station_id", "run")
            .agg(F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("n_days"), F.max("highest").alias("max_temperature"),
                 F.max("excess").alias("peak_excess")).drop("run"))
