"""Dates at which a station's readings shift against its neighbours'.

A season or a warm spell moves all stations of a region alike; a moved or faulty
sensor moves one. So the step in a station's readings is judged by how far it
departs from the steps of the nearest stations on the same date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.medians import middle_values
from stationcast.operators.neighbours import NEIGHBOURS, nearest_stations
from stationcast.session import kept

SIDE_DAYS = 30
FEWEST_DAYS = 20
TIMES_MEDIAN = 6
# Steps meet those of the neighbours in blocks of so many days.
BLOCK_DAYS = 32
_MICRO = 1_000_000


def daily_steps(obs: DataFrame) -> DataFrame:
    """For each station, measure and date with readings: the mean of the days from
    then on less that of the days before, where both sides have enough days."""
    days = (obs.filter(F.col("obs_date").isNotNull())
            .groupBy("station_id", "measure", "latitude", "longitude", "obs_date").agg(F.avg("value").alias("mean"))
            .withColumn("day", F.unix_date("obs_date")))
    by_day = Window.partitionBy("station_id", "measure").orderBy("day")
    after, before = by_day.rangeBetween(0, SIDE_DAYS - 1), by_day.rangeBetween(-SIDE_DAYS, -1)
    enough = (F.count("mean").over(after) >= FEWEST_DAYS) & (F.count("mean").over(before) >= FEWEST_DAYS)
    return days.withColumn("step", F.when(enough, F.avg("mean").over(after) - F.avg("mean").over(before))).drop("mean")


def departures_from_neighbours(steps: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """How far each step departs from the median step of the ``k`` nearest stations on
    that date: measure, station_id, day and departure, where a neighbour has a step."""
    places = steps.select("measure", "station_id", "latitude", "longitude").distinct()
    place = F.pmod("day", F.lit(BLOCK_DAYS))
    blocks = (steps.filter(F.col("step").isNotNull())
              .groupBy("measure", "station_id", F.floor(F.col("day") / BLOCK_DAYS).alias("block"))
              .agg(F.array(*[F.max(F.when(place == i, F.col("step"))) for i in range(BLOCK_DAYS)]).alias("steps")))
    others = blocks.withColumnRenamed("station_id", "neighbour_id")
    by_day = F.transform(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)), lambda i: F.sort_array(
        F.array_compact(F.transform("others", lambda other: F.get(other, i)))))
    median = F.transform("by_day", lambda day: (F.get(day, F.floor((F.size(day) - 1) / 2).cast("int")) / 2
                                                + F.get(day, F.floor(F.size(day) / 2).cast("int")) / 2))
    nearby = (nearest_stations(places, k).join(others, ["measure", "neighbour_id"])
              .groupBy("measure", "station_id", "block").agg(F.collect_list("steps").alias("others"))
              .withColumn("by_day", by_day).select("measure", "station_id", "block", median.alias("usual")))
    return (blocks.join(nearby, ["measure", "station_id", "block"])
            .select("measure", "station_id", "block", F.posexplode(F.arrays_zip("steps", "usual")).alias("place", "both"))
            .select("measure", "station_id", (F.col("block") * BLOCK_DAYS + F.col("place")).cast("int").alias("day"),
                    F.round(F.col("both.steps") - F.col("both.usual"), 6).alias("departure"))
            .filter(F.col("departure").isNotNull()))


def station_breaks(steps: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """One row for each break: a date whose departure from the neighbours' median step
    is over six times the measure's median departure, and the station's largest
    within 30 days (the first of equal ones). ``steps`` comes from ``daily_steps``
    and is read several times."""
    departures = (kept(departures_from_neighbours(steps, k), "departures")
                  .withColumn("micros", F.round(F.abs("departure") * _MICRO).cast("long")))
    middle = (middle_values(departures, "measure", "micros", 1000)
              .select("measure", ((F.col("lower") + F.col("upper")) / 2).alias("median")))
    by_day = Window.partitionBy("station_id", "measure").orderBy("day")
    earlier, later = (F.coalesce(F.max("micros").over(by_day.rangeBetween(*days)), F.lit(-1))
                      for days in ((-SIDE_DAYS, -1), (1, SIDE_DAYS)))
    largest = (F.col("micros") > earlier) & (F.col("micros") >= later)
    return (departures.withColumn("largest", largest).filter("largest").join(middle, "measure")
            .filter(F.col("micros") > TIMES_MEDIAN * F.col("median"))
            .select("station_id", "measure", F.date_from_unix_date("day").alias("break_date"), "departure"))
