"""Nearest stations, and estimates of missing days from them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.operators.regression import LinearModel, prediction_by_measure
from stationcast.schemas import MEASURES
from stationcast.session import checkpoint_root
from stationcast.sources.stations import EARTH_RADIUS_KM, haversine_km

NEIGHBOURS = 8
_WIDER = 3


def _cell(size: float, *shifts: Column) -> Column:
    """The cube of edge ``size`` (in earth radii) that holds a place, moved by shifts."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    along = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    shifts = shifts or (F.lit(0),) * 3
    return F.struct(*[(F.floor(x / size) + shift).alias(name) for name, x, shift in zip("xyz", along, shifts)])


def nearest_stations(places: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other stations (all, if there are fewer) of every station.

    ``places`` has one row for each measure and station, with its latitude and
    longitude; only stations of one measure are neighbours. Distances follow a great
    circle and count in whole metres, ties go to the smaller station_id. Returns
    measure, station_id, neighbour_id and metres.

    Stations are sorted into cubes, and each looks in its own cube and those around
    it. One that finds too few within a cube's edge looks again in larger cubes, so
    distant stations are never paired.
    """
    checkpoint_root(places.sparkSession)
    places = places.select("measure", "station_id", "latitude", "longitude").checkpoint()
    size = 2 / math.sqrt(max(places.count(), 1))
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    left, found = places, None
    order = Window.partitionBy("measure", "station_id").orderBy("metres", "neighbour_id")
    while True:
        # Within this distance, every station lies in one of the cubes searched.
        reach = 2 * EARTH_RADIUS_KM * 1000 * math.asin(min(1.0, size / 2)) - 1
        others = places.select("measure", F.col("station_id").alias("neighbour_id"), F.col("latitude").alias("to_lat"),
                               F.col("longitude").alias("to_lon"), _cell(size).alias("cell"))
        looked = (left.withColumn("dx", F.explode(around)).withColumn("dy", F.explode(around))
                  .withColumn("dz", F.explode(around))
                  .withColumn("cell", _cell(size, F.col("dx"), F.col("dy"), F.col("dz"))))
        metres = F.round(haversine_km(F.col("latitude"), F.col("longitude"), F.col("to_lat"), F.col("to_lon")) * 1000)
        near = (looked.join(others, ["measure", "cell"]).filter(F.col("station_id") != F.col("neighbour_id"))
                .select("measure", "station_id", "neighbour_id", metres.cast("long").alias("metres"))
                .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k))
        if size < 2:
            enough = F.col("place").eqNullSafe(k) & (F.col("metres") <= reach)
            near = near.withColumn("enough", F.max(enough).over(Window.partitionBy("measure", "station_id")))
            near = near.filter("enough")
        near = near.select("measure", "station_id", "neighbour_id", "metres").checkpoint()
        found = near if found is None else found.union(near)
        left = left.join(near, ["measure", "station_id"], "left_anti").checkpoint()
        if size >= 2 or left.isEmpty():
            return found
        size *= _WIDER


def daily_residuals(obs: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """For each station, measure, date and hour: readings, their mean residual
    against the models, and the station's position."""
    resid = F.col("value") - prediction_by_measure(models)
    return (obs.filter(F.col("obs_date").isNotNull())
            .groupBy("station_id", "measure", "obs_date", "hour", "latitude", "longitude", "altitude")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(resid).alias("residual")))


def fill_gaps(residuals: DataFrame, models: dict[str, LinearModel], k: int = NEIGHBOURS) -> DataFrame:
    """Estimate each reading of the days that a station missed.

    A gap is a date without any reading of the measure between the station's first
    and last. Its estimate is the model's prediction, plus the station's usual
    departure from the model at that hour, plus how far the nearest stations
    departed from their usual that day, weighted by the inverse square of distance.
    ``residuals`` comes from ``daily_residuals`` and is read several times.
    """
    usual = (residuals.groupBy("station_id", "measure", "hour")
             .agg((F.sum(F.col("residual") * F.col("n")) / F.sum("n")).alias("usual")))
    spans = (residuals.groupBy("station_id", "measure", "latitude", "longitude", "altitude")
             .agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last")))
    days = residuals.select("station_id", "measure", "obs_date").distinct()
    hours = F.create_map(*[x for m in MEASURES for x in (F.lit(m.name), F.array(*[F.lit(h) for h in sorted(m.hours)]))])
    gaps = (spans.withColumn("obs_date", F.explode(F.sequence("first", "last")))
            .join(days, ["station_id", "measure", "obs_date"], "left_anti")
            .withColumn("hour", F.explode(hours[F.col("measure")]))
            .join(usual, ["station_id", "measure", "hour"]))
    departures = (residuals.join(usual, ["station_id", "measure", "hour"])
                  .select(F.col("station_id").alias("neighbour_id"), "measure", "obs_date", "hour",
                          (F.col("residual") - F.col("usual")).alias("departure")))
    weight = 1 / F.pow(F.greatest(F.col("metres") / 1000, F.lit(1.0)), 2)
    around = (gaps.select("station_id", "measure", "obs_date", "hour")
              .join(nearest_stations(spans, k).withColumn("weight", weight), ["measure", "station_id"])
              .join(departures, ["neighbour_id", "measure", "obs_date", "hour"])
              .groupBy("station_id", "measure", "obs_date", "hour")
              .agg(F.count(F.lit(1)).cast("int").alias("n_neighbours"),
                   (F.sum(F.col("departure") * F.col("weight")) / F.sum("weight")).alias("nearby")))
    value = prediction_by_measure(models) + F.col("usual") + F.coalesce("nearby", F.lit(0.0))
    return (gaps.join(around, ["station_id", "measure", "obs_date", "hour"], "left")
            .withColumn("month", F.month("obs_date"))
            .select("station_id", "obs_date", "measure", "hour",
                    F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"), value.alias("value")))
