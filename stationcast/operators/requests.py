"""Request tables: stand-in request draws and request statistics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stationcast.functions.hashing import uniform_long
from stationcast.functions.joins import DEFAULT_BROADCAST_ROWS
from stationcast.operators.regression import LinearModel
from stationcast.operators.scoring import (DEFAULT_ZONE, add_condition, add_local_time, add_predictions,
                                           timed_requests)
from stationcast.session import checkpoint_root


def dense_station_index(stations: DataFrame) -> DataFrame:
    """Number the stations 0..S-1 in station_id order without moving them
    into one partition: stations are range-partitioned, numbered within
    their partition, and shifted by the sizes of the partitions before
    them (one small row per partition). The result is checkpointed so a
    recomputation cannot renumber it."""
    checkpoint_root(stations.sparkSession)
    parts = (stations.select("station_id")
             .repartitionByRange("station_id")
             .withColumn("part", F.spark_partition_id())
             .withColumn("pos", F.row_number().over(
                 Window.partitionBy("part").orderBy("station_id")))
             .checkpoint(eager=True))
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("offset"))
    return (parts.join(F.broadcast(offsets), "part")
            .select("station_id",
                    (F.coalesce(F.col("offset"), F.lit(0)) + F.col("pos") - 1).alias("idx")))


def _epoch_millis(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(round(ts.timestamp() * 1000))


def _one_year_before(ts: datetime) -> datetime:
    try:
        return ts.replace(year=ts.year - 1)
    except ValueError:
        return ts.replace(year=ts.year - 1, day=28)


def request_table(stations: DataFrame, n: int, seed: int, as_of: datetime) -> DataFrame:
    """Draw ``n`` stand-in requests: a uniform station (with replacement) and
    a uniform whole millisecond in [as_of - 1 year, as_of], both ends
    included. Each draw hashes the seed with the request_id, so reruns and
    repartitioning give the same rows."""
    spark = stations.sparkSession
    index = dense_station_index(stations)
    n_stations = index.count()
    end_ms = _epoch_millis(as_of)
    start_ms = _epoch_millis(_one_year_before(as_of))
    span = end_ms - start_ms + 1
    rid = F.col("id")
    draws = spark.range(int(n)).select(
        rid.alias("request_id"),
        uniform_long(seed, "station", F.lit(n_stations), rid).alias("idx"),
        (F.lit(start_ms) + uniform_long(seed, "time", F.lit(span), rid)).alias("ms"))
    dim = F.broadcast(index) if n_stations <= DEFAULT_BROADCAST_ROWS else index
    return (draws.join(dim, "idx")
            .select("request_id", "station_id", F.timestamp_millis("ms").alias("ts")))


def top_requested_stations(requests: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known stations with the most requests, ties by smaller id.
    Requests are counted before they meet the stations, so a station with a
    large share of them is combined before any shuffle; only ``k`` rows are
    ranked."""
    counts = requests.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_requests"))
    top = (counts.join(stations.select("station_id", "name"), "station_id")
           .orderBy(F.desc("n_requests"), "station_id").limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("n_requests"), "station_id")).cast("int")
    return top.select(rank.alias("rank"), "station_id", "name", "n_requests")


def heavy_stations(requests: DataFrame, share: float = 0.01,
                   stations: DataFrame | None = None) -> DataFrame:
    """Stations with more than ``share`` of all requests, with their request
    counts. With ``stations``, requests of others are left out.

    The per-station count is a partial aggregate: each partition sends one
    row per station it saw, so the shuffle is bounded by stations times
    partitions whatever the skew, and the counts come out exact (an exact
    count meets any approximation bound). The total is the sum of the counts.
    """
    counts = requests.groupBy("station_id").agg(F.count(F.lit(1)).alias("approx_requests"))
    if stations is not None:
        counts = counts.join(stations.select("station_id"), "station_id", "left_semi")
    total = counts.select(F.sum("approx_requests").alias("n")).scalar()
    return counts.filter(F.col("approx_requests") > total * F.lit(share))


def condition_counts(requests: DataFrame, stations: DataFrame, models: dict[str, LinearModel],
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    """Valid requests per station and condition label.

    A prediction depends on the station, local month and hour alone, so
    requests are counted by these three first and each count is scored once.
    """
    counts = (add_local_time(timed_requests(requests), zone).groupBy("station_id", "month", "hour")
              .agg(F.count(F.lit(1)).alias("n")))
    dim = stations.select("station_id", "latitude", "longitude", "altitude")
    return (add_condition(add_predictions(counts.join(dim, "station_id"), models))
            .groupBy("station_id", "condition").agg(F.sum("n").alias("n_requests")))


def prediction_range_check(report: DataFrame) -> DataFrame:
    """Requests whose unclamped humidity leaves 0..100, and the prediction ranges."""
    return report.agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("humidity") < 0, 1)).alias("n_humidity_low"),
        F.count(F.when(F.col("humidity") > 100, 1)).alias("n_humidity_high"),
        F.min("humidity").alias("min_humidity"), F.max("humidity").alias("max_humidity"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.min("pressure").alias("min_pressure"), F.max("pressure").alias("max_pressure"))


def request_arrival_delay(requests: DataFrame, stations: DataFrame,
                          accuracy: int = 1000) -> DataFrame:
    """How late requests arrive, per station: the delay from ts to
    received_at of each distinct request with a time and a known station.

    n_requests and the counts of requests arriving more than an hour and
    more than a day late are exact; the median and 99th-percentile delays
    (seconds) come from a mergeable quantile summary with rank error
    1/accuracy. The figures size the lateness limits of the streaming jobs.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1e6)
    q = F.percentile_approx(F.col("delay_s"), [0.5, 0.99], accuracy)
    return (timed_requests(requests)
            .select("station_id", delay.alias("delay_s"))
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count(F.when(F.col("delay_s") > 3600, 1)).alias("n_late_hour"),
                 F.count(F.when(F.col("delay_s") > 86400, 1)).alias("n_late_day"),
                 q.alias("q"), F.max("delay_s").alias("max_delay_s"))
            .join(stations.select("station_id"), "station_id", "left_semi")
            .select("station_id", "n_requests", "n_late_hour", "n_late_day",
                    F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p99_delay_s"),
                    "max_delay_s"))
