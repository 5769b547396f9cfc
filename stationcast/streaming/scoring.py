"""Score requests as they arrive.

Models are fitted beforehand and stay fixed; their coefficients are literals
in the plan and the station dimension is joined to every micro-batch
(broadcast when the caller marks it with ``broadcast_if_small``).

A request may be delivered more than once, and after any delay. Copies share
their arrival time, so each batch records its request ids by arrival date and
leaves out those that an earlier batch recorded for the same dates. Nothing
depends on the order of arrival and no request is ever too old to be seen.
Every batch writes folders of its own, so a replayed batch replaces its output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationcast.operators.regression import LinearModel
from stationcast.operators.scoring import add_local_time, score

SEEN_SCHEMA = "request_id long, batch long, arrival_date date"


def _first_deliveries(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The batch's requests, once each, that no earlier batch had."""
    arrival = F.to_date(F.coalesce("received_at", F.lit(0).cast("timestamp")))
    once = batch.dropDuplicates(["request_id"]).withColumn("arrival_date", arrival)
    (once.select("request_id", "arrival_date").write.mode("overwrite").partitionBy("arrival_date")
     .parquet(f"{seen}/batch={int(batch_id)}"))
    dates = [r.arrival_date for r in once.select("arrival_date").distinct().collect()]
    if not dates:
        return once
    earlier = (batch.sparkSession.read.schema(SEEN_SCHEMA).parquet(seen)
               .where((F.col("batch") < int(batch_id)) & F.col("arrival_date").isin(dates)))
    return once.join(earlier, ["request_id", "arrival_date"], "left_anti")


def _start(requests: DataFrame, apply, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = requests.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


@dataclass(frozen=True)
class ReportStreamPaths:
    root: str

    @property
    def report(self) -> str:
        return f"{self.root}/report"

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _write_batch(stations: DataFrame, paths: ReportStreamPaths, models: dict[str, LinearModel],
                 zone: str):
    dim = stations.select("station_id", "name", "latitude", "longitude", "altitude")
    reason = (F.when(F.col("ts").isNull(), "no_time")
              .when(F.col("latitude").isNull(), "unknown_station"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={int(batch_id)}"
        batch = batch.persist()
        new = (_first_deliveries(batch, batch_id, paths.seen).join(dim, "station_id", "left")
               .withColumn("reason", reason).persist())
        try:
            scored = score(add_local_time(new.filter(F.col("reason").isNull()), zone), models)
            scored.select("request_id", "station_id", "ts", "temperature", "pressure", "humidity",
                          "condition", "line").write.mode("overwrite").parquet(f"{paths.report}/{folder}")
            (batch.sparkSession.read.parquet(f"{paths.report}/{folder}")
             .select(F.col("line").alias("value")).write.mode("overwrite").text(f"{paths.lines}/{folder}"))
            (new.filter(F.col("reason").isNotNull())
             .select("request_id", "station_id", "ts", "received_at", "reason")
             .write.mode("overwrite").parquet(f"{paths.rejected}/{folder}"))
        finally:
            new.unpersist()
            batch.unpersist()
    return apply


def start_report_stream(requests: DataFrame, stations: DataFrame,
                        models: dict[str, LinearModel], root: str, zone: str = "UTC",
                        available_now: bool = True) -> StreamingQuery:
    """Start scoring a streaming DataFrame of requests. Report records and
    text lines, and the rejected requests with their reason, are written
    per micro-batch below ``root``."""
    paths = ReportStreamPaths(root)
    return _start(requests, _write_batch(stations, paths, models, zone), paths.checkpoint, available_now)


def read_stream_report(spark, root: str) -> DataFrame:
    return spark.read.parquet(ReportStreamPaths(root).report).select(
        "request_id", "station_id", "ts", "temperature", "pressure", "humidity",
        "condition", "line")


def read_stream_rejected(spark, root: str) -> DataFrame:
    return spark.read.parquet(ReportStreamPaths(root).rejected)


# ------------------------------------------------------- condition counts

@dataclass(frozen=True)
class CountStreamPaths:
    root: str

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def start_condition_count_stream(requests: DataFrame, stations: DataFrame,
                                 models: dict[str, LinearModel], root: str,
                                 zone: str = "UTC", lateness_hours: int = 24,
                                 window: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Count valid requests per window of ``ts``, station and condition.

    Each batch adds its counts of requests that arrived within
    ``lateness_hours`` of their window's end, and writes later ones to a side
    output. Whether a request is late depends on its own times alone.
    """
    paths = CountStreamPaths(root)
    dim = stations.select("station_id", "name", "latitude", "longitude", "altitude")
    span = F.window("ts", window)
    late = F.col("received_at") > span.end + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")

    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={int(batch_id)}"
        batch = batch.persist()
        present = _first_deliveries(batch, batch_id, paths.seen).filter(F.col("ts").isNotNull())
        new = (score(add_local_time(present.join(dim, "station_id"), zone), models)
               .select("request_id", "station_id", "ts", "received_at", "condition",
                       span.start.alias("window_start"), span.end.alias("window_end"), late.alias("late"))
               .persist())
        try:
            (new.filter(~F.coalesce("late", F.lit(False)))
             .groupBy("window_start", "window_end", "station_id", "condition")
             .agg(F.count(F.lit(1)).alias("n_requests"))
             .write.mode("overwrite").parquet(f"{paths.counts}/{folder}"))
            (new.filter("late").select("request_id", "station_id", "ts", "received_at", "window_start")
             .write.mode("overwrite").parquet(f"{paths.late}/{folder}"))
        finally:
            new.unpersist()
            batch.unpersist()

    return _start(requests, apply, paths.checkpoint, available_now)


def read_condition_counts(spark, root: str, final_at=None, lateness_hours: int = 24) -> DataFrame:
    """Counts over all batches so far. With ``final_at``, a time up to which all
    arrivals have been streamed, only windows past their lateness limit by then:
    their counts can't change any more."""
    counts = spark.read.parquet(CountStreamPaths(root).counts)
    if final_at is not None:
        limit = F.col("window_end") + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
        counts = counts.where(limit < F.lit(final_at))
    return (counts.groupBy("window_start", "station_id", "condition")
            .agg(F.sum("n_requests").alias("n_requests")))
