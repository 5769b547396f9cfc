"""Clean fetched files as they arrive.

Raw lines stream in; each micro-batch lands its lines in a table
partitioned by file month, then re-derives the observations of the months
it touched from everything landed for them. Because a month's observations
are always recomputed from all of its landed lines, the latest fetch of a
file replaces earlier ones whatever order the fetches arrive in, a fetch
older than one already applied changes nothing, and repeated rows count
once. Each month's output is replaced by a dynamic partition overwrite.

The landing table only grows (one folder per month and batch); keeping it
compact is an operational task outside the stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.parsing import file_month_from_path
from stationcast.plans.cleaning import FILE_OBS_COLUMNS, file_observations
from stationcast.plans.writers import write_partitioned
from stationcast.sources.raw_lines import current_lines


@dataclass(frozen=True)
class ObservationStreamPaths:
    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def observations(self) -> str:
        return f"{self.root}/observations"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _apply_batch(stations: DataFrame, paths: ObservationStreamPaths):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = (batch.withColumn("yyyymm", file_month_from_path(F.col("file_path")))
                  .withColumn("batch", F.lit(int(batch_id))))
        # Replaying a batch overwrites exactly its own (month, batch) folders.
        (landed.write.partitionBy("yyyymm", "batch").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(paths.landing))
        months = [r["yyyymm"] for r in landed.select("yyyymm").distinct().collect()]
        if not months:
            return
        lines = (spark.read.parquet(paths.landing)
                 .withColumn("yyyymm", F.col("yyyymm").cast("string"))
                 .filter(F.col("yyyymm").isin(months))
                 .select("file_path", "fetched_at", "line_no", "line"))
        obs = file_observations(current_lines(lines), stations)
        write_partitioned(obs.select(*FILE_OBS_COLUMNS, "yyyymm"), paths.observations,
                          ["yyyymm"], scope=[{"yyyymm": m} for m in months])
    return apply


def start_observation_stream(lines: DataFrame, stations: DataFrame, root: str,
                             available_now: bool = True):
    """Start the cleaning stream over a streaming DataFrame of raw lines.

    ``root`` holds the landing table, the observations (partitioned by file
    month) and the query checkpoint. Returns the StreamingQuery.
    """
    paths = ObservationStreamPaths(root)
    writer = (lines.writeStream.foreachBatch(_apply_batch(stations, paths))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_observations(spark, root: str) -> DataFrame:
    paths = ObservationStreamPaths(root)
    return spark.read.parquet(paths.observations).select(*FILE_OBS_COLUMNS)
