"""Outages of the download source: runs of failed fetches without an answer between.

Fetches of all stations are put in one order. To do so without a single task, each
day is ordered by itself, and one row a day carries on what the next one needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST_PAUSE_MINUTES = 60
_ANSWERS = (200, 404)


def _linked(rows: DataFrame, carried: dict[str, str], backwards: bool = False) -> DataFrame:
    """Add for each name the latest non-null value of its column in an earlier row
    (in a later row, if backwards), over all days."""
    def order(partition: str | None) -> Window:
        keys = ["day"] if partition is None else ["at"]
        by = [F.desc(key) if backwards else F.asc(key) for key in keys]
        window = Window.orderBy(*by) if partition is None else Window.partitionBy(partition).orderBy(*by)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    pick = F.min_by if backwards else F.max_by
    # One row a day; their number depends on the time covered, not on the fetches.
    ends = rows.groupBy("day").agg(*[pick(column, F.when(F.col(column).isNotNull(), F.col("at"))).alias(column)
                                     for column in carried.values()])
    before = ends.select("day", *[F.last(column, True).over(order(None)).alias(f"{name}_day")
                                  for name, column in carried.items()])
    own = [F.last(column, True).over(order("day")).alias(f"{name}_own") for name, column in carried.items()]
    return (rows.select("*", *own).join(before, "day")
            .withColumns({name: F.coalesce(f"{name}_own", f"{name}_day") for name in carried})
            .drop(*[f"{name}{end}" for name in carried for end in ("_own", "_day")]))


def fetch_outages(fetch_log: DataFrame, longest_pause: int = LONGEST_PAUSE_MINUTES) -> DataFrame:
    """One row for each outage: the longest run of failures (any status but 200 and
    404) with no answer between them and each at most ``longest_pause`` minutes after
    the one before.

    ``answered_at`` is the first answer after the outage. ``n_unsaved`` counts its
    files that were not saved since.
    """
    at = F.struct("fetched_at", "fetch_id")
    failed = ~F.col("status").isin(*_ANSWERS)
    rows = fetch_log.select("fetch_id", "fetched_at", "file_path", "station_id", at.alias("at"),
                            F.floor(F.unix_micros("fetched_at") / 86_400_000_000).alias("day"), failed.alias("failed"))
    rows = rows.withColumn("now", F.struct("fetched_at", "failed"))
    rows = _linked(rows, {"previous": "now"})
    pause = F.unix_micros("fetched_at") - F.unix_micros(F.col("previous")["fetched_at"])
    goes_on = F.coalesce(F.col("previous")["failed"] & (pause <= longest_pause * 60_000_000), F.lit(False))
    rows = rows.withColumns({"begins": F.when(F.col("failed") & ~goes_on, F.col("at")),
                             "answer": F.when(~F.col("failed"), F.col("fetched_at"))})
    failures = (_linked(_linked(rows, {"began": "begins"}), {"answered_at": "answer"}, backwards=True)
                .filter("failed").withColumn("outage", F.coalesce("begins", "began")))
    files = failures.groupBy("outage", "file_path").agg(F.count(F.lit(1)).alias("n"))
    saved = fetch_log.filter("status = 200").groupBy("file_path").agg(F.max(at).alias("saved"))
    last = failures.groupBy("outage").agg(
        F.max("at").alias("last"), F.max_by("answered_at", "at").alias("answered_at"),
        F.count_distinct("station_id").alias("n_stations"))
    unsaved = F.count(F.when(F.col("saved").isNull() | (F.col("saved") < F.col("last")), 1))
    counted = (files.join(last.select("outage", "last"), "outage").join(saved, "file_path", "left")
               .groupBy("outage").agg(F.sum("n").alias("n_failures"), F.count(F.lit(1)).alias("n_files"),
                                      unsaved.alias("n_unsaved")))
    return (last.join(counted, "outage")
            .select(F.col("outage")["fetch_id"].alias("first_fetch_id"),
                    F.col("outage")["fetched_at"].alias("first_failed_at"),
                    F.col("last")["fetched_at"].alias("last_failed_at"), "answered_at",
                    "n_failures", "n_files", "n_stations", "n_unsaved"))
