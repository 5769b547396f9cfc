"""Raw lines of the fetched monthly files.

Each fetch of a station-month file saved all of its lines to ``daily_lines``.
A file fetched again (a partial file completed, or a revised file) repeats
its lines; only the latest saved fetch of a file is current. A small share
of rows is delivered twice as identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stationcast.functions.parsing import (file_month_from_path, is_data_line, is_header_line,
                                           split_all, station_id_from_path, strip)
from stationcast.schemas import DATA_LINE_MIN_FIELDS

LINE_KEY = ["file_path", "fetched_at", "line_no"]


def distinct_lines(daily_lines: DataFrame) -> DataFrame:
    """Drop repeated deliveries. Rows equal in (file_path, fetched_at,
    line_no) are identical copies, so a plain DISTINCT over the four columns
    removes them; it is a hash aggregate with map-side combining, so copies
    collapse before the shuffle."""
    return daily_lines.select(*LINE_KEY, "line").distinct()


def raw_scan(daily_lines: DataFrame) -> DataFrame:
    """Every saved line of every fetch, once, with the station id and file
    month taken from the file path."""
    return distinct_lines(daily_lines).select(
        station_id_from_path(F.col("file_path")).alias("station_id"),
        file_month_from_path(F.col("file_path")).alias("yyyymm"),
        "file_path", "fetched_at", "line_no", "line")


def latest_fetches(daily_lines: DataFrame) -> DataFrame:
    """(file_path, fetched_at) of each file's latest saved fetch."""
    return daily_lines.groupBy("file_path").agg(F.max("fetched_at").alias("fetched_at"))


def current_lines(daily_lines: DataFrame) -> DataFrame:
    """Lines of each file's latest fetch, identical rows once.

    The latest fetch per file is a small partial aggregate; a semi join on
    (file_path, fetched_at) then keeps that fetch's lines. Both the join and
    the de-duplication are clustered on the file path, so the lines are
    shuffled once.
    """
    latest = latest_fetches(daily_lines)
    return distinct_lines(
        daily_lines.join(latest, ["file_path", "fetched_at"], "left_semi"))


def latest_fetch_lines(daily_lines: DataFrame) -> DataFrame:
    return current_lines(daily_lines).select("file_path", "fetched_at", "line_no", "line")


def line_kinds(daily_lines: DataFrame) -> DataFrame:
    """Count the kinds of lines in each current file.

    n_header: lines starting ``,"Date``; n_data: other lines starting with
    a comma; n_short: data lines with fewer than 22 fields; n_other: the
    rest (titles, blank and notes lines).
    """
    line = F.col("line")
    data = is_data_line(line)
    header = is_header_line(line)
    short = data & (F.size(split_all(line)) < DATA_LINE_MIN_FIELDS)

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return (current_lines(daily_lines)
            .groupBy("file_path")
            .agg(F.max("fetched_at").alias("fetched_at"),
                 F.count(F.lit(1)).alias("n_lines"),
                 count_if(header).alias("n_header"),
                 count_if(data).alias("n_data"),
                 count_if(short).alias("n_short"),
                 count_if(~data & ~header).alias("n_other"))
            .select("file_path",
                    station_id_from_path(F.col("file_path")).alias("station_id"),
                    "fetched_at", "n_lines", "n_header", "n_data", "n_short", "n_other"))


def station_revision_diff(daily_lines: DataFrame) -> DataFrame:
    """Days whose data line changed between a file's previous and latest
    saved fetch (a side is null when the day is missing from it).

    Fetches are ranked per file on the distinct (file_path, fetched_at)
    pairs, which are few per file, so the window never sees the lines. The
    two fetches' lines then meet in one aggregation per (file, day): the
    line with the largest line_no on each side, picked by a conditional
    ``max_by``, so no outer join is needed.
    """
    lines = distinct_lines(daily_lines)
    by_file = Window.partitionBy("file_path")
    ranked = (lines.select("file_path", "fetched_at").distinct()
              .withColumn("rank", F.row_number().over(by_file.orderBy(F.desc("fetched_at"))))
              .withColumn("n_fetches", F.count(F.lit(1)).over(by_file))
              .filter((F.col("rank") <= 2) & (F.col("n_fetches") >= 2))
              .select("file_path", "fetched_at", "rank"))
    day = strip(F.get(split_all(F.col("line")), 1))

    def side(rank: int):
        on_side = F.col("rank") == rank
        return F.max_by(F.when(on_side, F.col("line")), F.when(on_side, F.col("line_no")))

    return (lines.filter(is_data_line(F.col("line")))
            .join(ranked, ["file_path", "fetched_at"])
            .withColumn("day", day)
            .groupBy("file_path", "day")
            .agg(side(2).alias("previous_line"), side(1).alias("current_line"))
            .filter(~F.col("previous_line").eqNullSafe(F.col("current_line"))))
