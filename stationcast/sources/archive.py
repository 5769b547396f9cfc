"""The archive of cleaned observations in the interchange layout.

Each measure and station has a folder ``{measure}/{station_id}/`` of
headerless comma-separated lines ``month,hour,latitude,longitude,altitude,
value``, all six written as decimals. Identical lines are legitimate (same
month, hour, place and value on different days) and are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.parsing import decimal_or_null, finite, integer_or_null, strip
from stationcast.session import folders_listed_together

ARCHIVE_FIELDS = ("month", "hour", "latitude", "longitude", "altitude", "value")


def parse_archive_lines(archive: DataFrame) -> DataFrame:
    """Split each line and classify it: ``reason`` is null for a valid line,
    else 'empty', 'fields' (not exactly six fields) or 'number'."""
    parts = F.split(F.col("line"), ",", -1)
    segments = F.split(F.col("file_path"), "/", -1)
    parsed = (archive.select(
        "file_path", "line_no", "line",
        F.size(parts).alias("n_fields"),
        F.get(segments, 0).alias("measure"),
        integer_or_null(F.get(segments, 1), "bigint").alias("station_id"),
        *[decimal_or_null(F.get(parts, i)).alias(name) for i, name in enumerate(ARCHIVE_FIELDS)])
        .select("file_path", "line_no", "line", "n_fields", "measure", "station_id",
                *[finite(F.col(name)).alias(name) for name in ARCHIVE_FIELDS]))
    all_numbers = F.lit(True)
    for name in ARCHIVE_FIELDS:
        all_numbers = all_numbers & F.col(name).isNotNull()
    reason = (F.when(strip(F.col("line")) == "", "empty")
              .when(F.col("n_fields") != len(ARCHIVE_FIELDS), "fields")
              .when(~all_numbers, "number"))
    return parsed.select("file_path", "line_no", "line", "measure", "station_id",
                         *ARCHIVE_FIELDS, reason.alias("reason"))


def observation_scan(archive: DataFrame) -> DataFrame:
    """Valid archive lines as (measure, station_id, month, hour, latitude,
    longitude, altitude, value), all doubles."""
    return (parse_archive_lines(archive)
            .filter(F.col("reason").isNull())
            .select("measure", "station_id", *ARCHIVE_FIELDS))


def archive_quarantine(archive: DataFrame) -> DataFrame:
    return (parse_archive_lines(archive)
            .filter(F.col("reason").isNotNull())
            .select("file_path", "line_no", "line", "reason"))


def read_observation_folders(spark, path: str) -> DataFrame:
    """Read a folder tree written by ``write_observation_folders`` back as
    rows of the archive layout, with measure and station from the folders."""
    with folders_listed_together(spark):
        text = spark.read.text(path)
    text = text.select(
        F.col("value").alias("line"),
        F.col("measure"), F.col("station_id").cast("bigint").alias("station_id"))
    parts = F.split(F.col("line"), ",", -1)
    return (text.select("measure", "station_id",
                        *[decimal_or_null(F.get(parts, i)).alias(name)
                          for i, name in enumerate(ARCHIVE_FIELDS)])
            .select("measure", "station_id", *[finite(F.col(n)).alias(n) for n in ARCHIVE_FIELDS]))


def archive_profile(observations: DataFrame) -> DataFrame:
    """Per measure: rows, distinct stations, value range and mean."""
    return (observations.groupBy("measure")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("station_id").alias("n_stations"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"),
                 F.avg("value").alias("mean_value")))
