"""Read the input tables with their declared schemas.

Reading with a declared schema (instead of inferring one) keeps types stable
across files and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationcast.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``{base_dir}/{name}.parquet``."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def station_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "station_list")


def fetch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fetch_log")


def daily_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_lines")


def obs_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "obs_archive")


def score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_requests")
