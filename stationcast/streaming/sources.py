"""Streaming readers for tables that grow by new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationcast.schemas import TABLE_SCHEMAS
from stationcast.sources.tables import table_path


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store the session reads."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(context._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table from ``folder``.

    Where ``{name}.parquet`` is a folder of part files, those are picked up as
    they appear; else files named ``{name}.parquet`` or ``{name}-*.parquet``
    are. ``files_per_trigger`` bounds the files per micro-batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    parts = table_path(folder, name)
    if _is_folder(spark, parts):
        return reader.parquet(parts)
    return reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(folder)
