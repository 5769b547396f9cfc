"""Declared schemas of the input tables and the measure definitions.

A measure is described as data: its name and the (hour, reading column)
pairs that one complete day yields. The cleaning, profiling and regression
operators all iterate over ``MEASURES`` instead of hard-coding a measure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STATION_LIST = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

FETCH_LOG = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("yyyymm", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
])

DAILY_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

OBS_ARCHIVE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "station_list": STATION_LIST,
    "fetch_log": FETCH_LOG,
    "daily_lines": DAILY_LINES,
    "obs_archive": OBS_ARCHIVE,
    "score_requests": SCORE_REQUESTS,
}

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("file_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
])

OBSERVATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("measure", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]

# Positions (zero-based) of the fields a data line must hold, and the
# typed reading columns parsed from them.
DATA_LINE_MIN_FIELDS = 22
DATE_FIELD = 1
READING_FIELDS = {
    "temp_min": 2,
    "temp_max": 3,
    "temp_9am": 10,
    "humidity_9am": 11,
    "pressure_9am": 15,
    "temp_3pm": 16,
    "humidity_3pm": 17,
    "pressure_3pm": 21,
}
READING_COLUMNS = list(READING_FIELDS)


@dataclass(frozen=True)
class Measure:
    """One measure: its name and the hour each reading column stands for."""

    name: str
    readings: tuple[tuple[int, str], ...]

    @property
    def columns(self) -> list[str]:
        return [column for _, column in self.readings]

    @property
    def hours(self) -> list[int]:
        return [hour for hour, _ in self.readings]


# The minimum temperature stands for 3 am and the maximum for noon; the
# other readings are taken at 9 am and 3 pm.
TEMPERATURE = Measure("temperature", ((3, "temp_min"), (12, "temp_max"),
                                      (9, "temp_9am"), (15, "temp_3pm")))
PRESSURE = Measure("pressure", ((9, "pressure_9am"), (15, "pressure_3pm")))
HUMIDITY = Measure("humidity", ((9, "humidity_9am"), (15, "humidity_3pm")))

MEASURES = (TEMPERATURE, PRESSURE, HUMIDITY)
MEASURE_BY_NAME = {m.name: m for m in MEASURES}

# Model features, in the order the regression sees them.
FEATURES = ("month", "hour", "latitude", "longitude", "altitude")
