"""Clean the current raw lines into long observation rows.

The steps, each usable on its own:

1. ``data_line_filter``  - keep lines starting with a comma, except headers.
2. ``split_fields``      - split on every comma; drop lines under 22 fields.
3. ``daily_readings``    - typed date, month and the eight used readings.
4. ``complete_day_filter`` - a day counts for a measure only when its month
   is valid (>= 1) and every reading of that measure parsed. One bad reading
   drops the day for that measure only.
5. ``unpivot_observations`` - one row per (measure, hour) reading.

``all_observations`` runs them as one narrow plan over one scan: the lines
are parsed once, joined to the (broadcast) station dimension once, and a
single generator emits the rows of all three measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.parsing import (date_of_text, decimal_or_null, finite,
                                           is_data_line, month_of_date_text, split_all,
                                           station_id_from_path)
from stationcast.schemas import (DATA_LINE_MIN_FIELDS, DATE_FIELD, MEASURES,
                                 OBSERVATION_COLUMNS, READING_COLUMNS, READING_FIELDS, Measure)
from stationcast.sources.raw_lines import current_lines


def data_line_filter(lines: DataFrame) -> DataFrame:
    """Keep data lines; the test is on the raw text (a leading space fails)."""
    return lines.filter(is_data_line(F.col("line")))


def split_fields(lines: DataFrame) -> DataFrame:
    """Split each data line into ``fields``; lines under 22 fields drop out.
    Wider lines are kept whole and fields are not trimmed."""
    return (data_line_filter(lines)
            .withColumn("fields", split_all(F.col("line")))
            .filter(F.size("fields") >= DATA_LINE_MIN_FIELDS))


def readings_from_fields(split: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed columns from ``fields``: station_id, obs_date, month and the
    reading columns of ``READING_FIELDS``."""
    fields = F.col("fields")
    date_text = F.get(fields, DATE_FIELD)
    cols = [F.col(c) for c in (keep or [])] + [
        station_id_from_path(F.col("file_path")).alias("station_id"),
        date_of_text(date_text).alias("obs_date"),
        month_of_date_text(date_text).alias("month"),
    ] + [decimal_or_null(F.get(fields, idx)).alias(name)
         for name, idx in READING_FIELDS.items()]
    return split.select(*cols).transform(finite_readings)


def finite_readings(df: DataFrame) -> DataFrame:
    """Null the readings that overflowed to an infinity (a separate
    projection, so each field is parsed once)."""
    return df.select(*[finite(F.col(c)).alias(c) if c in READING_FIELDS else F.col(c)
                       for c in df.columns])


def daily_readings(lines: DataFrame) -> DataFrame:
    """Parse the date, month and the eight used readings of each data line."""
    return readings_from_fields(split_fields(lines), keep=["file_path", "line_no"]).select(
        "station_id", "file_path", "line_no", "obs_date", "month", *READING_COLUMNS)


def is_complete(measure: Measure):
    """True when the month is valid and all of the measure's readings parsed."""
    cond = F.col("month").isNotNull() & (F.col("month") >= 1)
    for column in measure.columns:
        cond = cond & F.col(column).isNotNull()
    return cond


def complete_day_filter(readings: DataFrame) -> DataFrame:
    """One row per (line, measure) the line is complete for."""
    flags = F.array(*[F.when(is_complete(m), F.lit(m.name)) for m in MEASURES])
    return (readings.select("file_path", "line_no",
                            F.explode(F.array_compact(flags)).alias("measure")))


def _reading_structs(measures=MEASURES):
    """One struct per (measure, hour) reading, flagged with the completeness
    of its measure on that line."""
    structs = []
    for m in measures:
        complete = is_complete(m)
        for hour, column in m.readings:
            structs.append(F.struct(
                F.lit(m.name).alias("measure"),
                F.lit(hour).alias("hour"),
                F.col(column).alias("value"),
                complete.alias("complete")))
    return F.array(*structs)


def unpivot_observations(enriched: DataFrame, measures=MEASURES,
                         keep: list[str] | None = None) -> DataFrame:
    """Unpivot complete readings of ``enriched`` (readings joined to stations)
    into observation rows. Identical rows from different lines all stay."""
    keep = keep or []
    return (enriched
            .select(*keep, "station_id", "obs_date", "month", "latitude", "longitude",
                    "altitude", F.inline(_reading_structs(measures)))
            .filter(F.col("complete"))
            .select(*keep, *OBSERVATION_COLUMNS))


def enrich_with_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner many-to-one join on station_id: lines of unknown stations drop
    out. Mark ``stations`` with ``broadcast_if_small`` to broadcast it; the
    hint carries through the projection here."""
    dim = stations.select("station_id", "name", "latitude", "longitude", "altitude")
    return readings.join(dim, "station_id")


def station_enrich(lines: DataFrame, stations: DataFrame) -> DataFrame:
    return (enrich_with_stations(daily_readings(lines), stations)
            .select("file_path", "line_no", "station_id", "obs_date", "name",
                    "latitude", "longitude", "altitude"))


def observations_from_current(current: DataFrame, stations: DataFrame, measures=MEASURES,
                              keep: list[str] | None = None) -> DataFrame:
    """Observations from already-current lines (one fetch per file)."""
    keep = keep or []
    readings = readings_from_fields(split_fields(current), keep=keep)
    return unpivot_observations(enrich_with_stations(readings, stations), measures, keep)


def all_observations(daily_lines: DataFrame, stations: DataFrame, measures=MEASURES,
                     keep: list[str] | None = None) -> DataFrame:
    """Clean and unpivot every current data line into the long observation
    table (station_id, obs_date, measure, month, hour, latitude, longitude,
    altitude, value). ``keep`` carries extra line columns (e.g. file_path)."""
    return observations_from_current(current_lines(daily_lines), stations, measures, keep)


def measure_observations(daily_lines: DataFrame, stations: DataFrame, name: str) -> DataFrame:
    """Observations of one measure only; the other readings are not unpivoted."""
    measure = [m for m in MEASURES if m.name == name]
    return all_observations(daily_lines, stations, measures=measure)


def classify_lines(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Parse every current line once and attach station geography (left
    join) and ``reason``: null for a line that yields observations, else the
    first of not_data, short, unknown_station, bad_month, incomplete.

    Observations (``unpivot_observations`` on the rows without a reason)
    and the quarantine (the rows with one) can both be taken from this one
    frame, so a job that writes both reads and shuffles the lines once.
    """
    fields = F.col("fields")
    date_text = F.get(fields, DATE_FIELD)
    typed = (current
             .withColumn("fields", split_all(F.col("line")))
             .select("file_path", "line_no", "line",
                     is_data_line(F.col("line")).alias("data"),
                     (F.size(fields) >= DATA_LINE_MIN_FIELDS).alias("wide"),
                     station_id_from_path(F.col("file_path")).alias("station_id"),
                     date_of_text(date_text).alias("obs_date"),
                     month_of_date_text(date_text).alias("month"),
                     *[decimal_or_null(F.get(fields, idx)).alias(name)
                       for name, idx in READING_FIELDS.items()])
             .transform(finite_readings)
             .join(stations.select("station_id", "latitude", "longitude", "altitude"),
                   "station_id", "left"))
    any_complete = F.lit(False)
    for m in MEASURES:
        any_complete = any_complete | is_complete(m)
    reason = (F.when(~F.col("data"), "not_data")
              .when(~F.col("wide"), "short")
              .when(F.col("latitude").isNull(), "unknown_station")
              .when(F.col("month").isNull() | (F.col("month") < 1), "bad_month")
              .when(~any_complete, "incomplete"))
    return typed.withColumn("reason", reason)


def line_quarantine(daily_lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Every current line that yields no observation, with the first reason:
    not_data, short, unknown_station, bad_month, incomplete."""
    return (classify_lines(current_lines(daily_lines), stations)
            .filter(F.col("reason").isNotNull())
            .select("file_path", "line_no", "line", "reason"))
