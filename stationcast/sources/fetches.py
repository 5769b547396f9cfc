"""The source manifest and the fetch log.

The archive publishes one file per station and month. The manifest pairs
each station with each month of a range and derives the file's source
address and saved path; the fetch log records every attempt to download
one of them (200 saved, 404 no such file, other statuses failed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.timefns import month_start_utc

# Templates of a monthly file's source address and saved path; {ym} is the
# month as yyyyMM, {code} the station's file code and {id} its id.
DEFAULT_URL_TEMPLATE = "https://obs-archive.example/dwo/{ym}/text/DW{code}.{ym}.csv"
DEFAULT_PATH_TEMPLATE = "{id}/{ym}-{id}-{code}.csv"


def validate_month_range(start_month: int, start_year: int,
                         end_month: int, end_year: int) -> None:
    """Months must be 1-12, years 1900-2999, and the start not after the end."""
    for m in (start_month, end_month):
        if not 1 <= int(m) <= 12:
            raise ValueError(f"month {m} is not in 1..12")
    for y in (start_year, end_year):
        if not 1900 <= int(y) <= 2999:
            raise ValueError(f"year {y} is not in 1900..2999")
    if (int(start_year), int(start_month)) > (int(end_year), int(end_month)):
        raise ValueError("the month range starts after it ends")


def month_spine(start_month: int, start_year: int, end_month: int, end_year: int) -> Column:
    """An array column of every month in the range as ``yyyyMM``, both ends
    included. It is evaluated per row, so pairing it with a table is a
    generator on that table rather than a join."""
    validate_month_range(start_month, start_year, end_month, end_year)
    first = F.make_date(F.lit(int(start_year)), F.lit(int(start_month)), F.lit(1))
    last = F.make_date(F.lit(int(end_year)), F.lit(int(end_month)), F.lit(1))
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda d: F.date_format(d, "yyyyMM"))


def _fill(template: str) -> Column:
    """Render a template with {id}, {code} and {ym} from the row's columns."""
    parts: list[Column] = []
    rest = template
    names = {"{id}": F.col("station_id").cast("string"), "{code}": F.col("file_code"),
             "{ym}": F.col("yyyymm")}
    while rest:
        hits = [(rest.find(k), k) for k in names if rest.find(k) >= 0]
        if not hits:
            parts.append(F.lit(rest))
            break
        pos, key = min(hits)
        if pos:
            parts.append(F.lit(rest[:pos]))
        parts.append(names[key])
        rest = rest[pos + len(key):]
    return F.concat(*parts)


def source_manifest(stations: DataFrame, start: tuple[int, int] = (8, 2016),
                    end: tuple[int, int] = (7, 2017),
                    url_template: str = DEFAULT_URL_TEMPLATE,
                    path_template: str = DEFAULT_PATH_TEMPLATE) -> DataFrame:
    """One row per station and month of the range (month, year pairs), with
    the file's source address and saved path."""
    months = month_spine(start[0], start[1], end[0], end[1])
    return (stations
            .select("station_id", "file_code", F.explode(months).alias("yyyymm"))
            .select("station_id", "yyyymm",
                    _fill(url_template).alias("url"),
                    _fill(path_template).alias("file_path")))


def fetch_plan(manifest: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Manifest files that no fetch has saved yet, with the number of
    attempts so far and the status of the latest one (ties broken by the
    larger fetch_id). A 404 does not make a file done."""
    per_file = (fetch_log.groupBy("file_path")
                .agg(F.count(F.lit(1)).cast("int").alias("attempts"),
                     F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
                     F.max((F.col("status") == 200).cast("int")).alias("saved")))
    return (manifest.join(per_file, "file_path", "left")
            .filter(F.coalesce(F.col("saved"), F.lit(0)) == 0)
            .select("station_id", "yyyymm", "url", "file_path",
                    F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
                    "last_status"))


def fetch_summary(fetch_log: DataFrame) -> DataFrame:
    """Per station: attempts, outcomes, distinct saved files, first and last
    saved month, and the latest attempt."""
    ok = F.col("status") == 200
    # Months compare as numbers, so min/max stay fixed-width hash aggregates.
    month = F.when(ok, F.col("yyyymm").try_cast("int"))
    as_text = lambda c: F.lpad(c.cast("string"), 6, "0")
    return (fetch_log.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_attempts"),
                 F.count(F.when(ok, 1)).alias("n_ok"),
                 F.count(F.when(F.col("status") == 404, 1)).alias("n_missing"),
                 F.count(F.when(~F.col("status").isin(200, 404), 1)).alias("n_failed"),
                 F.count_distinct(F.when(ok, F.col("file_path"))).alias("n_files"),
                 F.min(month).alias("first_month"),
                 F.max(month).alias("last_month"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .withColumn("first_month", as_text(F.col("first_month")))
            .withColumn("last_month", as_text(F.col("last_month"))))


def stale_files(fetch_log: DataFrame) -> DataFrame:
    """Saved files whose latest saved copy was fetched before their month
    ended (partial files), with the number of attempts made after the month
    ended."""
    month_end = month_start_utc(F.col("yyyymm"), months_ahead=1)
    # station_id and yyyymm are functions of file_path; grouping on them
    # carries them without string aggregation buffers.
    per_file = (fetch_log.withColumn("month_end", month_end)
                .groupBy("file_path", "station_id", "yyyymm")
                .agg(F.max("month_end").alias("month_end"),
                     F.max(F.when(F.col("status") == 200, F.col("fetched_at")))
                     .alias("last_fetched_at"),
                     F.count(F.when(F.col("fetched_at") >= F.col("month_end"), 1))
                     .alias("attempts_after")))
    return (per_file.filter(F.col("last_fetched_at") < F.col("month_end"))
            .select("station_id", "yyyymm", "file_path", "last_fetched_at", "month_end",
                    "attempts_after"))


def fetch_latency(fetch_log: DataFrame) -> DataFrame:
    """How long each file took to arrive complete.

    One row per file in the log: the first saved fetch at or after the
    month's end (the first complete copy), its delay in hours after the
    month's end, the failed attempts after the month's end that came before
    it, and the partial copies saved during the month. A file never saved
    complete has null time and delay.
    """
    rows = fetch_log.withColumn("month_end", month_start_utc(F.col("yyyymm"), months_ahead=1))
    after = F.col("fetched_at") >= F.col("month_end")
    ok = F.col("status") == 200
    firsts = (rows.groupBy("file_path")
              .agg(F.min(F.when(ok & after, F.col("fetched_at"))).alias("first_complete_at")))
    before_first = (F.col("first_complete_at").isNull()
                    | (F.col("fetched_at") < F.col("first_complete_at")))
    per_file = (rows.join(firsts, "file_path")
                .groupBy("file_path", "station_id", "yyyymm")
                .agg(F.max("month_end").alias("month_end"),
                     F.max("first_complete_at").alias("first_complete_at"),
                     F.count(F.when(~ok & after & before_first, 1)).alias("failed_before"),
                     F.count(F.when(ok & ~after, 1)).alias("partial_copies")))
    hours = (F.unix_micros("first_complete_at") - F.unix_micros("month_end")) / F.lit(3.6e9)
    return per_file.select("station_id", "yyyymm", "file_path", "month_end", "first_complete_at",
                           hours.alias("latency_hours"), "failed_before", "partial_copies")


def fetch_retry_plan(fetch_log: DataFrame, window_days: int = 365, revisit_days: int = 30) -> DataFrame:
    """Files to fetch again, with the time of the next fetch.

    A file is listed while its latest saved copy is at most ``window_days``
    older than the log's last entry, and that copy is either partial (saved
    before its month ended) or a revision of an earlier complete copy. Partial
    files are due after the usual delay of their station's files: the median
    time from a month's end to the first complete copy (that of all files for a
    station without one, null if there is none). Revised files are due
    ``revisit_days`` after their latest copy. ``n_failed`` counts the failed
    attempts since that copy.
    """
    rows = fetch_log.withColumn("month_end", month_start_utc(F.col("yyyymm"), months_ahead=1))
    saved = rows.filter("status = 200")
    complete_at = F.when(F.col("fetched_at") >= F.col("month_end"), F.col("fetched_at"))
    files = (saved.groupBy("file_path", "station_id", "yyyymm")
             .agg(F.max("month_end").alias("month_end"), F.max("fetched_at").alias("last_fetched_at"),
                  F.min(complete_at).alias("first_complete_at"))
             .withColumn("delay", F.unix_micros("first_complete_at") - F.unix_micros("month_end")))
    median = F.expr("CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY delay) AS BIGINT)")
    by_station = files.groupBy("station_id").agg(median.alias("usual_delay"))
    overall = files.select(median.alias("delay")).scalar()
    now = fetch_log.select(F.max("fetched_at").alias("now")).scalar()
    reason = (F.when(F.col("last_fetched_at") < F.col("month_end"), "partial")
              .when(F.col("first_complete_at") < F.col("last_fetched_at"), "revised"))
    due = (files.withColumn("reason", reason).filter(F.col("reason").isNotNull())
           .filter(F.unix_micros("last_fetched_at") >= F.unix_micros(now) - window_days * 86_400_000_000))
    failed = (rows.filter("status <> 200").select("file_path", "fetched_at")
              .join(due.select("file_path", "last_fetched_at"), "file_path")
              .filter("fetched_at > last_fetched_at")
              .groupBy("file_path").agg(F.count(F.lit(1)).alias("n_failed")))
    next_at = (F.when(F.col("reason") == "partial",
                      F.unix_micros("month_end") + F.coalesce("usual_delay", overall))
               .otherwise(F.unix_micros("last_fetched_at") + revisit_days * 86_400_000_000))
    return (due.join(by_station, "station_id", "left").join(failed, "file_path", "left")
            .select("station_id", "yyyymm", "file_path", "reason", "last_fetched_at",
                    F.timestamp_micros(next_at).alias("next_fetch_at"),
                    F.coalesce("n_failed", F.lit(0)).alias("n_failed")))
