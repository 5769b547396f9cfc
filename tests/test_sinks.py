"""Writers and the incremental cleaning jobs: round trips, scoped
overwrites and restarts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from stationcast.plans import jobs
from stationcast.sources import tables

CHECKPOINT = datetime(2017, 3, 1, tzinfo=timezone.utc)


def test_report_lines_written_as_text(spark, sf_small):
    lines = rows_of_spark(jobs.report_sink(spark, sf_small))
    report = rows_of_spark(jobs.weather_report(spark, sf_small).select("line"))
    assert diff(lines, report) == ""


def test_scoring_job_writes_report_lines_and_rejects(spark, sf_small, scratch):
    from stationcast.plans import scoring as scoring_plan
    stations = jobs.station_scan(spark, sf_small)
    out, models = scoring_plan.run_scoring(jobs.all_observations(spark, sf_small),
                                           tables.score_requests(spark, sf_small), stations,
                                           scratch, jobs.ZONE)
    assert set(models) == {"temperature", "pressure", "humidity"}
    report = scoring_plan.read_report(spark, out)
    expected = jobs.weather_report(spark, sf_small)
    assert diff(rows_of_spark(report), rows_of_spark(expected)) == ""
    lines = spark.read.text(out.lines).select("value")
    assert diff(rows_of_spark(lines), rows_of_spark(report.select("line"))) == ""
    rejected = spark.read.parquet(out.rejected)
    assert diff(rows_of_spark(rejected),
                rows_of_spark(jobs.request_validation(spark, sf_small))) == ""


def test_extreme_readings_are_written_in_full(spark):
    from pyspark.sql import functions as F

    from stationcast.functions.formatting import rounded_text, shortest_decimal
    values = [1e25, -1.5e20, 1.2345678e7, 1e-20, -2.5e-7, 8.0, 0.0, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", shortest_decimal(F.col("x")), rounded_text(F.col("x"), 2)).collect()
    for value, text, rounded in rows:
        assert float(text) == value and "E" not in text and "." in text
        assert len(rounded.split(".")[1]) == 2 and abs(float(rounded) - value) <= 0.005
