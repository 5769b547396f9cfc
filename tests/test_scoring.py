"""Request features, the condition rule and the report line."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from stationcast.functions.conditions import condition
from stationcast.operators import scoring
from stationcast.operators.regression import LinearModel
from stationcast.schemas import SCORE_REQUESTS, STATION_LIST
from stationcast.sources import stations as st

SYDNEY = "Australia/Sydney"


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def station_dim(spark):
    return st.station_scan(spark.createDataFrame([(1, "1 2124 Sydney -33.87 151.21 55")],
                                                 STATION_LIST))


def constant_models(t, p, h):
    zero = (0.0,) * 5
    return {"temperature": LinearModel("temperature", t, zero),
            "pressure": LinearModel("pressure", p, zero),
            "humidity": LinearModel("humidity", h, zero)}


def requests_frame(spark, rows):
    return spark.createDataFrame(rows, SCORE_REQUESTS)


def test_features_use_local_month_and_hour(spark):
    reqs = requests_frame(spark, [(1, 1, utc(2017, 1, 14, 0, 30), utc(2017, 1, 14, 0, 31))])
    r = scoring.request_features(reqs, station_dim(spark), SYDNEY).first()
    assert (r["month"], r["hour"], r["latitude"], r["longitude"], r["altitude"]) == \
        (1, 11, -33.87, 151.21, 55)


def test_features_do_not_depend_on_the_session_zone(spark):
    reqs = requests_frame(spark, [(1, 1, utc(2017, 1, 14, 0, 30), utc(2017, 1, 14, 0, 31))])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = scoring.request_features(reqs, station_dim(spark), SYDNEY).first()
        rep = scoring.weather_report(reqs, station_dim(spark), constant_models(9.3, 913.4, 79),
                                     SYDNEY).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r["month"], r["hour"]) == (1, 11)
    assert "|2017-01-14T00:30Z|" in rep["line"]


@pytest.mark.parametrize("t,h,hour,expected", [
    (7, 80, 12, "Snow"), (7, 80, 23, "Snow"), (7, 79.9, 12, "Sunny"), (7.001, 80, 12, "Rain"),
    (11, 70, 12, "Rain"), (11, 69.9, 12, "Sunny"), (11.001, 95, 12, "Sunny"),
    (30, 20, 6, "Rain"), (30, 20, 7, "Sunny"), (30, 20, 17, "Sunny"), (30, 20, 18, "Rain"),
    (5, 75, 12, "Sunny"), (17, 57, 11, "Sunny"), (11, 76, 2, "Rain"),
    (None, 50, 12, None), (20, None, 12, None),
])
def test_condition_rule(spark, t, h, hour, expected):
    as_float = (lambda v: None if v is None else float(v))
    df = spark.createDataFrame([(as_float(t), as_float(h), hour)], "t double, h double, hour int")
    got = df.select(condition(F.col("t"), F.col("h"), F.col("hour")).alias("c")).first()["c"]
    assert got == expected


def test_report_line_layout(spark):
    reqs = requests_frame(spark, [(7, 1, utc(2016, 10, 28, 13, 53, 41), utc(2016, 10, 28, 14))])
    rep = scoring.weather_report(reqs, station_dim(spark), constant_models(9.3, 913.4, 79),
                                 SYDNEY).first()
    assert rep["line"] == "Sydney|-33.87,151.21|2016-10-28T13:53Z|Rain|9.30|913.4|79"


@pytest.mark.parametrize("t,p,h,text", [
    (2.675, 1000.05, 56.5, "2.68|1000.1|57"),
    (-2.675, 999.95, 0.4, "-2.68|1000.0|0"),
    (20.0, 1013.0, 100.0, "20.00|1013.0|100"),
])
def test_readings_round_half_up(spark, t, p, h, text):
    reqs = requests_frame(spark, [(7, 1, utc(2016, 10, 28, 3, 0), utc(2016, 10, 28, 3, 1))])
    line = scoring.weather_report(reqs, station_dim(spark), constant_models(t, p, h),
                                  SYDNEY).first()["line"]
    assert line.endswith("|" + text)


def test_validation_and_copies(spark):
    reqs = requests_frame(spark, [
        (1, 1, utc(2017, 1, 1), utc(2017, 1, 1)), (1, 1, utc(2017, 1, 1), utc(2017, 1, 1)),
        (2, 1, None, utc(2017, 1, 1)), (3, 99, utc(2017, 1, 1), utc(2017, 1, 1)),
        (4, 99, None, utc(2017, 1, 1))])
    rejected = {r["request_id"]: r["reason"]
                for r in scoring.request_validation(reqs, station_dim(spark)).collect()}
    assert rejected == {2: "no_time", 3: "unknown_station", 4: "no_time"}
    report = scoring.weather_report(reqs, station_dim(spark), constant_models(20, 1000, 50),
                                    SYDNEY)
    assert [r["request_id"] for r in report.collect()] == [1]


def test_prediction_grid_has_288_rows_per_station(spark):
    grid = scoring.prediction_grid(station_dim(spark), constant_models(20, 1000, 50))
    assert grid.count() == 288
    assert grid.select("month", "hour").distinct().count() == 288
