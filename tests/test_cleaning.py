"""Cleaning of raw lines and the station list, on small hand-made rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from stationcast.operators import observations as ob
from stationcast.schemas import DAILY_LINES, STATION_LIST
from stationcast.sources import raw_lines, stations as st

CLEAN = ",2020-03-7,8.5,21.0,0,,,NW,30,13:05,12.5,71,,N,Calm,1016.4,19.5,48,,W,11,1013.9"
T0 = datetime(2020, 4, 3, 10, 0, 0)


def with_field(line: str, index: int, value: str) -> str:
    fields = line.split(",")
    fields[index] = value
    return ",".join(fields)


# (description, line, expected temperature, pressure, humidity rows)
VARIANTS = [
    ("clean", CLEAN, 4, 2, 2),
    ("title", "Daily observations at Sydney", 0, 0, 0),
    ("empty", "", 0, 0, 0),
    ("header", ',"Date","Min temp"' + "," * 20, 0, 0, 0),
    ("cut to 21 fields", ",".join(CLEAN.split(",")[:21]), 0, 0, 0),
    ("23rd field", CLEAN + ",QC", 4, 2, 2),
    ("spaces around field 2", with_field(CLEAN, 2, "  8.5 "), 4, 2, 2),
    ("field 3 blank", with_field(CLEAN, 3, ""), 0, 2, 2),
    ("field 21 blank", with_field(CLEAN, 21, ""), 4, 0, 2),
    ("field 17 n/a", with_field(CLEAN, 17, "n/a"), 4, 2, 0),
    ("date unknown", with_field(CLEAN, 1, "unknown"), 0, 0, 0),
    ("month 00", with_field(CLEAN, 1, "2020-00-07"), 0, 0, 0),
    ("month 13", with_field(CLEAN, 1, "2020-13-07"), 4, 2, 2),
    ("field 2 NaN", with_field(CLEAN, 2, "NaN"), 0, 2, 2),
    ("field 2 Infinity", with_field(CLEAN, 2, "Infinity"), 0, 2, 2),
    ("field 15 with a type letter", with_field(CLEAN, 15, "1016.4d"), 4, 0, 2),
    ("leading space", " " + CLEAN, 0, 0, 0),
]

STATIONS_TEXT = [
    (1, "1 2124 Sydney -33.87 151.21 55"),
]


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, DAILY_LINES)


def stations_frame(spark, rows=STATIONS_TEXT):
    return st.station_scan(spark.createDataFrame(rows, STATION_LIST))


@pytest.mark.parametrize("desc,line,n_t,n_p,n_h", VARIANTS, ids=[v[0] for v in VARIANTS])
def test_rows_per_measure(spark, desc, line, n_t, n_p, n_h):
    lines = lines_frame(spark, [("1/202003-1-2124.csv", T0, 5, line)])
    obs = ob.all_observations(lines, stations_frame(spark))
    counts = {r["measure"]: r["count"] for r in obs.groupBy("measure").count().collect()}
    assert (counts.get("temperature", 0), counts.get("pressure", 0),
            counts.get("humidity", 0)) == (n_t, n_p, n_h)


def test_clean_line_values(spark):
    lines = lines_frame(spark, [("1/202003-1-2124.csv", T0, 5, CLEAN)])
    rows = ob.all_observations(lines, stations_frame(spark)).collect()
    got = sorted((r["measure"], r["hour"], r["value"]) for r in rows)
    assert got == sorted([("temperature", 3, 8.5), ("temperature", 12, 21.0),
                          ("temperature", 9, 12.5), ("temperature", 15, 19.5),
                          ("pressure", 9, 1016.4), ("pressure", 15, 1013.9),
                          ("humidity", 9, 71.0), ("humidity", 15, 48.0)])
    r = rows[0]
    assert (r["station_id"], str(r["obs_date"]), r["month"], r["latitude"], r["longitude"],
            r["altitude"]) == (1, "2020-03-07", 3, -33.87, 151.21, 55)


def test_identical_observations_are_kept(spark):
    other_day = with_field(CLEAN, 1, "2020-03-08")
    lines = lines_frame(spark, [("1/202003-1-2124.csv", T0, 5, CLEAN),
                                ("1/202003-1-2124.csv", T0, 6, other_day)])
    obs = ob.all_observations(lines, stations_frame(spark))
    assert obs.count() == 16
    assert obs.drop("obs_date").distinct().count() == 8


def test_only_the_latest_fetch_counts_and_copies_count_once(spark):
    t1, t2 = T0, datetime(2020, 4, 20, 8, 0, 0)
    revised = with_field(CLEAN, 2, "9.5")
    rows = [("1/202003-1-2124.csv", t1, 5, CLEAN), ("1/202003-1-2124.csv", t1, 6, CLEAN),
            ("1/202003-1-2124.csv", t2, 5, revised), ("1/202003-1-2124.csv", t2, 5, revised)]
    current = raw_lines.current_lines(lines_frame(spark, rows)).collect()
    assert [(r["fetched_at"], r["line_no"]) for r in current] == [(t2, 5)]
    obs = ob.all_observations(lines_frame(spark, rows), stations_frame(spark))
    mins = [r["value"] for r in obs.filter("hour = 3").collect()]
    assert mins == [9.5]


def test_unknown_station_lines_drop_and_are_quarantined(spark):
    rows = [("77/202003-77-0001.csv", T0, 5, CLEAN), ("1/202003-1-2124.csv", T0, 0, "Title"),
            ("1/202003-1-2124.csv", T0, 1, ",".join(CLEAN.split(",")[:21])),
            ("1/202003-1-2124.csv", T0, 2, with_field(CLEAN, 1, "2020-00-01")),
            ("1/202003-1-2124.csv", T0, 3, with_field(with_field(CLEAN, 3, ""), 21, "")
             .replace(",71,", ",,")),
            ("1/202003-1-2124.csv", T0, 4, CLEAN)]
    lines = lines_frame(spark, rows)
    stations = stations_frame(spark)
    assert ob.all_observations(lines, stations).filter("station_id = 77").count() == 0
    q = {(r["file_path"][:2], r["line_no"]): r["reason"]
         for r in ob.line_quarantine(lines, stations).collect()}
    assert q == {("77", 5): "unknown_station", ("1/", 0): "not_data", ("1/", 1): "short",
                 ("1/", 2): "bad_month", ("1/", 3): "incomplete"}


def test_station_list_parsing(spark):
    # Made-up station lines covering the dirty cases of the list.
    rows = [
        (1, "1 2124 Sydney -33.87 151.21 55"),
        (2, "   "),
        (3, "# comment 1 2 3 4 5"),
        (4, "  2   0412   Harbour_view-Ñ   -33.80   151.1   40   NSW  "),
        (5, "3 1111 NoAltitude -30.1 150.2"),
        (6, "4 2222 BadLat S19.6 150.2 10"),
        (7, "1 2124 Sydney -33.88 151.21 56"),
    ]
    df = spark.createDataFrame(rows, STATION_LIST)
    got = {r["station_id"]: tuple(r)[1:] for r in st.station_scan(df).collect()}
    assert got == {1: ("2124", "Sydney", -33.88, 151.21, 56),
                   2: ("0412", "Harbour_view-Ñ", -33.8, 151.1, 40)}
    reasons = {r["line_no"]: r["reason"] for r in st.station_quarantine(df).collect()}
    assert reasons == {1: "superseded", 2: "blank", 3: "comment", 5: "malformed",
                       6: "malformed"}


def test_split_fields_keeps_empty_and_wide(spark):
    rows = [("1/202003-1-2124.csv", T0, 1, CLEAN + ","), ("1/202003-1-2124.csv", T0, 2, CLEAN)]
    got = {r["line_no"]: r["fields"] for r in ob.split_fields(lines_frame(spark, rows)).collect()}
    assert len(got[1]) == 23 and got[1][-1] == ""
    assert len(got[2]) == 22


def test_revision_diff_lists_changed_days(spark):
    t1, t2, t3 = T0, datetime(2020, 4, 9), datetime(2020, 5, 1)
    d7, d8 = CLEAN, with_field(CLEAN, 1, "2020-03-8")
    rows = [("1/f.csv", t1, 5, "stale"),
            ("1/f.csv", t2, 5, d7), ("1/f.csv", t2, 6, d8),
            ("1/f.csv", t3, 5, d7), ("1/f.csv", t3, 6, with_field(d8, 2, "1.0")),
            ("1/f.csv", t3, 7, with_field(CLEAN, 1, "2020-03-9")),
            ("1/g.csv", t1, 5, d7)]
    got = {(r["day"], r["previous_line"] is None, r["current_line"] is None)
           for r in raw_lines.station_revision_diff(lines_frame(spark, rows)).collect()}
    assert got == {("2020-03-8", False, False), ("2020-03-9", True, False)}


def test_station_relocations(spark):
    # Made-up list: station 1 moved about 1.1 km and 1 m, station 2 listed once.
    rows = [(1, "1 2124 Sydney -33.87 151.21 55"), (2, "2 0001 Other -30.0 150.0 10"),
            (3, "# note"), (4, "1 2124 Sydney -33.88 151.21 56")]
    got = st.station_relocations(spark.createDataFrame(rows, STATION_LIST)).collect()
    assert [(r["station_id"], r["n_versions"], r["max_altitude_change"]) for r in got] == \
        [(1, 2, 1)]
    assert got[0]["max_move_km"] == pytest.approx(1.112, abs=0.002)
