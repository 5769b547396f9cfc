"""Month ranges, the source manifest and the fetch-log views."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from stationcast.schemas import FETCH_LOG, STATION_LIST
from stationcast.sources import fetches, outages, stations as st


def months(spark, *args):
    return spark.range(1).select(F.explode(fetches.month_spine(*args)).alias("m")) \
        .orderBy("m").collect()


@pytest.mark.parametrize("args", [(15, 2016, 4, 2017), (4, 2016, 13, 2016), (4, 99999, 5, 2016),
                                  (4, 2017, 9, 2016), (0, 2016, 1, 2016)])
def test_bad_ranges_are_rejected(args):
    with pytest.raises(ValueError):
        fetches.validate_month_range(*args)


def test_month_spine_counts(spark):
    assert [r["m"] for r in months(spark, 10, 2016, 3, 2017)] == [
        "201610", "201611", "201612", "201701", "201702", "201703"]
    assert len(months(spark, 2, 2020, 5, 2020)) == 4
    assert len(months(spark, 8, 2016, 7, 2017)) == 12


def test_manifest_paths(spark):
    rows = [(i, f"{1000 + i} {2120 + i:04d} S{i} -33.{i} 151.{i} {i}") for i in range(10)]
    rows.append((10, "999 2124 Demo -33.87 151.21 55"))
    stations = st.station_scan(spark.createDataFrame(rows, STATION_LIST))
    manifest = fetches.source_manifest(stations, (8, 2016), (7, 2017))
    assert manifest.count() == 11 * 12
    r = manifest.filter("station_id = 999 AND yyyymm = '201701'").first()
    assert r["file_path"] == "999/201701-999-2124.csv"
    assert r["url"] == "https://obs-archive.example/dwo/201701/text/DW2124.201701.csv"


def test_fetch_plan_and_stale_files(spark):
    def t(*a):
        return datetime(*a, tzinfo=timezone.utc)
    stations = st.station_scan(spark.createDataFrame(
        [(1, "7 0042 Demo -33.87 151.21 55")], STATION_LIST))
    manifest = fetches.source_manifest(stations, (1, 2017), (3, 2017))
    log = spark.createDataFrame([
        # January: failed, then saved during the month, then failed after it.
        (1, 7, "201701", "u", "7/201701-7-0042.csv", t(2017, 1, 20), 503),
        (2, 7, "201701", "u", "7/201701-7-0042.csv", t(2017, 1, 25), 200),
        (3, 7, "201701", "u", "7/201701-7-0042.csv", t(2017, 2, 3), 503),
        # February: missing twice, the later attempt is the last status.
        (4, 7, "201702", "u", "7/201702-7-0042.csv", t(2017, 3, 2), 503),
        (5, 7, "201702", "u", "7/201702-7-0042.csv", t(2017, 3, 2), 404),
    ], FETCH_LOG)
    plan = {r["yyyymm"]: (r["attempts"], r["last_status"])
            for r in fetches.fetch_plan(manifest, log).collect()}
    assert plan == {"201702": (2, 404), "201703": (0, None)}
    stale = fetches.stale_files(log).collect()
    assert [(r["yyyymm"], r["attempts_after"]) for r in stale] == [("201701", 1)]
    assert stale[0]["month_end"] == datetime(2017, 2, 1)
    latency = {r["yyyymm"]: r for r in fetches.fetch_latency(log).collect()}
    assert latency["201701"]["first_complete_at"] is None
    assert latency["201701"]["failed_before"] == 1
    assert latency["201701"]["partial_copies"] == 1


def test_retry_plan(spark):
    def t(*a):
        return datetime(*a, tzinfo=timezone.utc)
    log = spark.createDataFrame([
        # Complete four days after the month's end, revised once, one failure since.
        (1, 7, "201701", "u", "a", t(2017, 2, 5), 200),
        (2, 7, "201701", "u", "a", t(2017, 3, 1), 200),
        (3, 7, "201701", "u", "a", t(2017, 3, 9), 503),
        # Saved during the month only.
        (4, 7, "201703", "u", "b", t(2017, 3, 20), 200),
        # A station without a complete file takes the delay of all files.
        (5, 8, "201703", "u", "c", t(2017, 3, 21), 200),
        # Complete at once, and a partial file too old to matter.
        (6, 9, "201702", "u", "d", t(2017, 3, 3), 200),
        (7, 9, "201501", "u", "e", t(2015, 1, 9), 200),
    ], FETCH_LOG)
    plan = {r["file_path"]: (r["reason"], r["next_fetch_at"], r["n_failed"])
            for r in fetches.fetch_retry_plan(log).collect()}
    assert plan == {"a": ("revised", datetime(2017, 3, 31), 1),
                    "b": ("partial", datetime(2017, 4, 5), 0),
                    "c": ("partial", datetime(2017, 4, 3), 0)}


@pytest.mark.parametrize("seed", range(4))
def test_outages_match_one_pass_over_the_log(spark, seed):
    draw, at, rows = random.Random(seed), datetime(2017, 1, 1, tzinfo=timezone.utc), []
    for i in range(160):
        at += timedelta(minutes=draw.choice((0, 1, 30, 60, 61, 1500, 5000)))
        status = draw.choice((200, 404, 503, 503, 500) if i % 40 < 20 else (503,))
        station = draw.randint(1, 4)
        rows.append((1000 - i if i % 7 else i, station, "201701", "u", f"{station}/{draw.randint(1, 3)}", at, status))
    found = [tuple(r) for r in outages.fetch_outages(spark.createDataFrame(rows, FETCH_LOG).repartition(5)).collect()]
    ordered = sorted(rows, key=lambda r: (r[5], r[0]))
    runs, before = [], None
    for row in ordered:
        if row[6] not in (200, 404):
            if before is None or before[6] in (200, 404) or row[5] - before[5] > timedelta(minutes=60):
                runs.append([])
            runs[-1].append(row)
        before = row
    expected = []
    for run in runs:
        after = ordered[ordered.index(run[-1]) + 1:]
        files = {r[4] for r in run}
        saved = {r[4] for r in after if r[6] == 200}
        answered = next((r[5] for r in after if r[6] in (200, 404)), None)
        expected.append((run[0][0], *(t and t.replace(tzinfo=None) for t in (run[0][5], run[-1][5], answered)),
                         len(run), len(files), len({r[1] for r in run}), len(files - saved)))
    assert sorted(found) == sorted(expected)
