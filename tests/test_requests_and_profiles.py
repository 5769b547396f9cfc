"""Stand-in request draws and the approximate profiles, checked by their
laws against exact computations."""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from stationcast.operators import profiles, requests, running_profiles, scoring
from stationcast.plans import jobs

AS_OF = datetime(2017, 8, 1, tzinfo=timezone.utc)


def test_request_table_law(spark, sf_mid):
    stations = jobs.station_scan(spark, sf_mid)
    n = 1_000_000
    drawn = requests.request_table(stations, n, 11, AS_OF).cache()
    try:
        assert drawn.count() == n
        assert drawn.select("request_id").distinct().count() == n
        n_st = stations.count()
        expected = n / n_st
        sd = math.sqrt(n * (1 / n_st) * (1 - 1 / n_st))
        counts = [r["count"] for r in drawn.groupBy("station_id").count().collect()]
        assert len(counts) == n_st
        assert all(abs(c - expected) <= 5 * sd for c in counts)
        lo = datetime(2016, 8, 1, tzinfo=timezone.utc).timestamp()
        hi = AS_OF.timestamp()
        r = drawn.agg(F.avg(F.unix_micros("ts") / 1e6).alias("m"),
                      F.min(F.unix_micros("ts") / 1e6).alias("lo"),
                      F.max(F.unix_micros("ts") / 1e6).alias("hi")).first()
        assert abs(r["m"] - (lo + hi) / 2) <= 2 * 86400
        assert lo <= r["lo"] and r["hi"] <= hi
    finally:
        drawn.unpersist()


def test_request_table_is_reproducible(spark, sf_mid):
    stations = jobs.station_scan(spark, sf_mid)
    a = requests.request_table(stations, 500, 3, AS_OF)
    b = requests.request_table(stations.repartition(5), 500, 3, AS_OF)
    assert sorted(a.collect()) == sorted(b.collect())
    c = requests.request_table(stations, 500, 4, AS_OF)
    assert sorted(a.collect()) != sorted(c.collect())


def test_sample_report_scores_like_weather_report(spark, sf_mid):
    sample = jobs.sample_report(spark, sf_mid).collect()
    assert len(sample) == 50
    stations = jobs.station_scan(spark, sf_mid)
    models = jobs._models(spark, sf_mid)
    drawn = spark.createDataFrame([(r["request_id"], r["station_id"], r["ts"], r["ts"])
                                   for r in sample],
                                  "request_id long, station_id long, ts timestamp, "
                                  "received_at timestamp")
    again = {r["request_id"]: (r["condition"], r["line"])
             for r in scoring.weather_report(drawn, stations, models, jobs.ZONE).collect()}
    assert again == {r["request_id"]: (r["condition"], r["line"]) for r in sample}


def test_quantiles_within_rank_error(spark, sf_mid):
    obs = jobs.all_observations(spark, sf_mid).cache()
    try:
        approx = {(r["measure"], r["hour"]): r
                  for r in profiles.approx_value_quantiles(obs).collect()}
        pdf = obs.select("measure", "hour", "value").toPandas()
        for (measure, hour), part in pdf.groupby(["measure", "hour"]):
            values = sorted(part["value"])
            n = len(values)
            r = approx[(measure, hour)]
            assert r["n_rows"] == n
            for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
                exact_rank = next(i for i, v in enumerate(values, 1) if i >= q * n)
                lo = sum(1 for v in values if v < r[col]) + 1
                hi = sum(1 for v in values if v <= r[col])
                assert r[col] in values
                gap = 0 if lo <= exact_rank <= hi else min(abs(lo - exact_rank),
                                                           abs(hi - exact_rank))
                assert gap <= 0.01 * n
        exact = {r["measure"]: r["n"] for r in obs.filter("obs_date IS NOT NULL")
                 .groupBy("measure").agg(F.count_distinct("station_id", "obs_date")
                                         .alias("n")).collect()}
        for r in profiles.approx_station_days(obs).collect():
            assert abs(r["approx_station_days"] - exact[r["measure"]]) <= 0.03 * exact[r["measure"]]
    finally:
        obs.unpersist()


def test_heavy_stations(spark, sf_mid):
    valid = scoring.valid_requests(jobs._requests(spark, sf_mid), jobs._stations(spark, sf_mid))
    n = valid.count()
    exact = {r["station_id"]: r["count"] for r in valid.groupBy("station_id").count().collect()}
    got = {r["station_id"]: r["approx_requests"]
           for r in requests.heavy_stations(valid, 0.01).collect()}
    for sid, c in exact.items():
        if c > 0.01 * n:
            assert sid in got
        if c < 0.005 * n:
            assert sid not in got
    for sid, c in got.items():
        assert abs(c - exact[sid]) <= 0.001 * n


def test_top_requested_stations_ties(spark):
    valid = spark.createDataFrame([(i, s) for i, s in enumerate([5, 5, 3, 3, 9, 1, 1, 1])],
                                  "request_id long, station_id long")
    stations = spark.createDataFrame([(s, f"S{s}") for s in (1, 3, 5, 9)],
                                     "station_id long, name string")
    got = [(r["rank"], r["station_id"], r["n_requests"])
           for r in requests.top_requested_stations(valid, stations, 3).orderBy("rank").collect()]
    assert got == [(1, 1, 3), (2, 3, 2), (3, 5, 2)]


def test_request_arrival_delay_law(spark, sf_mid):
    valid = scoring.valid_requests(jobs._requests(spark, sf_mid), jobs._stations(spark, sf_mid))
    pdf = valid.select("station_id", (F.unix_micros("received_at") - F.unix_micros("ts"))
                       .alias("us")).toPandas()
    got = {r["station_id"]: r for r in jobs.request_arrival_delay(spark, sf_mid).collect()}
    assert set(got) == set(pdf["station_id"])
    for sid, part in pdf.groupby("station_id"):
        delays = sorted(part["us"] / 1e6)
        n = len(delays)
        r = got[sid]
        assert r["n_requests"] == n
        assert r["n_late_hour"] == sum(1 for d in delays if d > 3600)
        assert r["n_late_day"] == sum(1 for d in delays if d > 86400)
        assert r["max_delay_s"] == pytest.approx(delays[-1])
        for q, col in ((0.5, "p50_delay_s"), (0.99, "p99_delay_s")):
            rank = sum(1 for d in delays if d <= r[col])
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_requests_are_counted_before_they_meet_the_stations(spark, sf_small):
    for job in (jobs.top_requested_stations, jobs.approx_top_stations, jobs.request_arrival_delay):
        plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
        # A plan lists what runs last first.
        assert 0 <= plan.index("Join") < plan.rindex("Aggregate [station_id"), plan


def test_running_profiles_come_from_stored_months(spark, scratch):
    draw = random.Random(5)
    archive = [("humidity", 9.0, s, draw.gauss(60, 10)) for s in range(300) for _ in range(5)]
    months = {f"2016-{m:02d}": [("humidity", 9, draw.randint(0, 900), float(draw.randint(0, 99))) for _ in range(4000)]
              for m in (1, 2, 3)}
    columns = "measure string, hour {}, station_id long, value double"
    running_profiles.add_summaries(spark.createDataFrame(archive, columns.format("double")), scratch)
    for name, rows in [("2016-02", months["2016-01"]), *months.items()]:  # February is stored anew
        obs = spark.createDataFrame(rows, columns.format("int"))
        running_profiles.add_summaries(obs.withColumn("obs_date", F.to_date(F.lit(f"{name}-05"))), scratch)
    covered = archive
    found = {r.year_month: r for r in running_profiles.running_profiles(spark, scratch).collect()}
    assert set(found) == set(months)
    for name, rows in months.items():
        covered, row = covered + rows, found[name]
        values = sorted(value for *_, value in covered)
        assert (row.n_rows, row.min_value, row.max_value) == (len(values), values[0], values[-1])
        assert row.approx_stations == pytest.approx(len({s for _, _, s, _ in covered}), rel=0.05)
        for q, p in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert sum(v <= p for v in values) >= (q - 0.01) * len(values) and p in values
            assert sum(v < p for v in values) <= (q + 0.01) * len(values)
