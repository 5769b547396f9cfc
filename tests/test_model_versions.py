"""Kept model versions, checks of forecasts, and the learned condition."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import fmean
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.operators import condition_model, model_versions, verification
from stationcast.operators.observations import all_observations
from stationcast.operators.regression import fit_linear_models
from stationcast.operators.scoring import weather_report
from stationcast.plans import scoring as plan
from stationcast.schemas import DAILY_LINES, OBSERVATIONS, SCORE_REQUESTS, STATIONS

UTC = timezone.utc
ZONE = "Australia/Sydney"


@pytest.fixture(scope="module")
def stations(spark):
    draw = random.Random(2)
    return spark.createDataFrame([(i, "1", f"S{i}", -30 - draw.random() * 9, 140 + draw.random() * 9, draw.randint(0, 900))
                                  for i in range(1, 8)], STATIONS)


def made_up_lines(seed: int) -> list[tuple]:
    """Files of three months, some fetched again while or after a month begins."""
    draw, rows = random.Random(seed), []
    for station in range(1, 8):
        for month in (1, 2, 3):
            fetches = [datetime(2016, month, 20, tzinfo=UTC), datetime(2016, month + 1, 1, tzinfo=UTC),
                       datetime(2016, month + 1, 1, 0, 0, 1, tzinfo=UTC), datetime(2016, 6, 9, tzinfo=UTC)]
            for at in draw.sample(fetches, 2):
                for day in range(1, 20):
                    t = [f"{10 + 3 * month + draw.gauss(0, 3):.1f}" for _ in range(8)]
                    rows.append((f"{station}/2016{month:02d}-{station}-1.csv", at, day,
                                 f",2016-{month}-{day},{t[0]},{t[1]},0,,,N,3,1,{t[2]},{t[3]},,N,C,{t[4]},{t[5]},{t[6]},,W,1,{t[7]}"))
    return rows


def test_versions_use_the_files_of_their_time(spark, stations, scratch):
    lines = spark.createDataFrame(made_up_lines(1), DAILY_LINES)
    months = [datetime(2016, m, 1, tzinfo=UTC) for m in (1, 2, 3, 4, 5, 7)]
    versions = model_versions.fit_versions(lines.union(lines.limit(9)), stations, [m.year * 12 + m.month - 1 for m in months])
    model_versions.save_versions(spark, versions, f"{scratch}/models")
    kept = {r.model_month: r for r in model_versions.load_versions(spark, f"{scratch}/models").collect()}
    assert set(kept) == {"2016-03", "2016-04", "2016-05", "2016-07"}  # one month alone leaves the month's weight open
    for month in months[2:]:
        then = all_observations(lines.filter(F.col("fetched_at") < F.lit(month)), stations)
        for measure, model in fit_linear_models(then).items():
            got = kept[f"{month:%Y-%m}"][f"{measure}_model"]
            assert list(got) == pytest.approx([model.intercept, *model.weights], rel=1e-6, abs=1e-7)


def test_requests_meet_the_version_of_their_arrival(spark, stations, scratch):
    ts = datetime(2016, 3, 31, 22, tzinfo=UTC)
    rows = [(1, 1, ts, datetime(2016, 3, 31, 23, 59, tzinfo=UTC)), (2, 1, ts, datetime(2016, 4, 1, tzinfo=UTC)),
            (3, 1, ts, datetime(2016, 1, 5, tzinfo=UTC)), (4, 99, ts, ts), (5, 1, None, ts), (2, 1, ts, datetime(2016, 4, 1, tzinfo=UTC))]
    requests = spark.createDataFrame(rows, SCORE_REQUESTS)
    early = spark.createDataFrame([r for r in made_up_lines(1)], DAILY_LINES)
    later = early.withColumn("fetched_at", F.lit(datetime(2016, 4, 2, tzinfo=UTC))).withColumn(
        "line", F.regexp_replace("line", ",0,,,N", ",0,,,S"))
    found = [{r.request_id: r for r in plan.run_versioned_scoring(lines, requests, stations, f"{scratch}/{n}", ZONE).collect()}
             for n, lines in enumerate((early, early.union(later)))]
    assert {k: r.model_month for k, r in found[0].items()} == {1: "2016-03", 2: "2016-04", 3: "2016-01"}
    assert found[0][1].temperature != found[0][2].temperature
    assert found[0][3].temperature is None and found[0][3].condition is None
    for key, row in found[0].items():  # later fetches change nothing
        assert list(found[1][key])[4:7] == (pytest.approx(list(row)[4:7]) if row.temperature else [None] * 3)
    assert {(r.request_id, r.reason) for r in plan.read_rejected(spark, f"{scratch}/0").collect()} == {
        (4, "unknown_station"), (5, "no_time")}


def test_forecasts_meet_the_nearest_reading(spark, stations):
    draw = random.Random(6)
    obs = [(s, datetime(2016, 4, d).date(), m, 4, h, -30.0, 140.0, s, round(draw.gauss(15, 5), 1))
           for s in (1, 2) for d in range(1, 8) for m, hours in (("temperature", (3, 9, 12, 15, 23)), ("pressure", (0, 9, 15)))
           for h in hours if draw.random() < 0.8 for _ in range(draw.choice((1, 1, 2)))]
    obs.append((1, None, "temperature", 4, 3, -30.0, 140.0, 1, 50.0))
    start = datetime(2016, 3, 31, 12, tzinfo=UTC)
    requests = [(i, draw.choice((1, 2, 3)), start + timedelta(minutes=30 * draw.randint(0, 400)), start) for i in range(400)]
    frame = spark.createDataFrame(obs, OBSERVATIONS)
    report = weather_report(spark.createDataFrame(requests, SCORE_REQUESTS), stations, fit_linear_models(frame), ZONE)
    got = {(r.station_id, r.year_month, r.measure): r for r in
           verification.forecast_verification(report, frame, ZONE).collect()}
    means = defaultdict(list)
    for s, day, m, _, hour, *_, value in obs:
        if day:
            means[s, m, datetime(day.year, day.month, day.day, hour)].append(value)
    errors = defaultdict(list)
    for r in report.collect():
        local = r.ts.replace(tzinfo=r.ts.tzinfo or UTC).astimezone(ZoneInfo(ZONE)).replace(tzinfo=None)
        for m in ("temperature", "pressure", "humidity"):
            near = min(((abs(at - local), at) for s, n, at in means if s == r.station_id and n == m
                        and abs(at - local) <= timedelta(hours=3)), default=None)
            errors[r.station_id, f"{local:%Y-%m}", m].append(near and r[m] - fmean(means[r.station_id, m, near[1]]))
    assert got.keys() == errors.keys()
    for key, found in errors.items():
        known = [e for e in found if e is not None]
        row = got[key]
        assert (row.n_requests, row.n_matched) == (len(found), len(known))
        want = [fmean(known), fmean(map(abs, known)), math.sqrt(fmean(e * e for e in known))] if known else [None] * 3
        assert [row.bias, row.mae, row.rmse] == (pytest.approx(want, abs=1e-6) if known else want)


def test_conditions_are_learned_from_rain_and_season(spark, stations, scratch):
    line = ",2016-{m}-{d},1,2,{rain},,,N,3,1,{t},50,,N,C,1010,9,40,,W,1,1009"
    draw, rows = random.Random(1), []
    for month in range(1, 13):
        for day in range(1, 29):
            for station in range(1, 8):
                wet = draw.random() < (0.7 if month in (6, 7, 8) else 0.1)
                rows.append((f"{station}/2016{month:02d}-{station}-1.csv", datetime(2017, 2, 1), day,
                             line.format(m=month, d=day, rain="2.4" if wet else "0", t=3 if month == 7 else 12)))
    # Made-up days that don't count: no rainfall, no temperature, an unknown station.
    rows += [("1/x.csv", datetime(2017, 2, 1), i, line.format(m=1, d=1, rain=r, t=t)) for i, (r, t) in enumerate([("", 3), (1, "n/a")])]
    rows += [("99/x.csv", datetime(2017, 2, 1), 1, line.format(m=1, d=1, rain=1, t=1))]
    days = condition_model.observed_conditions(spark.createDataFrame(rows, DAILY_LINES), stations).checkpoint()
    assert days.count() == 12 * 28 * 7
    held_out = condition_model.is_held_out(4)
    condition_model.fit_condition_model(days.filter(~held_out)).write().save(f"{scratch}/model")
    model = condition_model.load_condition_model(f"{scratch}/model")
    found = condition_model.add_condition_chances(days.filter(held_out), model, F.col("obs_date")).toPandas()
    chances = found[["p_sunny", "p_rain", "p_snow"]].to_numpy()
    observed = found.observed.map({"Sunny": 0, "Rain": 1, "Snow": 2}).to_numpy()
    shares = np.bincount(observed, minlength=3) / len(found)
    assert 0.17 < len(found) / days.count() < 0.23 and np.allclose(chances.sum(axis=1), 1)
    loss = -np.log(chances[np.arange(len(found)), observed]).mean()
    assert loss < 0.85 * -(shares * np.log(shares)).sum() and np.abs(chances.mean(axis=0) - shares).max() < 0.06
    assert (found.predicted == np.array(["Sunny", "Rain", "Snow"])[chances.argmax(axis=1)]).all()
    july = found[found.obs_date.map(lambda d: d.month == 7)]
    assert july.p_snow.mean() > 5 * found.p_snow[found.obs_date.map(lambda d: d.month in (1, 12))].mean()
