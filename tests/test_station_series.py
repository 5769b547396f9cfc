"""Gaps, heatwaves, breaks and nearest stations against plain loops over small rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import pytest

from stationcast.functions.medians import middle_values
from stationcast.operators import breaks, heatwaves, neighbours, regression
from stationcast.schemas import MEASURES, OBSERVATIONS

START = date(2016, 1, 1)


def metres(a: tuple, b: tuple) -> int:
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6371.0 * 1000 * math.asin(min(1.0, math.sqrt(h))))


def nearest(places: dict[int, tuple], station: int, k: int) -> list[tuple[int, int]]:
    return sorted((metres(places[station], at), other) for other, at in places.items() if other != station)[:k]


def readings(places: dict[int, tuple], n_days: int, seed: int, value) -> list[tuple]:
    """Made-up readings of all measures with missing days; value(station, day, hour, draw)."""
    draw, rows = random.Random(seed), []
    for station, (lat, lon) in places.items():
        for day in range(n_days):
            at = START + timedelta(days=day)
            for m in MEASURES:
                if draw.random() < 0.12:
                    continue
                rows += [(station, at, m.name, at.month, hour, lat, lon, station * 7 % 900,
                          round(value(station, day, hour, draw), 1)) for hour in m.hours]
    return rows + [(1, None, "temperature", 13, 3, *places[1], 7, 99.0), rows[0]]


@pytest.fixture(scope="module")
def places() -> dict[int, tuple]:
    draw = random.Random(3)
    found = {i: (round(-35 + draw.gauss(0, 1.5), 2), round(148 + draw.gauss(0, 2), 2)) for i in range(1, 13)}
    return found | {13: found[1], 14: (89.9, 10.0), 15: (-17.5, 179.9), 16: (-17.5, -179.9)}


@pytest.mark.parametrize("k", [3, 8, 40])
def test_nearest_stations(spark, places, k):
    rows = [(m, i, *at) for m in ("a", "b") for i, at in places.items() if m == "a" or i % 2]
    found = neighbours.nearest_stations(
        spark.createDataFrame(rows, "measure string, station_id long, latitude double, longitude double"), k)
    got = {tuple(r) for r in found.collect()}
    odd = {i: at for i, at in places.items() if i % 2}
    assert got == {(m, i, other, far) for m, some in (("a", places), ("b", odd)) for i in some
                   for far, other in nearest(some, i, k)}


def test_gaps_are_estimated_from_neighbours(spark, places):
    rows = readings(places, 40, 1, lambda s, day, hour, draw: 10 + s % 5 + hour / 3 + 4 * math.sin(day / 5) + draw.gauss(0, 1))
    obs = spark.createDataFrame(rows, OBSERVATIONS)
    models = regression.fit_linear_models(obs)
    found = neighbours.fill_gaps(neighbours.daily_residuals(obs, models).checkpoint(), models, k=4).collect()

    def predict(measure, month, hour, station):
        m = models[measure]
        return m.intercept + sum(w * x for w, x in zip(m.weights, (month, hour, *places[station], station * 7 % 900)))

    cells, usual = defaultdict(list), defaultdict(list)
    for station, at, measure, month, hour, *_, value in rows:
        if at is not None:
            resid = value - predict(measure, month, hour, station)
            cells[station, measure, at, hour].append(resid)
            usual[station, measure, hour].append(resid)
    expected = {}
    for m in MEASURES:
        for station in places:
            own = {at for s, measure, at, _ in cells if s == station and measure == m.name}
            for n in range((max(own) - min(own)).days):
                at = min(own) + timedelta(days=n)
                for hour in m.hours if at not in own else ():
                    near = [(fmean(cells[o, m.name, at, hour]) - fmean(usual[o, m.name, hour]), max(far / 1000, 1) ** -2)
                            for far, o in nearest(places, station, 4) if (o, m.name, at, hour) in cells]
                    shift = sum(d * w for d, w in near) / sum(w for _, w in near) if near else 0
                    expected[station, at, m.name, hour] = (
                        len(near), predict(m.name, at.month, hour, station) + fmean(usual[station, m.name, hour]) + shift)
    got = {(r.station_id, r.obs_date, r.measure, r.hour): (r.n_neighbours, r.value) for r in found}
    assert len(found) == len(got) > 100 and got.keys() == expected.keys()
    for key, (n, value) in expected.items():
        assert got[key] == (n, pytest.approx(value, abs=1e-6))


def test_heatwaves_match_a_day_by_day_search(spark, places):
    hot = {(1, d) for d in range(200, 206)} | {(2, d) for d in (150, 151, 152, 154, 155, 156)}
    rows = readings({s: places[s] for s in (1, 2, 3)}, 260, 2, lambda s, day, hour, draw:
                    15 + 5 * math.sin(day / 40) + draw.gauss(0, 1.5) + 14 * ((s, day) in hot) + hour / 6)
    found = heatwaves.heatwaves(spark.createDataFrame(rows, OBSERVATIONS)).collect()
    expected = []
    for station in (1, 2, 3):
        days, tops = defaultdict(list), defaultdict(list)
        for s, at, measure, _, hour, *_, value in rows:
            if s == station and measure == "temperature" and at is not None and hour in (3, 12):
                days[(at - START).days].append(value)
                tops[(at - START).days].append(value if hour == 12 else -math.inf)
        means = {day: fmean(values) for day, values in days.items()}
        t95 = sorted(means.values())[math.ceil(0.95 * len(means) - 1e-9) - 1]
        excess = {}
        for day in means:
            before = [means[d] for d in range(day - 30, day) if d in means]
            if all(d in means for d in (day + 1, day + 2)) and day >= min(means) + 30 and before:
                m = fmean(means[day + i] for i in range(3))
                excess[day] = (m - t95) * max(1, m - fmean(before))
        inside = sorted({d + i for d, e in excess.items() if e > 1e-6 for i in range(3)})
        runs = [[]]
        for day in inside:
            runs = runs + [[day]] if not runs[-1] or day > runs[-1][-1] + 1 else runs[:-1] + [runs[-1] + [day]]
        expected += [(station, START + timedelta(days=r[0]), START + timedelta(days=r[-1]), len(r),
                      max(x for d in r for x in tops[d]), pytest.approx(max(excess.get(d, 0) for d in r))) for r in runs if r]
    assert sorted(map(tuple, found)) == expected and len(expected) == 2


def test_a_shifted_sensor_is_dated(spark, places):
    near = {s: places[s] for s in range(1, 10)}
    rows = readings(near, 200, 5, lambda s, day, hour, draw:
                    12 + 6 * math.sin(day / 30) + draw.gauss(0, 1) + (5 if s == 4 and day >= 120 else 0))
    obs = spark.createDataFrame(rows, OBSERVATIONS)
    got = sorted(map(tuple, breaks.station_breaks(breaks.daily_steps(obs).checkpoint(), k=4).collect()))
    expected = []
    for m in MEASURES:
        values = defaultdict(lambda: defaultdict(list))
        for s, at, measure, *_, value in rows:
            if measure == m.name and at is not None:
                values[s][(at - START).days].append(value)
        steps = defaultdict(dict)
        for s, days in values.items():
            means = {d: fmean(v) for d, v in days.items()}
            for day in means:
                after = [means[d] for d in range(day, day + 30) if d in means]
                before = [means[d] for d in range(day - 30, day) if d in means]
                if min(len(after), len(before)) >= 20:
                    steps[s][day] = fmean(after) - fmean(before)
        apart = {s: {d: round(x - median(steps[o][d] for _, o in nearest(near, s, 4) if d in steps[o]), 6)
                     for d, x in days.items() if any(d in steps[o] for _, o in nearest(near, s, 4))}
                 for s, days in steps.items()}
        limit = 6 * median(abs(x) for days in apart.values() for x in days.values())
        for s, days in apart.items():
            for d, x in days.items():
                best = min(((-abs(days[o]), o) for o in range(d - 30, d + 31) if o in days))
                if abs(x) > limit and best[1] == d:
                    expected.append((s, m.name, START + timedelta(days=d), pytest.approx(x, abs=2e-6)))
    assert got == sorted(expected, key=lambda r: r[:3])
    dated = {measure for s, measure, at, _ in got if s == 4 and abs((at - START).days - 120) <= 3}
    assert dated == {m.name for m in MEASURES}


def test_neighbours_are_compared_once(spark, places):
    """The departures are read several times, so the steps of neighbours meet before that."""
    obs = spark.createDataFrame([(1 + n, "humidity", float(n), 150.0, START + timedelta(d), float(d % 7 * n))
                                 for n in range(3) for d in range(80)],
                                "station_id long, measure string, latitude double, longitude double, obs_date date, value double")
    steps = breaks.daily_steps(obs).checkpoint()
    plan = breaks.station_breaks(steps, k=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "neighbour_id" not in plan
    # Against a search day by day.
    step = {(r.station_id, r.day): r.step for r in steps.collect() if r.step is not None}
    want = {(s, d): round(step[s, d] - median(step[o, d] for o in (1, 2, 3) if o != s), 6) for s, d in step}
    got = {(r.station_id, r.day): r.departure for r in breaks.departures_from_neighbours(steps, k=2).collect()}
    assert got.keys() == want.keys() and len(got) > 30
    assert all(abs(got[key] - want[key]) < 2e-6 for key in want)


def test_middle_values_are_exact(spark):
    draw = random.Random(8)
    groups = {k: [draw.choice([draw.randint(-50, 50), 10**9]) for _ in range(n)] for k, n in enumerate((1, 2, 7, 100, 501))}
    rows = [(k, v) for k, values in groups.items() for v in values] + [(2, None), (9, None)]
    got = {r.k: (r.lower, r.upper) for r in middle_values(spark.createDataFrame(rows, "k int, v long"), "k", "v", 10).collect()}
    assert got == {k: (sorted(v)[(len(v) - 1) // 2], sorted(v)[len(v) // 2]) for k, v in groups.items()}
