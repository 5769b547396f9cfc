"""Property tests: Spark's parsing and unpivot against plain-Python
versions on generated text."""

from __future__ import annotations

import math
import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.functions.parsing import decimal_or_null, finite
from stationcast.operators import observations as ob
from stationcast.schemas import DAILY_LINES, STATION_LIST
from stationcast.sources import stations as station_src

DECIMAL = re.compile(r"\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*")


def python_decimal(text: str | None) -> float | None:
    if text is None or not DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


token = st.one_of(
    st.text(alphabet="0123456789.+-eE ", max_size=8),
    st.sampled_from(["", " ", "n/a", "NaN", "Infinity", "-inf", "1e999", "1.5d", "0x10",
                     " 12.5 ", "-0.0", "7.", ".5", "+3", "1e-3", "\t4\t"]),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
)

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts=st.lists(token, min_size=1, max_size=300))
def test_decimal_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = df.select("i", decimal_or_null(F.col("t")).alias("v")).select(
        "i", finite(F.col("v")).alias("v"))
    got = {r["i"]: r["v"] for r in parsed.collect()}
    for i, t in enumerate(texts):
        want = python_decimal(t)
        assert (got[i] is None) == (want is None), t
        if want is not None:
            assert got[i] == want, t


reading = st.sampled_from(["12.5", " 7 ", "", "n/a", "NaN", "-3.25", "1016.4", "x"])
date_text = st.sampled_from(["2020-03-07", "2020-3-7", "unknown", "2020-00-01", "2020-13-02",
                             "2020-02-30", " 2020-04-01 "])


@st.composite
def data_line(draw):
    fields = [""] + [draw(date_text)] + [draw(reading) for _ in range(20)]
    if draw(st.booleans()):
        fields.append("QC")
    if draw(st.integers(0, 9)) == 0:
        fields = fields[:21]
    return ",".join(fields)


def expected_rows(line: str) -> int:
    fields = line.split(",")
    if not line.startswith(",") or line.startswith(',"Date') or len(fields) < 22:
        return 0
    parts = fields[1].split("-")
    month_text = parts[1].strip() if len(parts) > 1 else ""
    month = int(month_text) if re.fullmatch(r"[+-]?[0-9]+", month_text) else None
    if month is None or month < 1:
        return 0
    ok = [python_decimal(fields[i]) is not None for i in range(22)]
    total = 0
    if ok[2] and ok[3] and ok[10] and ok[16]:
        total += 4
    if ok[15] and ok[21]:
        total += 2
    if ok[11] and ok[17]:
        total += 2
    return total


@SETTINGS
@given(lines=st.lists(data_line(), min_size=1, max_size=200))
def test_unpivot_counts_match_python(spark, lines):
    stations = station_src.station_scan(spark.createDataFrame(
        [(1, "1 2124 Sydney -33.87 151.21 55")], STATION_LIST))
    t0 = datetime(2020, 4, 3)
    df = spark.createDataFrame([("1/202003-1-2124.csv", t0, i, line)
                                for i, line in enumerate(lines)], DAILY_LINES)
    assert ob.all_observations(df, stations).count() == sum(expected_rows(x) for x in lines)
