"""Every job that has reference SQL returns exactly what the SQL states,
on the sf0.001 tables and on the set with odd rows (nulls, repeats,
copies)."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck_connection, rows_of_duck, rows_of_spark
from stationcast.oracle import oracle_queries
from stationcast.plans import jobs

SETS = ["sf0.001", "odd"]
CASES = [(s, name) for s in SETS for name in sorted(oracle_queries())]


@pytest.mark.parametrize("table_set,name", CASES)
def test_job_matches_reference_sql(spark, table_set, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    if not os.path.isdir(base):
        pytest.skip(f"no {table_set} tables")
    con = duck_connection(base)
    expected = rows_of_duck(con, oracle_queries()[name])
    got = rows_of_spark(getattr(jobs, name)(spark, base))
    assert diff(got, expected) == ""
