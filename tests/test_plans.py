"""Physical plans: no Python evaluation, broadcast dimension joins, one
generator for the unpivot, and filters that reach the Parquet scan."""

from __future__ import annotations

import pytest

from stationcast.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def plan_text(df) -> str:
    """The executed (final adaptive) plan."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["all_observations", "format_report", "line_quarantine",
                                  "station_coverage", "fetch_plan", "observation_scan",
                                  "prediction_grid", "monthly_means", "request_features"])
def test_no_python_in_plan(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


def test_observation_plan_shape(spark, sf_small):
    text = plan_text(jobs.all_observations(spark, sf_small))
    assert "BroadcastHashJoin" in text
    assert text.count("Generate inline") == 1
    assert "Union" not in text
    assert "SortMergeJoin" not in text


def test_scoring_does_not_shuffle_requests_beyond_dedup(spark, sf_small):
    text = plan_text(jobs.format_report(spark, sf_small))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_fetch_time_filter_reaches_the_scan(spark, sf_small):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from stationcast.sources import tables
    lines = tables.daily_lines(spark, sf_small).filter(
        F.col("fetched_at") >= F.lit(datetime(2017, 3, 1, tzinfo=timezone.utc)))
    text = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(fetched_at), GreaterThanOrEqual(fetched_at" in text


def test_column_pruning_at_the_scan(spark, sf_small):
    text = plan_text(jobs.fetch_summary(spark, sf_small))
    assert "url" not in text.split("ReadSchema:")[1].split("\n")[0]
