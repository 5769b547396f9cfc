"""The command-line runner."""

from __future__ import annotations

import os

from stationcast.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert names == job_names()
    assert {"weather_report", "all_observations", "stream_observations"} <= set(names)


def test_runs_a_job_and_writes_parquet(spark, sf_small, scratch):
    out = os.path.join(scratch, "summary")
    main(["fetch_summary", sf_small, out])
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(
        os.path.join(sf_small, "fetch_log.parquet")).select("station_id").distinct().count()
