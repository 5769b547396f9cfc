"""The streaming jobs: fed one file per micro-batch, with fetches split
across files, repeated rows and a restart from the checkpoint, their final
result equals the batch jobs'."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from compare import diff, rows_of_spark
from stationcast.operators.regression import LinearModel
from stationcast.plans import jobs
from stationcast.streaming import observations as obs_stream
from stationcast.streaming import scoring as score_stream
from stationcast.streaming.sources import read_table_stream


def write_chunks(table: pa.Table, folder: str, name: str, order: str, n_chunks: int,
                 seed: int = 5, repeat_every: int = 50) -> list[str]:
    """Write ``table`` sorted by ``order`` as ``n_chunks`` arrival files, each
    shuffled inside, with some rows delivered twice in the same file and
    some again in the next file; returns the paths."""
    rows = table.sort_by(order).to_pylist()
    rng = random.Random(seed)
    size = -(-len(rows) // n_chunks)
    paths = []
    for i in range(n_chunks):
        chunk = rows[i * size:(i + 1) * size]
        tail_of_previous = rows[max(0, i * size - size // 10):i * size]
        chunk = chunk + chunk[::repeat_every] + tail_of_previous[::repeat_every]
        rng.shuffle(chunk)
        path = os.path.join(folder, f"{name}-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema), path)
        paths.append(path)
    return paths


def test_observation_stream_with_restart(spark, sf_small, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    table = pq.read_table(os.path.join(sf_small, "daily_lines.parquet"))
    paths = write_chunks(table, source, "daily_lines", "fetched_at", 6)
    hidden = [p + ".later" for p in paths[3:]]
    for p, h in zip(paths[3:], hidden):
        os.rename(p, h)
    root = os.path.join(scratch, "out")
    stations = jobs.station_scan(spark, sf_small)
    q = obs_stream.start_observation_stream(
        read_table_stream(spark, source, "daily_lines", files_per_trigger=1), stations, root)
    q.awaitTermination()
    for p, h in zip(paths[3:], hidden):
        os.rename(h, p)
    q = obs_stream.start_observation_stream(
        read_table_stream(spark, source, "daily_lines", files_per_trigger=1), stations, root)
    q.awaitTermination()
    got = obs_stream.read_stream_observations(spark, root)
    expected = jobs.observation_upsert(spark, sf_small)
    assert diff(rows_of_spark(got), rows_of_spark(expected)) == ""


def test_report_stream_equals_batch_report(spark, sf_small, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    table = pq.read_table(os.path.join(sf_small, "score_requests.parquet"))
    write_chunks(table, source, "score_requests", "received_at", 4, repeat_every=20)
    root = os.path.join(scratch, "out")
    models = jobs._models(spark, sf_small)
    q = score_stream.start_report_stream(
        read_table_stream(spark, source, "score_requests", files_per_trigger=1),
        jobs.station_scan(spark, sf_small), models, root, jobs.ZONE)
    q.awaitTermination()
    got = score_stream.read_stream_report(spark, root)
    expected = jobs.weather_report(spark, sf_small)
    assert diff(rows_of_spark(got), rows_of_spark(expected)) == ""
    rejected = score_stream.read_stream_rejected(spark, root).select("request_id", "reason")
    assert diff(rows_of_spark(rejected),
                rows_of_spark(jobs.request_validation(spark, sf_small)
                              .select("request_id", "reason"))) == ""
    lines = spark.read.text(os.path.join(root, "lines")).select("value")
    assert diff(rows_of_spark(lines), rows_of_spark(expected.select("line"))) == ""


def test_condition_counts_follow_the_lateness_rule(spark, scratch):
    # Made-up requests for one station around a few hour windows; readings
    # are constant, so the condition depends on the local (UTC) hour only.
    start = datetime(2017, 1, 1, tzinfo=timezone.utc)
    rng = random.Random(3)
    rows = []
    for i in range(400):
        ts = start + timedelta(minutes=rng.randrange(0, 60 * 72))
        late = rng.random() < 0.2
        delay = timedelta(hours=rng.uniform(24, 60)) if late else timedelta(seconds=30)
        rows.append({"request_id": i, "station_id": 1, "ts": ts, "received_at": ts + delay})
    rows += rows[::15]
    # Files arrive in any order.
    rng.shuffle(rows)
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    schema = pa.schema([("request_id", pa.int64()), ("station_id", pa.int64()),
                        ("ts", pa.timestamp("us", tz="UTC")),
                        ("received_at", pa.timestamp("us", tz="UTC"))])
    size = 60
    for i in range(0, len(rows), size):
        pq.write_table(pa.Table.from_pylist(rows[i:i + size], schema=schema),
                       os.path.join(source, f"score_requests-{i:05d}.parquet"))
    stations = spark.createDataFrame([(1, "A", -33.0, 151.0, 10)],
                                     "station_id long, name string, latitude double, "
                                     "longitude double, altitude int")
    zero = (0.0,) * 5
    models = {"temperature": LinearModel("temperature", 30.0, zero),
              "pressure": LinearModel("pressure", 1000.0, zero),
              "humidity": LinearModel("humidity", 20.0, zero)}
    root = os.path.join(scratch, "out")
    q = score_stream.start_condition_count_stream(
        read_table_stream(spark, source, "score_requests", files_per_trigger=1),
        stations, models, root, "UTC")
    q.awaitTermination()
    got = {(r["window_start"].replace(tzinfo=None), r["condition"]): r["n_requests"]
           for r in score_stream.read_condition_counts(spark, root).collect()}
    expected: dict = {}
    seen = set()
    for r in rows:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        w = r["ts"].replace(minute=0, second=0, microsecond=0)
        if r["received_at"] > w + timedelta(hours=25):
            continue
        cond = "Rain" if (w.hour <= 6 or w.hour >= 18) else "Sunny"
        key = (w.replace(tzinfo=None), cond)
        expected[key] = expected.get(key, 0) + 1
    assert got == expected
    late = spark.read.parquet(os.path.join(root, "late")).select("request_id").distinct().count()
    assert late == len(seen) - sum(expected.values())


def test_report_stream_restart_and_replayed_batch(spark, sf_small, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    table = pq.read_table(os.path.join(sf_small, "score_requests.parquet"))
    paths = write_chunks(table, source, "score_requests", "received_at", 4, repeat_every=10)
    later = paths[2:]
    for p in later:
        os.rename(p, p + ".later")
    root = os.path.join(scratch, "out")
    stations = jobs.station_scan(spark, sf_small)
    models = jobs._models(spark, sf_small)

    def run():
        q = score_stream.start_report_stream(
            read_table_stream(spark, source, "score_requests", files_per_trigger=1),
            stations, models, root, jobs.ZONE)
        q.awaitTermination()

    run()
    first = score_stream.read_stream_report(spark, root).count()
    for p in later:
        os.rename(p + ".later", p)
    run()
    got = score_stream.read_stream_report(spark, root)
    assert got.count() == got.select("request_id").distinct().count()
    expected = jobs.weather_report(spark, sf_small)
    assert first < expected.count()
    assert diff(rows_of_spark(got), rows_of_spark(expected)) == ""


def test_replayed_cleaning_batch_changes_nothing(spark, sf_small, scratch):
    lines = spark.read.parquet(os.path.join(sf_small, "daily_lines.parquet"))
    stations = jobs.station_scan(spark, sf_small)
    paths = obs_stream.ObservationStreamPaths(os.path.join(scratch, "out"))
    apply = obs_stream._apply_batch(stations, paths)
    apply(lines, 0)
    once = rows_of_spark(obs_stream.read_stream_observations(spark, paths.root))
    apply(lines, 0)
    assert diff(rows_of_spark(obs_stream.read_stream_observations(spark, paths.root)), once) == ""


def test_streams_read_a_folder_of_part_files_in_any_order(spark, sf_small, scratch):
    table = pq.read_table(os.path.join(sf_small, "score_requests.parquet"))
    parts = os.path.join(scratch, "in", "score_requests.parquet")
    os.makedirs(parts)
    # The newest requests come first, so most of the table is an old backlog.
    paths = write_chunks(table, parts, "part", "received_at", 4, repeat_every=10)
    for age, path in enumerate(paths):
        os.utime(path, (1_600_000_000 - age, 1_600_000_000 - age))
    source = os.path.join(scratch, "in")
    stations, models = jobs.station_scan(spark, sf_small), jobs._models(spark, sf_small)
    stream = lambda: read_table_stream(spark, source, "score_requests", files_per_trigger=1)
    score_stream.start_report_stream(stream(), stations, models, f"{scratch}/report",
                                     jobs.ZONE).awaitTermination()
    got = score_stream.read_stream_report(spark, f"{scratch}/report")
    assert diff(rows_of_spark(got), rows_of_spark(jobs.weather_report(spark, sf_small))) == ""
    score_stream.start_condition_count_stream(stream(), stations, models, f"{scratch}/counts",
                                              jobs.ZONE).awaitTermination()
    counts = score_stream.read_condition_counts(spark, f"{scratch}/counts")
    columns = ["window_start", "station_id", "condition", "n_requests"]
    assert diff(rows_of_spark(counts.select(columns)),
                rows_of_spark(jobs.stream_condition_counts(spark, sf_small).select(columns))) == ""
    early = score_stream.read_condition_counts(spark, f"{scratch}/counts",
                                               final_at=datetime(2016, 9, 1, tzinfo=timezone.utc))
    assert 0 < early.count() < counts.count()
