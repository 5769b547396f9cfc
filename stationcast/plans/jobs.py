"""The named jobs of the project, each a function of (spark, base_dir).

``base_dir`` is a folder holding the input tables as
``{table}.parquet``. Each job returns a DataFrame; jobs that write files
(sinks, incremental cleaning, streams) write below a fresh folder under the
session's checkpoint root and return what they wrote, read back.

Job parameters of the project (time zone of scoring, seeds, date ranges)
are the module constants below.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.joins import broadcast_if_small
from stationcast.operators import observations as obs_ops
from stationcast.operators import condition_model as conditions
from stationcast.operators import heatwaves as heat
from stationcast.operators import (breaks, neighbours, profiles, regression, requests, running_profiles, scoring,
                                   verification)
from stationcast.plans import cleaning, writers
from stationcast.plans import scoring as scoring_plan
from stationcast.session import kept, scratch_path
from stationcast.sources import archive, fetches, outages, raw_lines, stations as station_src, tables
from stationcast.streaming import observations as obs_stream
from stationcast.streaming import scoring as score_stream
from stationcast.streaming.sources import read_table_stream

# Scoring reads local month and hour on this zone's wall clock.
ZONE = "Australia/Sydney"
# Seed of the reproducible 80/20 train/test split.
SPLIT_SEED = 42
# Stand-in request draws: how many, their seed and the end of their year.
SAMPLE_SIZE = 50
SAMPLE_SEED = 2017
SAMPLE_AS_OF = datetime(2017, 8, 1, tzinfo=timezone.utc)
# The month range of the source manifest, as (month, year).
MANIFEST_START = (8, 2016)
MANIFEST_END = (7, 2017)
# Restart point of the incremental cleaning job.
UPSERT_CHECKPOINT = datetime(2017, 3, 1, tzinfo=timezone.utc)
# File months rebuilt by the backfill job.
BACKFILL_FIRST, BACKFILL_LAST = "201610", "201612"


# ----------------------------------------------------------------- inputs

def _stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station dimension, marked for broadcast when the station list
    (which has at least one line per station) is small. Each job builds it
    once and passes it to every join."""
    listing = tables.station_list(spark, base_dir)
    return broadcast_if_small(station_src.station_scan(listing), bound=listing)


def _observations(spark: SparkSession, base_dir: str,
                  stations: DataFrame | None = None) -> DataFrame:
    if stations is None:
        stations = _stations(spark, base_dir)
    return obs_ops.all_observations(tables.daily_lines(spark, base_dir), stations)


def _models(spark: SparkSession, base_dir: str, stations: DataFrame | None = None) -> dict:
    return regression.fit_linear_models(_observations(spark, base_dir, stations))


def _archive_models(spark: SparkSession, base_dir: str) -> dict:
    return regression.fit_linear_models(
        archive.observation_scan(tables.obs_archive(spark, base_dir)))


# --------------------------------------------------------- station list

def station_scan(spark, base_dir):
    return station_src.station_scan(tables.station_list(spark, base_dir))


def station_quarantine(spark, base_dir):
    return station_src.station_quarantine(tables.station_list(spark, base_dir))


def station_relocations(spark, base_dir):
    return station_src.station_relocations(tables.station_list(spark, base_dir))


# ------------------------------------------------------- fetches, files

def source_manifest(spark, base_dir):
    return fetches.source_manifest(_stations(spark, base_dir), MANIFEST_START, MANIFEST_END)


def fetch_plan(spark, base_dir):
    manifest = fetches.source_manifest(_stations(spark, base_dir), MANIFEST_START, MANIFEST_END)
    return fetches.fetch_plan(manifest, tables.fetch_log(spark, base_dir))


def fetch_summary(spark, base_dir):
    return fetches.fetch_summary(tables.fetch_log(spark, base_dir))


def stale_files(spark, base_dir):
    return fetches.stale_files(tables.fetch_log(spark, base_dir))


def fetch_latency(spark, base_dir):
    return fetches.fetch_latency(tables.fetch_log(spark, base_dir))


def fetch_retry_plan(spark, base_dir):
    return fetches.fetch_retry_plan(tables.fetch_log(spark, base_dir))


def raw_scan(spark, base_dir):
    return raw_lines.raw_scan(tables.daily_lines(spark, base_dir))


def latest_fetch_lines(spark, base_dir):
    return raw_lines.latest_fetch_lines(tables.daily_lines(spark, base_dir))


def line_kinds(spark, base_dir):
    return raw_lines.line_kinds(tables.daily_lines(spark, base_dir))


def station_revision_diff(spark, base_dir):
    return raw_lines.station_revision_diff(tables.daily_lines(spark, base_dir))


# ------------------------------------------------------------- cleaning

def _current(spark, base_dir):
    return raw_lines.current_lines(tables.daily_lines(spark, base_dir))


def data_line_filter(spark, base_dir):
    return obs_ops.data_line_filter(_current(spark, base_dir)).select(
        "file_path", "line_no", "line")


def split_fields(spark, base_dir):
    return obs_ops.split_fields(_current(spark, base_dir)).select(
        "file_path", "line_no", "fields")


def daily_readings(spark, base_dir):
    return obs_ops.daily_readings(_current(spark, base_dir))


def complete_day_filter(spark, base_dir):
    return obs_ops.complete_day_filter(obs_ops.daily_readings(_current(spark, base_dir)))


def temperature_observations(spark, base_dir):
    return obs_ops.measure_observations(tables.daily_lines(spark, base_dir),
                                        _stations(spark, base_dir), "temperature")


def pressure_observations(spark, base_dir):
    return obs_ops.measure_observations(tables.daily_lines(spark, base_dir),
                                        _stations(spark, base_dir), "pressure")


def humidity_observations(spark, base_dir):
    return obs_ops.measure_observations(tables.daily_lines(spark, base_dir),
                                        _stations(spark, base_dir), "humidity")


def all_observations(spark, base_dir):
    return _observations(spark, base_dir)


def station_enrich(spark, base_dir):
    return obs_ops.station_enrich(_current(spark, base_dir), _stations(spark, base_dir))


def line_quarantine(spark, base_dir):
    return obs_ops.line_quarantine(tables.daily_lines(spark, base_dir),
                                   _stations(spark, base_dir))


def preprocess_observations(spark, base_dir):
    """The cleaning job; returns the observation rows it wrote."""
    out = cleaning.preprocess(tables.daily_lines(spark, base_dir),
                              tables.station_list(spark, base_dir),
                              scratch_path(spark, "preprocess"))
    return cleaning.read_observations(spark, out.observations)


def observation_sink(spark, base_dir):
    """Observations written as interchange folders and read back."""
    path = scratch_path(spark, "observation-folders")
    writers.write_observation_folders(_observations(spark, base_dir), path)
    return archive.read_observation_folders(spark, path)


def observation_upsert(spark, base_dir):
    """Build up to the checkpoint, then apply the files fetched after it."""
    out = scratch_path(spark, "upsert")
    lines = tables.daily_lines(spark, base_dir)
    stations_list = tables.station_list(spark, base_dir)
    cleaning.build_until(lines, stations_list, out, UPSERT_CHECKPOINT)
    cleaning.upsert_since(lines, stations_list, out)
    return cleaning.read_file_observations(spark, out).drop("yyyymm")


def backfill_months(spark, base_dir):
    """Rebuild the backfill months and return their rows."""
    out = scratch_path(spark, "backfill")
    months = cleaning.backfill_months(tables.daily_lines(spark, base_dir),
                                      tables.station_list(spark, base_dir), out,
                                      BACKFILL_FIRST, BACKFILL_LAST)
    return (cleaning.read_file_observations(spark, out)
            .filter(F.col("yyyymm").isin(months))
            .select("yyyymm", *[c for c in cleaning.FILE_OBS_COLUMNS if c != "file_path"]))


def stream_observations(spark, base_dir):
    """Stream daily_lines through the cleaning stream; the result is the
    observation table after the whole input has streamed."""
    root = scratch_path(spark, "observation-stream")
    lines = read_table_stream(spark, base_dir, "daily_lines")
    query = obs_stream.start_observation_stream(lines, _stations(spark, base_dir), root)
    query.awaitTermination()
    return obs_stream.read_stream_observations(spark, root)


def fetch_outages(spark, base_dir):
    return outages.fetch_outages(tables.fetch_log(spark, base_dir))


# --------------------------------------------------------------- archive

def observation_scan(spark, base_dir):
    return archive.observation_scan(tables.obs_archive(spark, base_dir))


def archive_quarantine(spark, base_dir):
    return archive.archive_quarantine(tables.obs_archive(spark, base_dir))


def archive_profile(spark, base_dir):
    return archive.archive_profile(archive.observation_scan(tables.obs_archive(spark, base_dir)))


def archive_models(spark, base_dir):
    return regression.linear_fit(archive.observation_scan(tables.obs_archive(spark, base_dir)))


def archive_backtest(spark, base_dir):
    models = _archive_models(spark, base_dir)
    obs = _observations(spark, base_dir)
    err = regression.prediction_by_measure(models) - F.col("value")
    return regression.error_summary(obs, err)


def model_drift(spark, base_dir):
    stations = _stations(spark, base_dir)
    fresh = _models(spark, base_dir, stations)
    old = _archive_models(spark, base_dir)
    return scoring.model_drift(stations, fresh, old)


# -------------------------------------------------------------- profiles

def observation_profile(spark, base_dir):
    return profiles.observation_profile(_observations(spark, base_dir))


def station_coverage(spark, base_dir):
    readings = obs_ops.daily_readings(_current(spark, base_dir))
    return profiles.station_coverage(readings, _stations(spark, base_dir))


def monthly_means(spark, base_dir):
    return profiles.monthly_means(_observations(spark, base_dir))


def approx_value_quantiles(spark, base_dir):
    return profiles.approx_value_quantiles(_observations(spark, base_dir))


def approx_station_days(spark, base_dir):
    return profiles.approx_station_days(_observations(spark, base_dir))


def merged_profiles(spark, base_dir):
    """Summarise the archive and every month once; profile from the summaries."""
    path = scratch_path(spark, "profile-summaries")
    running_profiles.add_summaries(archive.observation_scan(tables.obs_archive(spark, base_dir)), path)
    running_profiles.add_summaries(_observations(spark, base_dir), path)
    return running_profiles.running_profiles(spark, path)


def heatwaves(spark, base_dir):
    return heat.heatwaves(_observations(spark, base_dir))


def _daily_residuals(spark, base_dir):
    """Models, and the daily residuals against them, kept because they are read often."""
    obs = _observations(spark, base_dir)
    models = regression.fit_linear_models(obs)
    return models, kept(neighbours.daily_residuals(obs, models), "daily-residuals")


def fill_gaps(spark, base_dir):
    models, residuals = _daily_residuals(spark, base_dir)
    return neighbours.fill_gaps(residuals, models)


def station_breaks(spark, base_dir):
    return breaks.station_breaks(kept(breaks.daily_steps(_observations(spark, base_dir)), "daily-steps"))


# ------------------------------------------------------------ regression

def labeled_features(spark, base_dir):
    return regression.labeled_features(_observations(spark, base_dir))


def train_test_split(spark, base_dir):
    return regression.train_test_split(_observations(spark, base_dir), SPLIT_SEED)


def scaler_fit(spark, base_dir):
    return regression.scaler_fit(_observations(spark, base_dir))


def scaler_transform(spark, base_dir):
    return regression.scaler_transform(_observations(spark, base_dir))


def linear_fit(spark, base_dir):
    return regression.linear_fit(_observations(spark, base_dir))


def train_models(spark, base_dir):
    return regression.train_models(_observations(spark, base_dir), SPLIT_SEED,
                                   scratch_path(spark, "models"))


def holdout_evaluation(spark, base_dir):
    return regression.holdout_evaluation(_observations(spark, base_dir), SPLIT_SEED)


def fit_quality(spark, base_dir):
    obs = _observations(spark, base_dir)
    return regression.fit_quality(obs, regression.fit_linear_models(obs))


def gradient_fit(spark, base_dir):
    return regression.gradient_fit(_observations(spark, base_dir))


def station_residuals(spark, base_dir):
    obs = _observations(spark, base_dir)
    return regression.station_residuals(obs, regression.fit_linear_models(obs))


def station_month_anomalies(spark, base_dir):
    obs = _observations(spark, base_dir)
    return regression.station_month_anomalies(obs, regression.fit_linear_models(obs))


def condition_model(spark, base_dir):
    """Fit the condition model, keep it, and test it on the held-out days."""
    days = kept(conditions.observed_conditions(_current(spark, base_dir), _stations(spark, base_dir)), "condition-days")
    held_out = conditions.is_held_out(SPLIT_SEED)
    path = scratch_path(spark, "condition-model")
    conditions.fit_condition_model(days.filter(~held_out)).write().save(path)
    scored = conditions.add_condition_chances(days.filter(held_out), conditions.load_condition_model(path),
                                              F.col("obs_date"))
    return scored.drop("latitude", "longitude", "altitude")


# --------------------------------------------------------------- scoring

def _requests(spark, base_dir):
    return tables.score_requests(spark, base_dir)


def request_validation(spark, base_dir):
    return scoring.request_validation(_requests(spark, base_dir), _stations(spark, base_dir))


def request_features(spark, base_dir):
    return scoring.request_features(_requests(spark, base_dir), _stations(spark, base_dir), ZONE)


def _report(spark, base_dir):
    stations = _stations(spark, base_dir)
    return scoring.weather_report(_requests(spark, base_dir), stations,
                                  _models(spark, base_dir, stations), ZONE)


def batch_predict(spark, base_dir):
    return _report(spark, base_dir).select("request_id", "temperature", "pressure", "humidity")


def request_temperature(spark, base_dir):
    return _report(spark, base_dir).select("request_id", "temperature")


def classify_conditions(spark, base_dir):
    stations = _stations(spark, base_dir)
    feats = scoring.request_features(_requests(spark, base_dir), stations, ZONE)
    scored = scoring.add_condition(scoring.add_predictions(feats, _models(spark, base_dir,
                                                                          stations)))
    return scored.select("request_id", "hour", "temperature", "humidity", "condition")


def format_report(spark, base_dir):
    return _report(spark, base_dir).select("request_id", "line")


def weather_report(spark, base_dir):
    """The scoring job: fit on the cleaned observations, write the report
    records, the report lines (text) and the rejected requests; returns the
    report records read back."""
    stations = _stations(spark, base_dir)
    out, _ = scoring_plan.run_scoring(_observations(spark, base_dir, stations),
                                      _requests(spark, base_dir), stations,
                                      scratch_path(spark, "weather-report"), ZONE)
    return scoring_plan.read_report(spark, out)


def versioned_weather_report(spark, base_dir):
    """Score each request with the models as they stood when its month began."""
    return scoring_plan.run_versioned_scoring(tables.daily_lines(spark, base_dir), _requests(spark, base_dir),
                                              _stations(spark, base_dir), scratch_path(spark, "versioned-report"),
                                              ZONE)


def forecast_verification(spark, base_dir):
    """Errors of the weather report against the readings nearest in time."""
    stations = _stations(spark, base_dir)
    obs = _observations(spark, base_dir, stations)
    report = scoring.weather_report(_requests(spark, base_dir), stations, regression.fit_linear_models(obs), ZONE)
    return verification.forecast_verification(report, obs, ZONE)


def report_sink(spark, base_dir):
    """Report lines written as text files and read back."""
    path = scratch_path(spark, "report-lines")
    writers.write_text_lines(_report(spark, base_dir), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def prediction_grid(spark, base_dir):
    stations = _stations(spark, base_dir)
    return scoring.prediction_grid(stations, _models(spark, base_dir, stations))


def prediction_range_check(spark, base_dir):
    return requests.prediction_range_check(_report(spark, base_dir))


def condition_counts(spark, base_dir):
    stations = _stations(spark, base_dir)
    return requests.condition_counts(_requests(spark, base_dir), stations,
                                     _models(spark, base_dir, stations), ZONE)


def top_requested_stations(spark, base_dir):
    return requests.top_requested_stations(scoring.timed_requests(_requests(spark, base_dir)),
                                           _stations(spark, base_dir))


def request_arrival_delay(spark, base_dir):
    return requests.request_arrival_delay(_requests(spark, base_dir), _stations(spark, base_dir))


def approx_top_stations(spark, base_dir):
    return requests.heavy_stations(scoring.timed_requests(_requests(spark, base_dir)), 0.01,
                                   _stations(spark, base_dir))


def request_table(spark, base_dir):
    return requests.request_table(_stations(spark, base_dir), SAMPLE_SIZE, SAMPLE_SEED,
                                  SAMPLE_AS_OF)


def sample_report(spark, base_dir):
    """Draw the stand-in requests and score them like any request."""
    stations = _stations(spark, base_dir)
    drawn = requests.request_table(stations, SAMPLE_SIZE, SAMPLE_SEED, SAMPLE_AS_OF)
    report = scoring.weather_report(drawn, stations, _models(spark, base_dir, stations), ZONE)
    return report.select("request_id", "station_id", "ts", "condition", "line")


def stream_weather_report(spark, base_dir):
    """Stream score_requests through the scoring stream; the result is the
    report after the whole input has streamed."""
    root = scratch_path(spark, "report-stream")
    stations = _stations(spark, base_dir)
    stream = read_table_stream(spark, base_dir, "score_requests")
    query = score_stream.start_report_stream(stream, stations,
                                             _models(spark, base_dir, stations), root, ZONE)
    query.awaitTermination()
    return score_stream.read_stream_report(spark, root).select(
        "request_id", "station_id", "ts", "condition", "line")


def stream_condition_counts(spark, base_dir):
    root = scratch_path(spark, "condition-count-stream")
    stations = _stations(spark, base_dir)
    stream = read_table_stream(spark, base_dir, "score_requests")
    query = score_stream.start_condition_count_stream(
        stream, stations, _models(spark, base_dir, stations), root, ZONE)
    query.awaitTermination()
    return score_stream.read_condition_counts(spark, root)
