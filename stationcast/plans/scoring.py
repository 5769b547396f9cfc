"""The scoring job: fit, score, and write the report with its rejects.

Models are fitted on the cleaned observations first (one aggregation), then
every distinct request is classified once: valid requests are scored and
written as report records (Parquet) and report lines (text), invalid ones
are set aside with their reason. All three outputs are replaced on rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.timefns import utc_month_number
from stationcast.operators import model_versions
from stationcast.operators.regression import LinearModel, fit_linear_models
from stationcast.operators.scoring import add_local_time, classify_requests, score

REPORT_COLUMNS = ["request_id", "station_id", "ts", "temperature", "pressure", "humidity",
                  "condition", "line"]


@dataclass(frozen=True)
class ScoringOutput:
    report: str
    lines: str
    rejected: str


def run_scoring(observations: DataFrame, requests: DataFrame, stations: DataFrame,
                out_dir: str, zone: str) -> tuple[ScoringOutput, dict[str, LinearModel]]:
    """Fit the per-measure models on ``observations``, score ``requests``
    and write the report records, report lines and rejected requests below
    ``out_dir``. Returns the output paths and the fitted models."""
    models = fit_linear_models(observations)
    out = ScoringOutput(f"{out_dir}/report", f"{out_dir}/lines", f"{out_dir}/rejected")
    classified = classify_requests(requests, stations)
    report = score(add_local_time(classified.filter(F.col("reason").isNull()), zone), models)
    report.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(out.report)
    # The lines are re-read from the written records, so scoring runs once.
    spark = requests.sparkSession
    (spark.read.parquet(out.report).select(F.col("line").alias("value"))
     .write.mode("overwrite").text(out.lines))
    (classified.filter(F.col("reason").isNotNull())
     .select("request_id", "station_id", "ts", "reason")
     .write.mode("overwrite").parquet(out.rejected))
    return out, models


def read_report(spark: SparkSession, out: ScoringOutput) -> DataFrame:
    return spark.read.parquet(out.report).select(*REPORT_COLUMNS)


VERSIONED_COLUMNS = ["request_id", "station_id", "ts", "model_month", "temperature", "pressure", "humidity",
                     "condition"]


def run_versioned_scoring(daily_lines: DataFrame, requests: DataFrame, stations: DataFrame,
                          out_dir: str, zone: str) -> DataFrame:
    """Score every valid request with the models of the month in which it arrived.

    Each request is classified once and written with its reason (null if valid)
    below ``out_dir``; the model versions are fitted for the months found there,
    saved beside them and loaded again for scoring, as a later job would. Returns
    the scored requests.
    """
    spark = requests.sparkSession
    classified = add_local_time(classify_requests(requests, stations), zone)
    classified.withColumn("arrived", utc_month_number(F.col("received_at"))).write.parquet(f"{out_dir}/requests")
    valid = spark.read.parquet(f"{out_dir}/requests").filter(F.col("reason").isNull())
    months = [r["arrived"] for r in valid.select("arrived").distinct().collect()]
    model_versions.save_versions(spark, model_versions.fit_versions(daily_lines, stations, months),
                                 f"{out_dir}/models")
    arrived = F.format_string("%04d-%02d", F.floor(F.col("arrived") / 12), F.col("arrived") % 12 + 1)
    return model_versions.score_with_versions(
        valid.withColumn("model_month", arrived),
        model_versions.load_versions(spark, f"{out_dir}/models")).select(*VERSIONED_COLUMNS)


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests that ``run_versioned_scoring`` set aside, with the reason."""
    return (spark.read.parquet(f"{out_dir}/requests").filter(F.col("reason").isNotNull())
            .select("request_id", "station_id", "ts", "reason"))
