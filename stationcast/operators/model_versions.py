"""Monthly versions of the models, and scoring with the version of a request's day.

The version of a month is fitted on the files as they stood when the month began:
each file counts with its latest fetch before that. Files change rarely, so their
rows are summed up once for each span of months in which a fetch was current; a
month's model then comes from the sums of all spans that cover it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.functions.timefns import utc_month_number
from stationcast.operators.observations import observations_from_current
from stationcast.operators.regression import (COEFFICIENTS, MODEL_COLUMNS, MODEL_SCHEMA, feature_moments,
                                              has_unique_fit, merge_moments, model_from_moments)
from stationcast.operators.scoring import add_condition
from stationcast.schemas import FEATURES, MEASURES

_OPEN_END = 1 << 30


def month_name(number: int) -> str:
    return f"{number // 12:04d}-{number % 12 + 1:02d}"


def fetch_spans(daily_lines: DataFrame) -> DataFrame:
    """file_path, fetched_at, and the first and last month that begins with this
    fetch as the file's latest one. Fetches never current at such a time drop out."""
    fetches = (daily_lines.select("file_path", "fetched_at").distinct()
               .withColumn("month", utc_month_number(F.col("fetched_at"))))
    following = F.lead("month").over(Window.partitionBy("file_path").orderBy("fetched_at"))
    return (fetches.select("file_path", "fetched_at", (F.col("month") + 1).alias("first_month"),
                           F.coalesce(following, F.lit(_OPEN_END)).alias("last_month"))
            .filter("first_month <= last_month"))


def fit_versions(daily_lines: DataFrame, stations: DataFrame, months: list[int]) -> list[dict]:
    """One row for each month (as a month number) and measure whose least-squares
    model is unique: ``model_month`` and the columns of a kept model."""
    lines = (daily_lines.join(fetch_spans(daily_lines), ["file_path", "fetched_at"])
             .select("file_path", "fetched_at", "line_no", "line", "first_month", "last_month").distinct())
    spans = ["first_month", "last_month"]
    # One row for each measure and span of months; their number doesn't grow with the files.
    sums = [r.asDict() for r in feature_moments(observations_from_current(lines, stations, keep=spans),
                                                ("measure", *spans)).collect()]
    versions = []
    for month in sorted(months):
        for measure in MEASURES:
            then = [r for r in sums if r["measure"] == measure.name and r["first_month"] <= month <= r["last_month"]]
            moments = merge_moments(then) if then else None
            if moments and has_unique_fit(moments):
                versions.append({"model_month": month_name(month),
                                 **model_from_moments(moments, measure.name).as_row()})
    return versions


def save_versions(spark: SparkSession, versions: list[dict], path: str) -> None:
    """Keep model versions with their scalers at ``path``, which must be new."""
    frame = spark.createDataFrame(versions or [], f"model_month string, {MODEL_SCHEMA}")
    frame.select("model_month", *MODEL_COLUMNS).coalesce(1).write.parquet(path)


def load_versions(spark: SparkSession, path: str) -> DataFrame:
    """Versions kept by ``save_versions``: one row for each month, with each
    measure's coefficients as a struct (null without a model)."""
    models = spark.read.schema(f"model_month string, {MODEL_SCHEMA}").parquet(path)
    own = [F.max(F.when(F.col("measure") == m.name, F.struct(*COEFFICIENTS))).alias(f"{m.name}_model")
           for m in MEASURES]
    return models.groupBy("model_month").agg(*own)


def score_with_versions(features: DataFrame, versions: DataFrame) -> DataFrame:
    """Predictions and condition of feature rows with the models of their
    ``model_month``; null where that month has no model for the measure."""
    # There is one version a month, so this side stays small.
    scored = features.join(F.broadcast(versions), "model_month", "left")
    for measure in MEASURES:
        model = F.col(f"{measure.name}_model")
        value = model["intercept"]
        for feature in FEATURES:
            value = value + model[f"w_{feature}"] * F.col(feature).cast("double")
        scored = scored.withColumn(measure.name, value)
    return add_condition(scored)
