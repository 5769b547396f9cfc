"""The per-measure models as Spark ML pipelines.

``fit_linear_models`` solves least squares from one aggregation and is the
fast path. This module fits the same models as Spark ML pipelines
(assembler, standard scaler with mean and deviation, normal-equation linear
regression without penalty), for teams that keep models with Spark ML's
writers and load them elsewhere. Everything runs in the JVM. A pipeline
converts to a ``LinearModel`` in original units, so both paths score
through the same expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.regression import LinearModel
from stationcast.schemas import FEATURES, MEASURES


def measure_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"x_{f}" for f in FEATURES], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    regression = LinearRegression(featuresCol="features", labelCol="value", solver="normal",
                                  regParam=0.0, elasticNetParam=0.0, standardization=False,
                                  fitIntercept=True)
    return Pipeline(stages=[assembler, scaler, regression])


def _inputs(obs: DataFrame) -> DataFrame:
    return obs.select("measure", "value",
                      *[F.col(f).cast("double").alias(f"x_{f}") for f in FEATURES])


def fit_pipelines(obs: DataFrame, measures=MEASURES) -> dict[str, PipelineModel]:
    """One fitted pipeline per measure present in ``obs``."""
    rows = _inputs(obs)
    out = {}
    for m in measures:
        part = rows.filter(F.col("measure") == m.name)
        if part.limit(1).count():
            out[m.name] = measure_pipeline().fit(part)
    return out


def to_linear_model(measure: str, model: PipelineModel) -> LinearModel:
    """Coefficients in original units: w = z / std, intercept = b - w . mean
    (a feature with deviation 0 gets weight 0)."""
    scaler, regression = model.stages[1], model.stages[2]
    means = [float(v) for v in scaler.mean]
    stds = [float(v) for v in scaler.std]
    z = [float(v) for v in regression.coefficients]
    weights = [zi / s if s > 0 else 0.0 for zi, s in zip(z, stds)]
    intercept = float(regression.intercept) - sum(w * m for w, m in zip(weights, means))
    n_rows = int(regression.summary.numInstances) if regression.hasSummary else 0
    return LinearModel(measure, intercept, tuple(weights), tuple(means), tuple(stds), n_rows)
