"""Per-measure linear regression from sufficient statistics.

Every model here is ordinary least squares on five features (month, hour,
latitude, longitude, altitude) with an intercept. Least squares depends on
the data only through the feature and label means and their covariance
matrix, so one partial aggregation per measure (a handful of doubles per
partition, merged across the cluster) replaces any iterative pass over the
rows. Only that one row per measure reaches the driver, where the 5 x 5
solve (or the gradient-descent loop) runs in numpy; no Python runs on the
executors.

Coefficients are reported in original units; the standardised weights
(features scaled by the training means and sample deviations) are kept for
models that are applied to standardised features.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.hashing import uniform
from stationcast.schemas import FEATURES

VARIABLES = FEATURES + ("value",)
COEFFICIENTS = ("intercept",) + tuple(f"w_{f}" for f in FEATURES)


def _cov_name(a: str, b: str) -> str:
    return f"cov_{a}_{b}"


def feature_moments(obs: DataFrame, group_cols=("measure",)) -> DataFrame:
    """Count, means and sample covariances of the features and the label.

    All aggregates are partial (merged per partition before the shuffle), so
    a measure that holds a third of all rows costs no more than any other.
    """
    cols = {f: F.col(f).cast("double") for f in VARIABLES}
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(cols[f]).alias(f"mean_{f}") for f in VARIABLES]
    aggs += [F.covar_samp(cols[a], cols[b]).alias(_cov_name(a, b))
             for a, b in itertools.combinations_with_replacement(VARIABLES, 2)]
    return obs.groupBy(*group_cols).agg(*aggs)


def _cov_matrix(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample covariance of the features, their covariance with the label, and means."""
    k = len(FEATURES)
    sxx = np.zeros((k, k))
    sxy = np.zeros(k)
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            key = _cov_name(*sorted((a, b), key=VARIABLES.index))
            sxx[i, j] = row[key]
        sxy[i] = row[_cov_name(a, "value")]
    means = np.array([row[f"mean_{f}"] for f in FEATURES])
    return np.nan_to_num(sxx), np.nan_to_num(sxy), means


def solve_least_squares(row) -> dict:
    """Least squares from one moments row.

    Solved on the correlation scale (features divided by their sample
    deviation) for conditioning; a constant feature gets weight 0.
    """
    sxx, sxy, means = _cov_matrix(row)
    std = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    live = std > 0
    w = np.zeros(len(FEATURES))
    if live.any():
        d = std[live]
        corr = sxx[np.ix_(live, live)] / np.outer(d, d)
        rhs = sxy[live] / d
        try:
            v = np.linalg.solve(corr, rhs)
        except np.linalg.LinAlgError:
            v = np.linalg.lstsq(corr, rhs, rcond=None)[0]
        w[live] = v / d
    mean_y = row["mean_value"]
    out = {"intercept": float(mean_y - w @ means)}
    out.update({f"w_{f}": float(w[i]) for i, f in enumerate(FEATURES)})
    out.update({f"mean_{f}": float(means[i]) for i, f in enumerate(FEATURES)})
    out.update({f"std_{f}": float(std[i]) for i, f in enumerate(FEATURES)})
    out.update({f"z_{f}": float(w[i] * std[i]) for i, f in enumerate(FEATURES)})
    out["z_intercept"] = float(mean_y)
    return out


def merge_moments(rows: list[dict]) -> dict:
    """The moments of several groups' rows together, from each group's moments."""
    n = sum(r["n"] for r in rows)
    means = np.array([[r[f"mean_{f}"] for f in VARIABLES] for r in rows], float)
    weights = np.array([r["n"] for r in rows], float)
    mean = weights @ means / n
    out = {"n": n, **{f"mean_{f}": float(m) for f, m in zip(VARIABLES, mean)}}
    for (i, a), (j, b) in itertools.combinations_with_replacement(enumerate(VARIABLES), 2):
        within = sum((r["n"] - 1) * r[_cov_name(a, b)] for r in rows if r["n"] > 1)
        between = float(weights @ ((means[:, i] - mean[i]) * (means[:, j] - mean[j])))
        out[_cov_name(a, b)] = (within + between) / (n - 1) if n > 1 else 0.0
    return out


def has_unique_fit(row, tolerance: float = 1e-10) -> bool:
    """Whether one set of coefficients fits best: no feature is constant or
    follows from the others (up to rounding)."""
    sxx, _, _ = _cov_matrix(row)
    std = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    if (std <= tolerance).any():
        return False
    return bool(np.linalg.eigvalsh(sxx / np.outer(std, std))[0] > tolerance)


MODEL_COLUMNS = (["measure", "n_rows", *COEFFICIENTS]
                 + [f"mean_{f}" for f in FEATURES] + [f"std_{f}" for f in FEATURES]
                 + [f"z_{f}" for f in FEATURES] + ["z_intercept"])
MODEL_SCHEMA = ("measure string, n_rows long, "
                + ", ".join(f"{c} double" for c in MODEL_COLUMNS[2:]))


@dataclass(frozen=True)
class LinearModel:
    """A fitted model kept on the driver for scoring: coefficients in
    original units plus the scaler (means, sample deviations) it was fitted
    with. A handful of doubles per measure."""

    measure: str
    intercept: float
    weights: tuple[float, ...]
    means: tuple[float, ...] = ()
    stds: tuple[float, ...] = ()
    n_rows: int = 0

    def predict(self, features: dict[str, Column] | None = None) -> Column:
        """intercept + sum(w_f * f) as a Column (unclamped)."""
        features = features or {}
        expr = F.lit(self.intercept)
        for w, f in zip(self.weights, FEATURES):
            expr = expr + F.lit(w) * features.get(f, F.col(f)).cast("double")
        return expr

    def as_row(self) -> dict:
        out = {"measure": self.measure, "n_rows": int(self.n_rows),
               "intercept": self.intercept}
        out.update({f"w_{f}": w for f, w in zip(FEATURES, self.weights)})
        out.update({f"mean_{f}": m for f, m in zip(FEATURES, self.means)})
        out.update({f"std_{f}": s for f, s in zip(FEATURES, self.stds)})
        out.update({f"z_{f}": w * s for f, w, s in zip(FEATURES, self.weights, self.stds)})
        mean_y = self.intercept + sum(w * m for w, m in zip(self.weights, self.means))
        out["z_intercept"] = mean_y
        return out


def model_from_moments(row, measure: str) -> LinearModel:
    fit = solve_least_squares(row)
    return LinearModel(measure=measure, intercept=fit["intercept"],
                       weights=tuple(fit[f"w_{f}"] for f in FEATURES),
                       means=tuple(fit[f"mean_{f}"] for f in FEATURES),
                       stds=tuple(fit[f"std_{f}"] for f in FEATURES),
                       n_rows=int(row["n"]))


def fit_linear_models(obs: DataFrame) -> dict[str, LinearModel]:
    """Fit one least-squares model per measure.

    One aggregation job; only one moments row per measure reaches the
    driver, where the small solve runs.
    """
    return {r["measure"]: model_from_moments(r.asDict(), r["measure"])
            for r in feature_moments(obs).collect()}


def models_frame(spark, models: dict[str, LinearModel]) -> DataFrame:
    """The models as a small DataFrame, one row per measure."""
    rows = [m.as_row() for _, m in sorted(models.items())]
    return spark.createDataFrame(rows or [], MODEL_SCHEMA).select(*MODEL_COLUMNS)


def fit_models(obs: DataFrame) -> DataFrame:
    return models_frame(obs.sparkSession, fit_linear_models(obs))


def linear_fit(obs: DataFrame) -> DataFrame:
    """The per-measure coefficients in original units, with n_rows."""
    return fit_models(obs).select("measure", "n_rows", *COEFFICIENTS)


def collect_models(models: DataFrame) -> dict[str, LinearModel]:
    """Models from a frame shaped like ``fit_models``' output."""
    out = {}
    for row in models.collect():
        d = row.asDict()
        out[d["measure"]] = LinearModel(
            measure=d["measure"], intercept=d["intercept"],
            weights=tuple(d[f"w_{f}"] for f in FEATURES),
            means=tuple(d.get(f"mean_{f}") or 0.0 for f in FEATURES),
            stds=tuple(d.get(f"std_{f}") or 0.0 for f in FEATURES),
            n_rows=int(d.get("n_rows") or 0))
    return out


def save_models(spark, models: dict[str, LinearModel], path: str) -> None:
    """Keep the models with their scalers at ``path``, which must be new."""
    models_frame(spark, models).write.parquet(path)


def load_models(spark, path: str) -> dict[str, LinearModel]:
    """Models kept by ``save_models``, ready for any scoring job."""
    return collect_models(spark.read.parquet(path))


def prediction_by_measure(models: dict[str, LinearModel]) -> Column:
    """The prediction of the row's own measure's model (null for others)."""
    expr = None
    for name, model in models.items():
        cond = F.col("measure") == F.lit(name)
        expr = F.when(cond, model.predict()) if expr is None else expr.when(cond, model.predict())
    return expr if expr is not None else F.lit(None).cast("double")


# ---------------------------------------------------------------- features

def labeled_features(obs: DataFrame) -> DataFrame:
    """measure, features (five doubles in fixed order) and label."""
    return obs.select("measure",
                      F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"),
                      F.col("value").alias("label"))


def split_side(seed: int, train_share: float = 0.8) -> Column:
    """'train' with probability ``train_share``, else 'test'. The draw hashes
    the seed with the row's station, date, measure and hour only, so it is
    the same on every rerun and partitioning."""
    u = uniform(seed, "split", F.col("station_id"), F.col("obs_date"),
                F.col("measure"), F.col("hour"))
    return F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(obs: DataFrame, seed: int, train_share: float = 0.8) -> DataFrame:
    return obs.withColumn("split", split_side(seed, train_share))


def scaler_fit(obs: DataFrame) -> DataFrame:
    """Per measure and feature: mean and sample standard deviation (0 for a
    constant feature)."""
    aggs = []
    for f in FEATURES:
        aggs.append(F.avg(F.col(f).cast("double")).alias(f"mean_{f}"))
        aggs.append(F.coalesce(F.stddev_samp(F.col(f).cast("double")), F.lit(0.0))
                    .alias(f"std_{f}"))
    stats = obs.groupBy("measure").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"),
                                 F.col(f"mean_{f}").alias("mean"),
                                 F.col(f"std_{f}").alias("std")) for f in FEATURES])
    return stats.select("measure", F.inline(entries))


def standardize(obs: DataFrame, stats: DataFrame) -> DataFrame:
    """Add z_f = (f - mean) / std per feature with the row's measure's
    statistics (0 when std is 0). The statistics are brought to the driver
    (one row per measure and feature) and inlined as literals."""
    table: dict[str, dict[str, tuple[float, float]]] = {}
    for r in stats.collect():
        table.setdefault(r["measure"], {})[r["feature"]] = (r["mean"], r["std"])
    out = obs
    for f in FEATURES:
        expr = None
        for measure, feats in table.items():
            mean, std = feats[f]
            z = (F.lit(0.0) if not std else
                 (F.col(f).cast("double") - F.lit(mean)) / F.lit(std))
            cond = F.col("measure") == F.lit(measure)
            expr = F.when(cond, z) if expr is None else expr.when(cond, z)
        out = out.withColumn(f"z_{f}", expr if expr is not None else F.lit(None).cast("double"))
    return out


def scaler_transform(obs: DataFrame) -> DataFrame:
    z = standardize(obs, scaler_fit(obs))
    return z.select("station_id", "obs_date", "measure", "hour",
                    *[f"z_{f}" for f in FEATURES], F.col("value").alias("label"))


# ------------------------------------------------------------ evaluation

def error_summary(scored: DataFrame, error: Column, group_cols=("measure",)) -> DataFrame:
    """n_rows, rmse, mae and bias of ``error`` per group."""
    e = error
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("bias"))


def fit_quality(obs: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """n_rows, rmse, mae and r2 of each measure's model over its rows."""
    pred = prediction_by_measure(models)
    resid = F.col("value") - pred
    return (obs.groupBy("measure")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(resid * resid).alias("sse"),
                 F.avg(F.abs(resid)).alias("mae"),
                 F.var_pop("value").alias("var_value"))
            .select("measure", "n_rows",
                    F.sqrt(F.col("sse") / F.col("n_rows")).alias("rmse"),
                    "mae",
                    (F.lit(1.0) - F.col("sse") / (F.col("var_value") * F.col("n_rows")))
                    .alias("r2")))


def station_residuals(obs: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    resid = F.col("value") - prediction_by_measure(models)
    return (obs.groupBy("station_id", "measure")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg(resid).alias("mean_residual"),
                 F.sqrt(F.avg(resid * resid)).alias("rmse")))


# ------------------------------------------------------------ training

TRAIN_COLUMNS = ["measure", "n_train", "n_test", *COEFFICIENTS, "test_rmse"]
TRAIN_SCHEMA = ("measure string, n_train long, n_test long, "
                + ", ".join(f"{c} double" for c in COEFFICIENTS) + ", test_rmse double")


def _test_rmse(model: LinearModel, test_row) -> float | None:
    """RMSE of the model on the rows summarised by ``test_row``, from their
    means and covariances: E[(y - a - w.x)^2] = var(r) + mean(r)^2."""
    n = test_row["n"]
    if not n:
        return None
    sxx, sxy, means = _cov_matrix(test_row)
    w = np.array(model.weights)
    var_y = test_row[_cov_name("value", "value")]
    var_y = 0.0 if var_y is None or np.isnan(var_y) else var_y
    var_r = var_y - 2.0 * w @ sxy + w @ sxx @ w
    var_r = max(var_r, 0.0) * (n - 1) / n
    mean_r = test_row["mean_value"] - model.intercept - w @ means
    return float(np.sqrt(var_r + mean_r * mean_r))


@dataclass(frozen=True)
class TrainedModels:
    """Per-measure models fitted on the train side, with the train scaler,
    plus the row counts and test RMSE of the split."""

    models: dict[str, LinearModel]
    summary: list[dict]

    def frame(self, spark) -> DataFrame:
        return spark.createDataFrame(self.summary or [], TRAIN_SCHEMA).select(*TRAIN_COLUMNS)


def fit_trained_models(obs: DataFrame, seed: int, train_share: float = 0.8) -> TrainedModels:
    """Fit each measure on its train rows (scaler from train rows only) and
    compute the test RMSE. One aggregation pass serves both sides: the
    moments are grouped by (measure, split)."""
    split = train_test_split(obs, seed, train_share)
    sides: dict[str, dict[str, dict]] = {}
    for r in feature_moments(split, group_cols=("measure", "split")).collect():
        sides.setdefault(r["measure"], {})[r["split"]] = r.asDict()
    models, summary = {}, []
    for measure, side in sorted(sides.items()):
        train, test = side.get("train"), side.get("test")
        if train is None:
            continue
        model = model_from_moments(train, measure)
        models[measure] = model
        row = {"measure": measure, "n_train": int(train["n"]),
               "n_test": int(test["n"]) if test else 0,
               "intercept": model.intercept,
               "test_rmse": _test_rmse(model, test) if test else None}
        row.update({f"w_{f}": w for f, w in zip(FEATURES, model.weights)})
        summary.append(row)
    return TrainedModels(models, summary)


def train_models(obs: DataFrame, seed: int, path: str, train_share: float = 0.8) -> DataFrame:
    """Train on the train side, keep scalers and models at ``path`` (see
    ``load_models``) and return one summary row per measure."""
    trained = fit_trained_models(obs, seed, train_share)
    save_models(obs.sparkSession, trained.models, path)
    return trained.frame(obs.sparkSession)


def holdout_evaluation(obs: DataFrame, seed: int, train_share: float = 0.8) -> DataFrame:
    """Score the held-out rows with the model trained on the others."""
    models = fit_trained_models(obs, seed, train_share).models
    test = train_test_split(obs, seed, train_share).filter(F.col("split") == "test")
    err = prediction_by_measure(models) - F.col("value")
    return (error_summary(test, err)
            .select("measure", F.col("n_rows").alias("n_test"), "rmse", "mae", "bias"))


# --------------------------------------------------------- gradient descent

GRADIENT_SCHEMA = ("measure string, iterations int, intercept double, "
                   + ", ".join(f"w_{f} double" for f in FEATURES) + ", rmse double")


def gradient_descent(row, step: float = 0.1, max_iter: int = 1000, tol: float = 1e-3) -> dict:
    """Batch gradient descent on standardised features plus a constant.

    The gradient at w is mean((w.x - y) x) = M w - b, where M is the mean
    outer product of the standardised features and b the mean of y x; both
    follow from the moments row, so no iteration touches the data again.
    """
    n = row["n"]
    sxx, sxy, means = _cov_matrix(row)
    k = len(FEATURES)
    std = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    scale = np.where(std > 0, std, 1.0)
    shrink = (n - 1) / n if n > 1 else 0.0
    m = np.zeros((k + 1, k + 1))
    m[:k, :k] = sxx * shrink / np.outer(scale, scale)
    m[:k, :k][:, std == 0] = 0.0
    m[:k, :k][std == 0, :] = 0.0
    m[k, k] = 1.0
    mean_y = row["mean_value"]
    b = np.zeros(k + 1)
    b[:k] = np.where(std > 0, sxy * shrink / scale, 0.0)
    b[k] = mean_y
    var_y = row[_cov_name("value", "value")]
    var_y = 0.0 if var_y is None or np.isnan(var_y) else var_y
    mean_y2 = var_y * shrink + mean_y * mean_y
    w = np.zeros(k + 1)
    t = 0
    for t in range(1, max_iter + 1):
        new = w - (step / np.sqrt(t)) * (m @ w - b)
        change = np.linalg.norm(new - w)
        w = new
        if change < tol * max(1.0, np.linalg.norm(w)):
            break
    mse = float(w @ m @ w - 2.0 * w @ b + mean_y2)
    out = {"iterations": int(t), "intercept": float(w[k]),
           "rmse": float(np.sqrt(max(mse, 0.0)))}
    out.update({f"w_{f}": float(w[i]) for i, f in enumerate(FEATURES)})
    return out


def gradient_fit(obs: DataFrame) -> DataFrame:
    """Gradient descent per measure on the moments rows (one per measure)."""
    rows = []
    for r in feature_moments(obs).collect():
        out = {"measure": r["measure"]}
        out.update(gradient_descent(r.asDict()))
        rows.append(out)
    cols = ["measure", "iterations", "intercept", *[f"w_{f}" for f in FEATURES], "rmse"]
    return obs.sparkSession.createDataFrame(rows or [], GRADIENT_SCHEMA).select(*cols)


def station_month_anomalies(obs: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """Months in which a station's readings stray from the shared model.

    Per station, measure and calendar month (yyyy-MM, rows with a date):
    n_rows, the mean residual (value minus prediction), the station's
    residual RMSE over all its months for that measure, and
    anomaly_score = mean residual / (station RMSE / sqrt(n_rows)), a
    z-like score of the month's mean residual.
    """
    resid = F.col("value") - prediction_by_measure(models)
    dated = obs.filter(F.col("obs_date").isNotNull()).withColumn("residual", resid)
    monthly = (dated.groupBy("station_id", "measure",
                             F.date_format("obs_date", "yyyy-MM").alias("year_month"))
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.avg("residual").alias("mean_residual"),
                    F.sum(F.col("residual") * F.col("residual")).alias("sse")))
    station = (monthly.groupBy("station_id", "measure")
               .agg(F.sqrt(F.sum("sse") / F.sum("n_rows")).alias("station_rmse")))
    score = F.when(F.col("station_rmse") > 0,
                   F.col("mean_residual") / (F.col("station_rmse") / F.sqrt(F.col("n_rows"))))
    return (monthly.join(station, ["station_id", "measure"])
            .select("station_id", "measure", "year_month", "n_rows", "mean_residual",
                    "station_rmse", score.alias("anomaly_score")))
