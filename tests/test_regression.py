"""Regression operators: exact least squares, laws of the split, scaler,
training and hold-out scoring, and gradient descent against a row-by-row
version."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.operators import regression as rg
from stationcast.plans import jobs
from stationcast.schemas import FEATURES


@pytest.fixture(scope="module")
def obs(spark, sf_mid):
    df = jobs.all_observations(spark, sf_mid).cache()
    yield df
    df.unpersist()


def planted(spark, n=20000):
    """Made-up observations whose values follow known coefficients, with a
    small deterministic noise."""
    idx = F.col("id")
    station = idx % 7
    df = spark.range(n).select(
        F.lit("temperature").alias("measure"),
        (idx % 12 + 1).cast("int").alias("month"),
        F.element_at(F.array(*[F.lit(h) for h in (3, 9, 12, 15)]),
                     (idx % 4 + 1).cast("int")).alias("hour"),
        (-40.0 + station * 3.1 + (station * station) % 5).alias("latitude"),
        (115.0 + station * 5.3 - (station % 3)).alias("longitude"),
        (10 + station * 37 % 300).cast("int").alias("altitude"),
        ((F.xxhash64(idx) % 1000) / 100000.0).alias("noise"))
    value = (F.lit(12.0) + 0.5 * F.col("month") - 0.25 * F.col("hour") + 0.3 * F.col("latitude")
             - 0.1 * F.col("longitude") + 0.002 * F.col("altitude") + F.col("noise"))
    return df.withColumn("value", value).drop("noise")


def test_planted_coefficients_are_recovered(spark):
    m = rg.fit_linear_models(planted(spark))["temperature"]
    np.testing.assert_allclose(m.weights, [0.5, -0.25, 0.3, -0.1, 0.002], atol=2e-3)
    assert abs(m.intercept - 12.0) < 0.2


def test_fit_matches_numpy_lstsq(spark, obs):
    models = rg.fit_linear_models(obs)
    pdf = obs.select("measure", *FEATURES, "value").toPandas()
    for measure, part in pdf.groupby("measure"):
        x = np.column_stack([np.ones(len(part))] + [part[f].astype(float) for f in FEATURES])
        coef = np.linalg.lstsq(x, part["value"].to_numpy(), rcond=None)[0]
        got = np.array([models[measure].intercept, *models[measure].weights])
        np.testing.assert_allclose(got, coef, rtol=1e-6, atol=1e-9)


def test_split_is_disjoint_complete_and_stable(spark, obs):
    a = rg.train_test_split(obs, 42)
    b = rg.train_test_split(obs.repartition(13), 42)
    key = ["station_id", "obs_date", "measure", "hour", "value", "split"]
    assert a.count() == obs.count()
    assert a.groupBy(*key).count().exceptAll(b.groupBy(*key).count()).count() == 0
    sides = a.groupBy("station_id", "obs_date", "measure", "hour").agg(
        F.count_distinct("split").alias("n"))
    assert sides.filter("n > 1").count() == 0
    for r in a.groupBy("measure").agg(F.avg((F.col("split") == "train").cast("double"))
                                      .alias("share"), F.count(F.lit(1)).alias("n")).collect():
        if r["n"] >= 10000:
            assert abs(r["share"] - 0.8) <= 0.01


def test_scaled_features_have_mean_zero_and_unit_deviation(spark, obs):
    z = rg.scaler_transform(obs)
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f"z_{f}").alias(f"m_{f}"), F.stddev_samp(f"z_{f}").alias(f"s_{f}")]
    for r in z.groupBy("measure").agg(*aggs).collect():
        for f in FEATURES:
            assert abs(r[f"m_{f}"]) < 1e-9
            assert abs(r[f"s_{f}"] - 1.0) < 1e-9 or r[f"s_{f}"] == 0.0


def test_training_laws(spark, obs):
    full = rg.fit_linear_models(obs)
    trained = rg.fit_trained_models(obs, 42)
    quality = {r["measure"]: r for r in rg.fit_quality(obs, full).collect()}

    def rmse(models):
        err = rg.prediction_by_measure(models) - F.col("value")
        return {r["measure"]: r["rmse"] for r in rg.error_summary(obs, err).collect()}
    on_all, on_all_full = rmse(trained.models), rmse(full)
    for row in trained.summary:
        m = row["measure"]
        assert on_all[m] <= on_all_full[m] * 1.01
        assert abs(row["test_rmse"] - quality[m]["rmse"]) <= 0.1 * quality[m]["rmse"]
        assert abs(row["n_train"] / (row["n_train"] + row["n_test"]) - 0.8) <= 0.01
    hold = {r["measure"]: r for r in rg.holdout_evaluation(obs, 42).collect()}
    for m, r in hold.items():
        assert r["mae"] <= r["rmse"]
        assert abs(r["bias"]) <= 0.1 * r["rmse"]
        assert abs(r["rmse"] - quality[m]["rmse"]) <= 0.1 * quality[m]["rmse"]
        assert r["rmse"] == pytest.approx(
            [s for s in trained.summary if s["measure"] == m][0]["test_rmse"], rel=1e-6)


def test_kept_models_load_and_predict_alike(spark, scratch):
    rows = planted(spark, 2000).withColumn("station_id", F.lit("a")).withColumn(
        "obs_date", F.expr("date_add(DATE'2017-01-01', cast(rand(1) * 300 as int))")).cache()
    summary = rg.train_models(rows, 42, f"{scratch}/models").collect()
    loaded = rg.load_models(spark, f"{scratch}/models")
    assert loaded == rg.fit_trained_models(rows, 42).models
    assert [r["measure"] for r in summary] == list(loaded) == ["temperature"]
    worst = rows.select(F.max(F.abs(rg.prediction_by_measure(loaded) - F.col("value")))).first()[0]
    assert worst < 0.05


def test_no_observations_keep_no_models(spark, scratch):
    rows = planted(spark, 0).withColumn("station_id", F.lit("a")).withColumn("obs_date", F.current_date())
    assert rg.train_models(rows, 42, f"{scratch}/no-models").isEmpty()
    assert rg.load_models(spark, f"{scratch}/no-models") == {}


def brute_force_gradient(x, y, step=0.1, max_iter=1000, tol=1e-3):
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    z = np.column_stack([z, np.ones(len(z))])
    w = np.zeros(z.shape[1])
    for t in range(1, max_iter + 1):
        g = ((z @ w - y)[:, None] * z).mean(axis=0)
        new = w - step / np.sqrt(t) * g
        change = np.linalg.norm(new - w)
        w = new
        if change < tol * max(1.0, np.linalg.norm(w)):
            break
    return t, w, float(np.sqrt(((z @ w - y) ** 2).mean()))


def test_gradient_fit_matches_row_by_row_descent(spark, sf_small):
    obs = jobs.all_observations(spark, sf_small)
    got = {r["measure"]: r for r in rg.gradient_fit(obs).collect()}
    pdf = obs.select("measure", *FEATURES, "value").toPandas()
    for measure, part in pdf.groupby("measure"):
        x = part[list(FEATURES)].to_numpy(dtype=float)
        t, w, rmse = brute_force_gradient(x, part["value"].to_numpy())
        r = got[measure]
        assert r["iterations"] == t
        np.testing.assert_allclose([r[f"w_{f}"] for f in FEATURES] + [r["intercept"]], w,
                                   rtol=1e-7, atol=1e-7)
        assert r["rmse"] == pytest.approx(rmse, rel=1e-7)


def test_spark_ml_pipelines_agree_with_the_moments_solve(spark, obs, scratch):
    from pyspark.ml import PipelineModel

    from stationcast.operators import ml_models
    fast = rg.fit_linear_models(obs)
    pipelines = ml_models.fit_pipelines(obs)
    assert set(pipelines) == set(fast)
    for measure, pipeline in pipelines.items():
        path = f"{scratch}/{measure}"
        pipeline.write().overwrite().save(path)
        loaded = ml_models.to_linear_model(measure, PipelineModel.load(path))
        np.testing.assert_allclose([loaded.intercept, *loaded.weights],
                                   [fast[measure].intercept, *fast[measure].weights],
                                   rtol=1e-6, atol=1e-9)
