"""Ridge models: agreement with MLlib, the closed form, save/load, and skill on a
series with a known answer."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from sensorcast.operators.ridge import Moments, RidgeModel, fit_horizon_models
from sensorcast.plans.batch import wide_forecaster
from sensorcast.spec import FEATURES, FeatureSpec
from sensorcast.tables import Tables
from tests.helpers import utc, write_static, write_wide


@pytest.fixture(scope="module")
def small(spark, small_dir):
    t = Tables.under(small_dir)
    return wide_forecaster(spark, t.speed_wide, t.volume_wide, t.node_static)


def test_matches_mllib_ridge(spark, small):
    models = small.models()
    train = small.training_rows().where("complete and is_train and horizon = 3")
    lr = LinearRegression(maxIter=50, regParam=0.1, elasticNetParam=0.0, solver="normal", standardization=True)
    fitted = lr.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train))
    assert np.allclose(fitted.coefficients.toArray(), models[3].weights, rtol=1e-9, atol=1e-10)
    assert fitted.intercept == pytest.approx(models[3].intercept, rel=1e-9, abs=1e-9)


def test_matches_closed_form(spark, small):
    models = small.models()
    pdf = small.training_rows().where("complete and is_train and horizon = 1").toPandas()
    x = pdf[list(FEATURES)].to_numpy(float)
    y = pdf["label"].to_numpy(float)
    c = np.cov(x, rowvar=False, bias=True)
    cy = ((x - x.mean(0)) * (y - y.mean())[:, None]).mean(0)
    a = c + (0.1 / y.std()) * np.diag(np.diag(c))
    w = np.linalg.solve(a, cy)
    assert np.allclose(w, models[1].weights, rtol=1e-8, atol=1e-10)
    assert models[1].intercept == pytest.approx(y.mean() - x.mean(0) @ w, rel=1e-8)
    assert models[1].n_train == len(pdf)


def test_save_load_scores_identically(spark, small, tmp_path):
    model = small.models()[1]
    path = str(tmp_path / "m")
    model.save(spark, path)
    model.save(spark, path)  # overwriting
    loaded = RidgeModel.load(spark, path)
    assert loaded == model
    latest = small.latest()
    a = latest.select(model.prediction().alias("p")).collect()
    b = latest.select(loaded.prediction().alias("p")).collect()
    assert a == b


def test_forecast_learns_a_trend(spark, tmp_path):
    """Many long ramps with a near-zero penalty: prediction close to speed + h."""
    start = utc(2024, 1, 6, 20)
    rows = []
    for i in range(120):
        row = {"timestamp": start + dt.timedelta(minutes=5 * i)}
        for node in range(6):
            row[f"node_{node}"] = 10.0 + node * 3 + i
        rows.append(row)
    folder = str(tmp_path)
    s = write_wide(spark, folder, rows, "speed_wide")
    v = write_wide(spark, folder, [{**r, **{k: 5.0 + (i % 7) for k in r if k != "timestamp"}} for i, r in enumerate(rows)], "volume_wide")
    st = write_static(spark, os.path.join(folder, "node_static.parquet"), [(50.0 + n, 1.0 + n, 2.0, float(n % 2)) for n in range(6)])
    fc = wide_forecaster(spark, s, v, st, FeatureSpec(reg_param=1e-9))
    out = fc.forecast().orderBy("node_id").collect()
    latest = {r.node_id: r.speed for r in fc.latest().collect()}
    for r in out:
        for h in range(1, 7):
            assert r[f"pred_{5 * h}"] == pytest.approx(latest[r.node_id] + h, abs=0.05)


def test_no_training_rows_gives_null_model(spark):
    df = spark.createDataFrame([], ", ".join(f"{f} double" for f in (*FEATURES, *(f"label_{h}" for h in range(1, 7)))))
    models = fit_horizon_models(df)
    assert all(m.intercept is None and m.n_train == 0 for m in models.values())


def test_moments_merge_without_rounding():
    """Columns with a large mean and a tiny spread, and one that is constant."""
    rng = np.random.default_rng(4)
    rows = np.column_stack([1e9 + rng.normal(size=900), np.full(900, 0.1), rng.normal(size=900)])
    parts = [Moments.of(rows[a:b]) for a, b in ((0, 1), (1, 1), (1, 700), (700, 900))]
    merged = parts[0].merged(parts[1]).merged(parts[2].merged(parts[3]))
    assert merged.n == 900 and merged.scatter[1, 1] == 0
    exact = rows - np.array([1e9, 0.1, 0])
    assert np.allclose(merged.scatter / 900, np.cov(exact, rowvar=False, bias=True), rtol=1e-6, atol=1e-9)
