"""Forecast jobs against plain pandas/numpy recomputations on the smallest tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from sensorcast.plans.batch import wide_forecaster
from sensorcast.spec import FEATURES
from sensorcast.tables import Tables


@pytest.fixture(scope="module")
def fc(spark, small_dir):
    t = Tables.under(small_dir)
    return wide_forecaster(spark, t.speed_wide, t.volume_wide, t.node_static)


@pytest.fixture(scope="module")
def features(fc):
    return fc.features().toPandas()


def _predict(model, frame: pd.DataFrame) -> np.ndarray:
    x = frame[list(FEATURES)].to_numpy(float)
    return model.intercept + x @ np.array(model.weights)


def test_split_is_the_md5_rule_and_partition_independent(spark, fc):
    rows = fc.training_rows().select("node_id", "ts_long", "horizon", "is_train").toPandas()
    want = rows.apply(
        lambda r: int(hashlib.md5(f"42:{r.node_id}:{r.ts_long}".encode()).hexdigest()[:8], 16) % 100 < 80, axis=1
    )
    assert (rows["is_train"] == want).all()
    assert rows.groupby(["node_id", "ts_long"])["is_train"].nunique().max() == 1
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = fc.training_rows().select("node_id", "ts_long", "horizon", "is_train").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = ["node_id", "ts_long", "horizon"]
    assert again.sort_values(key).reset_index(drop=True).equals(rows.sort_values(key).reset_index(drop=True))


def test_labels_are_speed_exactly_h_steps_later(fc, features):
    rows = fc.training_rows().toPandas()
    speed = {(r.node_id, r.ts_long): r.speed for r in features.itertuples()}
    want = set()
    for r in features.itertuples():
        for h in range(1, 7):
            s = speed.get((r.node_id, r.ts_long + 300 * h), np.nan)
            if not np.isnan(s):
                want.add((r.node_id, r.ts_long, h, s))
    assert set(zip(rows.node_id, rows.ts_long, rows.horizon, rows.label)) == want


def test_forecast_and_backfill_are_the_model_equations(fc, features):
    models = fc.models()
    back = fc.backfill().toPandas().merge(features, on=["node_id", "ts_long"])
    for h in range(1, 7):
        want = _predict(models[h], back)
        got = back[f"pred_{5 * h}"].to_numpy(float)
        assert np.allclose(np.nan_to_num(got, nan=-1), np.nan_to_num(want, nan=-1), rtol=1e-12, atol=1e-9)
    latest = features.loc[features.groupby("node_id")["ts_long"].idxmax()]
    forecast = fc.forecast().toPandas()
    assert sorted(zip(forecast.node_id, forecast.ts_long)) == sorted(zip(latest.node_id, latest.ts_long))


def test_holdout_metrics(fc):
    models = fc.models()
    rows = fc.training_rows().toPandas()
    test = rows[rows.complete & ~rows.is_train].copy()
    test["pred"] = np.nan
    for h in range(1, 7):
        mask = test.horizon == h
        test.loc[mask, "pred"] = _predict(models[h], test[mask])
    got = fc.holdout_metrics().toPandas().set_index("horizon")
    for h, g in test.groupby("horizon"):
        err = g.pred - g.label
        assert got.loc[h, "n_test"] == len(g)
        assert got.loc[h, "rmse"] == pytest.approx(np.sqrt((err**2).mean()), rel=1e-9)
        assert got.loc[h, "mae"] == pytest.approx(err.abs().mean(), rel=1e-9)
        r2 = 1 - (err**2).sum() / ((g.label - g.label.mean()) ** 2).sum()
        assert got.loc[h, "r2"] == pytest.approx(r2, rel=1e-9)
    per_node = fc.node_holdout_errors().toPandas().set_index(["node_id", "horizon"])
    for (n, h), g in test.groupby(["node_id", "horizon"]):
        err = g.pred - g.label
        assert per_node.loc[(n, h), "n_test"] == len(g)
        assert per_node.loc[(n, h), "bias"] == pytest.approx(err.mean(), rel=1e-9, abs=1e-12)
    assert len(per_node) == test.groupby(["node_id", "horizon"]).ngroups
    skill = fc.holdout_skill().toPandas().set_index("horizon")
    for h, g in test.groupby("horizon"):
        rmse = np.sqrt(((g.pred - g.label) ** 2).mean())
        naive = np.sqrt(((g.speed - g.label) ** 2).mean())
        assert skill.loc[h, "rmse_persistence"] == pytest.approx(naive, rel=1e-9)
        assert skill.loc[h, "skill"] == pytest.approx(1 - rmse / naive, rel=1e-9)
