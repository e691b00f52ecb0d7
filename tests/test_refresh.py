"""Renewed models, the model store and forecast drift against plain recomputation."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
import pytest

from sensorcast.__main__ import main
from sensorcast.jobs import feature_vectors, message_batch_forecast, model_refresh
from sensorcast.operators.model_store import ModelStore
from sensorcast.operators.ridge import RidgeModel
from sensorcast.plans.batch import wide_forecaster, wide_readings
from sensorcast.plans.messages import MessageLogs, forecast_drift
from sensorcast.sources.static import static_attributes
from sensorcast.spec import FEATURES
from sensorcast.tables import Tables
from tests.helpers import utc


def plain_features(readings: pd.DataFrame, static: pd.DataFrame) -> pd.DataFrame:
    """Feature rows and labels of readings (node_id, ts_long, speed, volume), node by node."""
    out = []
    for node, own in readings.merge(static, on="node_id").groupby("node_id"):
        own = own.sort_values("ts_long").reset_index(drop=True)
        own["lag1_speed"], own["lag6_speed"] = own.speed.shift(1), own.speed.shift(6)
        own["rolling_mean_1h_speed"] = own.speed.shift(1).rolling(12, min_periods=12).mean()
        times = pd.to_datetime(own.ts_long, unit="s", utc=True)
        own["hour_of_day"], own["day_of_week"] = times.dt.hour, (times.dt.dayofweek + 1) % 7 + 1
        speed = dict(zip(own.ts_long[12:], own.speed[12:]))
        for h in range(1, 7):
            own[h] = [speed.get(t + 300 * h, np.nan) for t in own.ts_long]
        out.append(own[12:])
    return pd.concat(out, ignore_index=True)


def plain_model(rows: pd.DataFrame, h: int) -> np.ndarray:
    """Weights and intercept from the closed form."""
    x, y = rows[list(FEATURES)].to_numpy(float), rows[h].to_numpy(float)
    dx, dy = x - x.mean(0), y - y.mean()
    c = dx.T @ dx / len(x)
    w = np.linalg.solve(c + 0.1 / y.std() * np.diag(np.diag(c)), dx.T @ dy / len(x))
    return np.append(w, y.mean() - x.mean(0) @ w)


@pytest.fixture(scope="module")
def tables(small_dir):
    return Tables.under(small_dir)


def _seconds(readings) -> pd.DataFrame:
    return readings.selectExpr("node_id", "unix_seconds(timestamp) ts_long", "speed", "volume").toPandas().astype({"speed": float, "volume": float})


def test_refreshed_models_equal_plain_recomputation(spark, small_dir, tables):
    cut = int(utc(2025, 3, 11, 6).timestamp())
    history = _seconds(wide_readings(spark, tables.speed_wide, tables.volume_wide))
    live = _seconds(MessageLogs(spark, tables.speed_msgs, tables.volume_msgs, tables.node_static).readings())
    static = static_attributes(spark, tables.node_static).toPandas()
    both = pd.concat([history, live]).drop_duplicates(["node_id", "ts_long"], keep="first")
    train = lambda rows: rows[[int(hashlib.md5(f"42:{n}:{t}".encode()).hexdigest()[:8], 16) % 100 < 80 for n, t in zip(rows.node_id, rows.ts_long)]]
    old, new = plain_features(history, static).dropna(subset=list(FEATURES)), plain_features(both, static).dropna(subset=list(FEATURES))
    found = {r.horizon: r for r in model_refresh(spark, small_dir).collect()}
    for h in range(1, 7):
        test = new[(new.ts_long >= cut) & new[h].notna()]
        assert found[h].n_test == len(test) > 100
        for name, rows in (("rmse_current", old), ("rmse_new", new[new.ts_long + 300 * h < cut])):
            w = plain_model(train(rows[rows[h].notna()]), h)
            error = test[list(FEATURES)].to_numpy(float) @ w[:-1] + w[-1] - test[h].to_numpy()
            assert found[h][name] == pytest.approx(np.sqrt((error**2).mean()), rel=1e-7)


def test_history_counts_where_both_have_a_reading(spark):
    from sensorcast.plans.refresh import one_series

    schema = "timestamp timestamp, node_id long, speed double, volume double"
    history = spark.createDataFrame([(utc(2025, 1, 1), 1, None, 2.0), (utc(2025, 1, 2), 1, 5.0, 2.0)], schema)
    live = spark.createDataFrame([(utc(2025, 1, 1), 1, 9.0, 9.0), (utc(2025, 1, 3), 1, 7.0, None), (utc(2025, 1, 1), 2, 8.0, 8.0)], schema)
    found = {(r.node_id, r.speed, r.volume) for r in one_series(history, live).collect()}
    assert found == {(1, None, 2.0), (1, 5.0, 2.0), (1, 7.0, None), (2, 8.0, 8.0)}


def test_store_keeps_every_version(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    assert not store.exists()
    models = [{h: RidgeModel(h, ("speed",), (1.0 + h + i,), 0.5, 10, 0.1) for h in (1, 2)} for i in range(2)]
    first = store.add(models[0])
    store.use(first)
    second = store.add(models[1])
    assert store.exists() and store.current() == first
    store.use(second)
    assert store.current() == second and store.load(first, 2) == models[0][2] and store.load(second) == models[1][1]
    store.use(first)
    assert store.current() == first and store.in_use().count() == 3


def test_command_line_refresh(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path)
    main(["--data", small_dir, "--out", out, "--refresh", "2025-03-11T06:00:00+00:00"])
    version = capsys.readouterr().out.strip().splitlines()[-1].removeprefix("new models: ")
    store = ModelStore(spark, f"{out}/models/store")
    assert store.current() != version
    main(["--data", small_dir, "--out", out, "--use", version])
    assert store.current() == version


def test_drift_compares_the_same_hours_a_day_before(spark):
    """Made-up errors with gaps, over more than two days."""
    rng = np.random.default_rng(2)
    start = utc(2025, 3, 10)
    rows = [(n, start + dt.timedelta(minutes=5 * i), 1.0, 1.0, 0.0 if n == 2 and i < 300 else float(rng.normal())) for n in (1, 2) for i in range(700) if rng.random() < 0.6 and not 100 < i < 180]
    errors = spark.createDataFrame(rows, "node_id long, ts_now timestamp, pred_speed_5m double, actual double, error double")
    hour, found = dt.timedelta(hours=1), forecast_drift(errors.repartition(5), 6).collect()
    assert len(found) == len(rows)
    for r in found[::7]:
        now = r.ts_now.astimezone(dt.timezone.utc)
        own = lambda end: [abs(e) for n, t, _, _, e in rows if n == r.node_id and end - 6 * hour < t <= end]
        recent, before = own(now), own(now - 24 * hour)
        assert (r.n, r.n_before) == (len(recent), len(before))
        assert r.mae == pytest.approx(np.mean(recent))
        assert r.mae_before == (pytest.approx(np.mean(before)) if before else None)
        assert r.drift == (pytest.approx(np.mean(recent) / np.mean(before)) if before and np.mean(before) else None)
    assert any(r.mae_before == 0 for r in found) and any(r.n_before == 0 for r in found)


def test_feature_vectors_keep_the_model_order(spark, small_dir, tables):
    rows = {(r.node_id, r.ts_long): r for r in wide_forecaster(spark, tables.speed_wide, tables.volume_wide, tables.node_static).features().collect()}
    vectors = feature_vectors(spark, small_dir).collect()
    assert len(vectors) == len(rows)
    for v in vectors:
        want = [None if rows[v.node_id, v.ts_long][f] is None else float(rows[v.node_id, v.ts_long][f]) for f in FEATURES]
        assert v.features == want and v.complete == (None not in want)


def test_message_forecast_equals_plain_recomputation(spark, small_dir, tables):
    live = _seconds(MessageLogs(spark, tables.speed_msgs, tables.volume_msgs, tables.node_static).readings())
    rows = plain_features(live, static_attributes(spark, tables.node_static).toPandas())
    complete = rows.dropna(subset=list(FEATURES))
    in_split = np.array([int(hashlib.md5(f"42:{n}:{t}".encode()).hexdigest()[:8], 16) % 100 < 80 for n, t in zip(complete.node_id, complete.ts_long)])
    latest = rows.loc[rows.groupby("node_id").ts_long.idxmax()].set_index("node_id")
    found = message_batch_forecast(spark, small_dir).collect()
    assert sorted(r.node_id for r in found) == sorted(latest.index)
    for h in (1, 6):
        w = plain_model(complete[in_split & complete[h].notna()], h)
        for r in found:
            want = latest.loc[r.node_id, list(FEATURES)].to_numpy(float) @ w[:-1] + w[-1]
            assert r[f"pred_{5 * h}"] == (None if np.isnan(want) else pytest.approx(want, rel=1e-7))
