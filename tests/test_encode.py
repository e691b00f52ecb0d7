"""Replay messages, forecast text and forecast messages."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from sensorcast.jobs import encode_readings_both, replay_history, wide_align
from sensorcast.plans.batch import forecast_lines, write_forecast_text
from sensorcast.tables import Tables
from tests.helpers import utc


def _replay_text(ts: pd.Timestamp, name: str, value) -> str:
    """The wire format of the replay tool: json.dumps of the ISO time, name and float."""
    v = float("nan") if value is None or (isinstance(value, float) and math.isnan(value)) else float(value)
    return json.dumps({"timestamp": ts.tz_convert(None).isoformat(), "node_id": name, "value": v})


def test_forecast_text_keeps_positions(spark, tmp_path):
    rows = [(10, 1.0, 1.5, None, 2.5, 0.0001, 1e7), (2, 3.0, 3.0, 3.0, 3.0, 3.0, 3.0)]
    df = spark.createDataFrame(rows, "node_id long, pred_5 double, pred_10 double, pred_15 double, pred_20 double, pred_25 double, pred_30 double")
    assert {r.node_id: r.line for r in forecast_lines(df).collect()} == {
        10: "1.0,1.5,,2.5,1.0E-4,1.0E7",
        2: "3.0,3.0,3.0,3.0,3.0,3.0",
    }
    path = str(tmp_path / "forecast.txt")
    write_forecast_text(df, path)
    write_forecast_text(df, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == ["3.0,3.0,3.0,3.0,3.0,3.0", "1.0,1.5,,2.5,1.0E-4,1.0E7"]


def _history(small_dir) -> dict[str, dict[str, list[str]]]:
    """The messages of each topic and key in time order."""
    t, out = Tables.under(small_dir), {}
    for topic, path in (("speed", t.speed_wide), ("volume", t.volume_wide)):
        wide = pd.read_parquet(path).sort_values("timestamp", kind="mergesort")
        out[topic] = {c: [_replay_text(ts, c, v) for ts, v in zip(wide["timestamp"], wide[c])] for c in wide.columns if c != "timestamp"}
    return out


def test_both_tables_are_encoded(spark, small_dir):
    found = sorted((r.topic, r.key, r.value) for r in encode_readings_both(spark, small_dir).collect())
    assert found == sorted((t, k, v) for t, keys in _history(small_dir).items() for k, values in keys.items() for v in values)


def test_topics_hold_the_history_in_order(spark, small_dir):
    found = {}
    for r in sorted(replay_history(spark, small_dir).collect(), key=lambda r: r.position):
        held = found.setdefault(r.topic, {}).setdefault(r.key, [])
        assert r.position == len(held)
        held.append(r.value)
    assert found == _history(small_dir)


def test_wide_tables_joined_on_time(spark, small_dir):
    t = Tables.under(small_dir)
    speed, volume = (pd.read_parquet(p) for p in (t.speed_wide, t.volume_wide))
    want = speed.merge(volume, on="timestamp", suffixes=("_speed", "_volume"))
    found = wide_align(spark, small_dir).toPandas()
    assert len(found) == len(want) > 800
    assert set(found.columns) == {"timestamp"} | {f"{c}_speed" for c in speed.columns[1:]} | {f"{c}_volume" for c in volume.columns if c != "timestamp"}
    for c in ("node_3_speed", "node_3_volume"):
        assert np.allclose(np.sort(found[c].to_numpy(float)), np.sort(want[c].to_numpy(float)), equal_nan=True)
