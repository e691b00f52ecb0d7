"""Plan shape and whole-table agreement with a brute-force computation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from sensorcast.plans.batch import feature_table, wide_forecaster
from sensorcast.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def _no_cached_plans(spark):
    # Frames cached by other tests would replace the operators under inspection.
    spark.catalog.clearCache()


def _node_windows(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "Window [" in line and "windowspecdefinition(node_id" in line)


def test_feature_table_plan(spark, small_dir):
    t = Tables.under(small_dir)
    plan = _plan(feature_table(spark, t.speed_wide, t.volume_wide, t.node_static))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The static join either broadcasts (one exchange, for the window) or shuffles
    # both sides on node_id, which the window then reuses.
    assert plan.count("hashpartitioning(node_id") <= 2
    assert _node_windows(plan) == 1
    # Column pruning reaches the static scan: unused text columns are never read.
    assert "road_name" not in plan and "direction" not in plan


def test_forecast_shares_one_window_exchange(spark, small_dir):
    t = Tables.under(small_dir)
    fc = wide_forecaster(spark, t.speed_wide, t.volume_wide, t.node_static)
    plan = _plan(fc.frame)
    assert plan.count("hashpartitioning(node_id") <= 2
    assert _node_windows(plan) == 1


def brute_features(t: Tables) -> pd.DataFrame:
    speed = pd.read_parquet(t.speed_wide).drop_duplicates()
    volume = pd.read_parquet(t.volume_wide).drop_duplicates()
    static = pd.read_parquet(t.node_static).reset_index(drop=True)
    nodes = [c for c in speed.columns if c != "timestamp"]
    joined = speed.merge(volume, on="timestamp", suffixes=("_s", "_v"))
    out = []
    for c in nodes:
        n = int(c[5:])
        if n >= len(static):
            continue
        g = joined[["timestamp", c + "_s", c + "_v"]].sort_values("timestamp")
        sp = g[c + "_s"].to_numpy(float)
        ts = (g["timestamp"].astype("int64") // 10**6).to_numpy()
        for i in range(12, len(g)):
            prev = sp[i - 12 : i]
            out.append(
                (n, ts[i], sp[i], g[c + "_v"].iloc[i], sp[i - 1], sp[i - 6], np.nan if np.isnan(prev).any() else prev.mean(),
                 *static.loc[n, ["speed_limit", "length", "num_segments", "region_id"]].to_list())
            )
    cols = ["node_id", "ts_long", "speed", "volume", "lag1_speed", "lag6_speed", "rolling_mean_1h_speed",
            "speed_limit", "length", "num_segments", "region_id"]
    df = pd.DataFrame(out, columns=cols)
    when = pd.to_datetime(df.ts_long, unit="s")
    df["hour_of_day"] = when.dt.hour
    df["day_of_week"] = (when.dt.dayofweek + 1) % 7 + 1
    return df


def test_feature_table_matches_brute_force(spark, small_dir):
    t = Tables.under(small_dir)
    got = feature_table(spark, t.speed_wide, t.volume_wide, t.node_static).toPandas()
    want = brute_features(t)
    m = want.merge(got, on=["node_id", "ts_long"], how="outer", suffixes=("_w", "_g"), indicator=True)
    assert (m["_merge"] == "both").all() and len(m) == len(want) > 0
    for c in ["speed", "volume", "lag1_speed", "lag6_speed", "rolling_mean_1h_speed", "speed_limit", "length",
              "num_segments", "region_id", "hour_of_day", "day_of_week"]:
        a, b = m[c + "_w"].astype(float).to_numpy(), m[c + "_g"].astype(float).to_numpy()
        assert np.all((np.isnan(a) & np.isnan(b)) | np.isclose(a, b, rtol=1e-12, atol=1e-12)), c

