"""The reading archive, traffic jams, region overview and penalty search against plain recomputation."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import time
from collections import defaultdict

import numpy as np
import pytest

from sensorcast.jobs import penalty_search
from sensorcast.operators.jams import traffic_jams
from sensorcast.operators.ridge import Moments, RidgeModel, squared_error
from sensorcast.plans.archive import add_entries, archived_readings, history_entries, message_entries, read_entries, start_table
from sensorcast.plans.refresh import whole_series
from sensorcast.sources.messages import read_log
from sensorcast.spec import FEATURES
from sensorcast.streaming.overview import HOURS_SCHEMA, current_region_hours, follow_region_hours
from sensorcast.streaming.sources import replay_files
from sensorcast.tables import Tables
from tests.helpers import utc, write_log, write_wide
from tests.test_messages import T0, generated_logs


def _earliest(messages: list[dict], measure: str) -> dict[tuple, float | None]:
    """The first value that arrived for each node and slot."""
    found = {}
    for m in sorted((m for m in messages if m["measure"] == measure), key=lambda m: (m["arrival"], m["partition"], m["offset"])):
        found.setdefault((m["node"], m["slot"]), m["value"])
    return found


def _history(spark, tmp_path):
    """Made-up wide tables that overlap the first messages by some steps."""
    times = [T0 + dt.timedelta(minutes=5 * i) for i in range(-4, 5)]
    speed = [{"timestamp": t, "node_0": float(i), "node_1": None if i % 2 else math.nan, "node_77": 5.0} for i, t in enumerate(times)]
    volume = [{"timestamp": t, "node_0": 1.0 + i} for i, t in enumerate(times)]
    paths = [write_wide(spark, str(tmp_path), rows + [rows[2]], name) for rows, name in ((speed, "speed_wide"), (volume, "volume_wide"))]
    cells = lambda rows: {(int(c[5:]), int(r["timestamp"].timestamp())): None if v is None or v != v else v for r in rows for c, v in r.items() if c != "timestamp"}
    return paths, {"speed": cells(speed), "volume": cells(volume)}


def _read(spark, table):
    rows = archived_readings(spark, table).selectExpr("node_id", "unix_seconds(ts) ts", "string(day) day", "speed", "volume").collect()
    assert all(r.day == f"{dt.datetime.fromtimestamp(r.ts, dt.timezone.utc):%Y-%m-%d}" for r in rows)
    assert len({(r.node_id, r.ts) for r in rows}) == len(rows)
    return {(r.node_id, r.ts): (r.speed, r.volume) for r in rows}


def test_archive_is_the_same_however_it_is_filled(spark, tmp_path):
    speed, volume, messages = generated_logs()
    paths, want = _history(spark, tmp_path)
    for measure, held in want.items():
        for key, value in _earliest(messages, measure).items():
            held.setdefault(key, value)
    want = {k: (want["speed"].get(k), want["volume"].get(k)) for k in want["speed"] | want["volume"]}

    once, often = str(tmp_path / "once"), str(tmp_path / "often")
    history = history_entries(spark, paths[0], "speed").unionByName(history_entries(spark, paths[1], "volume"))
    logs = {m: read_log(spark, write_log(spark, str(tmp_path / m), rows)) for m, rows in (("speed", speed), ("volume", volume))}
    start_table(spark, once)
    add_entries(history, once)
    for measure, log in logs.items():
        add_entries(message_entries(log, measure), once)
    assert _read(spark, once) == want

    start_table(spark, often)
    for measure, log in logs.items():
        add_entries(message_entries(log.where("offset % 3 = 1"), measure), often)
    for measure, log in logs.items():
        add_entries(message_entries(log, measure), often)
    add_entries(history, often)
    start_table(spark, often)
    assert _read(spark, often) == want
    before = read_entries(spark, often).count()
    add_entries(history, often)
    add_entries(message_entries(logs["speed"], "speed"), often)
    assert read_entries(spark, often).count() == before


def test_differing_cells_and_odd_columns_fail(spark, tmp_path):
    row = {"timestamp": T0, "node_1": None}
    with pytest.raises(Exception, match="differing cells for node 1"):
        history_entries(spark, write_wide(spark, str(tmp_path), [row, {**row, "node_1": math.nan}], "a"), "speed").collect()
    with pytest.raises(ValueError, match="node_x"):
        history_entries(spark, write_wide(spark, str(tmp_path), [{**row, "node_x": 1.0}], "b"), "speed")


def test_jams_equal_a_walk_over_the_readings(spark):
    """Made-up speeds with gaps, nulls and NaN."""
    rng = random.Random(1)
    limits = {1: 80.0, 2: 30.0, 3: None, 4: math.nan}
    rows = [(n, T0 + dt.timedelta(minutes=5 * i), rng.choice([None, math.nan, 10.0, 14.9, 15.0, 39.0, 70.0, 12.0])) for n in (*limits, 9) for i in range(400) if rng.random() < 0.7]
    want = []
    for node in (1, 2):
        jam = []
        for n, t, v in [*sorted(r for r in rows if r[0] == node and r[2] is not None and r[2] == r[2]), (node, T0, 1e9)]:
            slow = v < limits[node] / 2
            if jam and (not slow or t - jam[-1][0] > dt.timedelta(minutes=15)):
                speeds = [s for _, s in jam]
                want.append((node, jam[0][0], jam[-1][0], len(jam), min(speeds), pytest.approx(sum(speeds) / len(speeds))))
                jam = []
            jam += [(t, v)] if slow else []
    found = traffic_jams(spark.createDataFrame(rows, "node_id long, ts timestamp, speed double").repartition(5), spark.createDataFrame(list(limits.items()), "node_id long, speed_limit double"))
    found = sorted((r.node_id, r.start_ts.astimezone(dt.timezone.utc), r.end_ts.astimezone(dt.timezone.utc), r.n_readings, r.min_speed, r.mean_speed) for r in found.collect())
    assert found == want and len(want) > 50


def test_region_overview_follows_late_messages(spark, tmp_path):
    speed, volume, messages = generated_logs()
    regions = {0: 1.0, 1: 1.0, 2: None}
    static = spark.createDataFrame(list(regions.items()), "node_id long, region_id double")
    s, v = _earliest(messages, "speed"), _earliest(messages, "volume")
    want = defaultdict(list)
    for node, slot in s.keys() & v.keys():
        if node in regions and s[node, slot] is not None and v[node, slot] is not None:
            want[regions[node], slot // 3600 * 3600].append((node, s[node, slot], v[node, slot]))
    folder = str(tmp_path)
    for i in range(3):
        for measure, rows in (("speed", speed), ("volume", volume)):
            ordered = sorted(rows, key=lambda r: r[5])
            write_log(spark, os.path.join(folder, measure, f"part{i}"), ordered[len(rows) * i // 3 : len(rows) * (i + 1) // 3])
        time.sleep(1.1)
        streams = [replay_files(spark, os.path.join(folder, m, "*"), max_files_per_trigger=1) for m in ("speed", "volume")]
        if i:
            follow_region_hours(*streams, static, f"{folder}/overview", f"{folder}/checkpoint").awaitTermination()
    follow_region_hours(*streams, static, f"{folder}/overview", f"{folder}/again").awaitTermination()
    rows = current_region_hours(spark.read.schema(HOURS_SCHEMA).parquet(f"{folder}/overview/hours")).collect()
    found = {(r.region_id, int(r.hour_start.timestamp())): r for r in rows}
    assert found.keys() == want.keys() and len(found) == len(rows) > 5
    for key, held in want.items():
        vehicles = sum(n for _, _, n in held)
        assert found[key].n_nodes == len({node for node, _, _ in held}) and found[key].vehicles == pytest.approx(vehicles)
        assert found[key].mean_speed == (pytest.approx(sum(x * n for _, x, n in held) / vehicles) if vehicles else None)


def test_penalties_are_tested_on_later_days(spark, small_dir):
    found = {(r.horizon, r.penalty): r for r in penalty_search(spark, small_dir).collect()}
    assert len(found) == 30
    frame = whole_series(spark, Tables.under(small_dir)).feature_rows_with_labels().select("ts_long", *FEATURES, "label_2").toPandas().astype(float).dropna()
    errors = {p: [] for p in (0.001, 0.1, 10.0)}
    for day in (8, 9, 10, 11):
        cut = utc(2025, 3, day, 6).timestamp()
        fit = frame[frame.ts_long + 600 < cut]
        test = frame[(frame.ts_long >= cut) & (frame.ts_long + 600 < cut + 86_400)]
        x, y = fit[list(FEATURES)].to_numpy(), fit["label_2"].to_numpy()
        live = x.std(0) > 1e-9
        c = np.cov(x[:, live], rowvar=False, bias=True)
        for p, e in errors.items():
            w = np.linalg.solve(c + p / y.std() * np.diag(np.diag(c)), ((x - x.mean(0)) * (y - y.mean())[:, None]).mean(0)[live])
            e += list((test[list(FEATURES)].to_numpy() - x.mean(0))[:, live] @ w + y.mean() - test["label_2"])
    for p, e in errors.items():
        assert found[2, p].n_test == len(e) > 1000 and found[2, p].rmse == pytest.approx(np.sqrt(np.mean(np.square(e))), rel=1e-6)
    for h in range(1, 7):
        own = {p: r for (g, p), r in found.items() if g == h}
        assert [p for p, r in own.items() if r.chosen] == [min(own, key=lambda p: (own[p].rmse, -p))]


def test_errors_follow_from_moments():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(50, 3)) + 100
    model = RidgeModel(1, ("a", "b"), (0.5, -2.0), 3.0, 9, 0.1)
    assert squared_error(model, Moments.of(rows)) == pytest.approx(((rows[:, 2] - rows[:, :2] @ [0.5, -2.0] - 3) ** 2).sum())


def test_readings_of_few_days_are_not_dealt_by_day(spark, tmp_path):
    """However many readings a day has, no task gets all of them."""
    start_table(spark, str(tmp_path / "table"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        days = read_entries(spark, str(tmp_path / "table")).select("day").distinct()
        plan = archived_readings(spark, str(tmp_path / "table"), days)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
