"""The streaming forecaster against the batch definition: several micro-batches,
a restart from the checkpoint, and the per-batch mode."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from sensorcast.operators.ridge import RidgeModel
from sensorcast.plans.messages import MessageLogs
from sensorcast.sources.static import static_attributes
from sensorcast.spec import FEATURES
from sensorcast.streaming.jobs import archived_inputs, decoded_forecasts, publish_forecasts, run_available, topic_rows
from sensorcast.streaming.pipeline import (
    StreamInputs,
    _by_node,
    _first_messages,
    _packed,
    _stretches,
    align_stream,
    decode_stream,
    held_state,
    message_features,
    stream_features,
)
from sensorcast.streaming.sinks import started
from sensorcast.streaming.sources import end_marks, mark_end, replay_files
from sensorcast.streaming.state import MESSAGE, NodeFeatures, node_state_function
from sensorcast.tables import Tables
from tests.helpers import message, utc, write_log, write_static
from tests.test_messages import generated_logs


def _norm(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else round(v, 9)


def _cut(records, n_parts):
    ordered = sorted(records, key=lambda r: r[5])
    size = math.ceil(len(ordered) / n_parts)
    return [ordered[i : i + size] for i in range(0, len(ordered), size)]


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Logs cut by arrival into 3 files per measure, written oldest first."""
    root = str(tmp_path_factory.mktemp("stream"))
    speed, volume, _ = generated_logs()
    full = os.path.join(root, "full")
    write_log(spark, os.path.join(full, "speed_msgs.parquet"), speed)
    write_log(spark, os.path.join(full, "volume_msgs.parquet"), volume)
    st = write_static(spark, os.path.join(root, "node_static.parquet"), [(50.0 + n, 1.0, 2.0, float(n)) for n in range(3)])
    parts = []
    for i, (s, v) in enumerate(zip(_cut(speed, 3), _cut(volume, 3))):
        parts.append((s, v))
    return root, full, st, parts


def _write_part(spark, src, i, **logs):
    for measure, records in logs.items():
        write_log(spark, os.path.join(src, measure, f"part{i}"), records)
    time.sleep(1.1)  # file sources order files by modification time


def _inputs(spark, src, st):
    return StreamInputs(
        replay_files(spark, os.path.join(src, "speed", "*"), max_files_per_trigger=1),
        replay_files(spark, os.path.join(src, "volume", "*"), max_files_per_trigger=1),
        st,
        end_marks(spark, os.path.join(src, "ends")),
    )


def _model():
    return RidgeModel(1, FEATURES, tuple(0.01 * (i + 1) for i in range(len(FEATURES))), 1.5, 10, 0.1)


def _forecast_keys(rows):
    return sorted((r.node_id, r.ts_now.timestamp(), r.ts_plus_5m.timestamp(), _norm(r.pred_speed_5m)) for r in rows)


def _batch_forecasts(spark, full, st):
    logs = MessageLogs(spark, os.path.join(full, "speed_msgs.parquet"), os.path.join(full, "volume_msgs.parquet"), st)
    return _forecast_keys(logs.forecast_rows(_model()).collect())


def test_stream_equals_batch_across_batches_and_restart(spark, staged):
    root, full, st, parts = staged
    src, topic, ckpt = os.path.join(root, "src"), os.path.join(root, "topic"), os.path.join(root, "ckpt")
    mark_end(spark, os.path.join(src, "ends"))
    for i, (s, v) in enumerate(parts):
        _write_part(spark, src, i, speed=s, volume=v)
        if i in (0, 2):  # stop after the first part, restart after the last
            publish_forecasts(spark, _inputs(spark, src, st), _model(), topic, ckpt)
    mark_end(spark, os.path.join(src, "ends"), os.path.join(full, "*"))
    publish_forecasts(spark, _inputs(spark, src, st), _model(), topic, ckpt)
    got = decoded_forecasts(topic_rows(spark, topic)).collect()
    assert _forecast_keys(got) == _batch_forecasts(spark, full, st)
    assert len(got) > 50 and any(r.pred_speed_5m is None for r in got)


def test_a_topic_may_be_far_ahead_of_the_other(spark, staged, tmp_path):
    """All volume messages come before the first speed message, and these in uneven parts."""
    _, full, st, parts = staged
    src, topic, ckpt = str(tmp_path / "src"), str(tmp_path / "topic"), str(tmp_path / "ckpt")
    speed = sorted((r for s, _ in parts for r in s), key=lambda r: r[5])
    mark_end(spark, os.path.join(src, "ends"))
    _write_part(spark, src, 0, speed=speed[:1], volume=[r for _, v in parts for r in v])
    publish_forecasts(spark, _inputs(spark, src, st), _model(), topic, ckpt)
    assert topic_rows(spark, topic).count() == 0
    for i, (a, b) in enumerate([(1, 5), (5, 700), (700, len(speed))], 1):
        _write_part(spark, src, i, speed=speed[a:b])
    publish_forecasts(spark, _inputs(spark, src, st), _model(), topic, ckpt)
    mark_end(spark, os.path.join(src, "ends"), os.path.join(full, "*"))
    publish_forecasts(spark, _inputs(spark, src, st), _model(), topic, ckpt)
    assert _forecast_keys(decoded_forecasts(topic_rows(spark, topic)).collect()) == _batch_forecasts(spark, full, st)


def test_no_forecasts_without_messages(spark, staged, tmp_path):
    _, _, st, parts = staged
    t = Tables(*[""] * 2, st, write_log(spark, str(tmp_path / "speed"), []), write_log(spark, str(tmp_path / "volume"), parts[0][1]))
    publish_forecasts(spark, archived_inputs(spark, t, str(tmp_path / "ends")), _model(), str(tmp_path / "topic"), str(tmp_path / "ckpt"))
    assert decoded_forecasts(topic_rows(spark, str(tmp_path / "topic"))).collect() == []


def test_resent_messages_are_reduced_before_the_shuffle():
    """A made-up resend loop: one message per slot is left of each node."""
    n = 30_000
    columns = {"node_id": [3] * n, "slot": [i // 3000 * 300 for i in range(n)], "rank": [0] * n, "reading": [float(i) for i in range(n)]}
    columns |= {"arrival": [None] * n, "a_us": [5 * n - i for i in range(n)], "a_part": [0] * n, "a_off": list(range(n))}
    batches = pa.Table.from_pydict(columns).to_batches(max_chunksize=1000)
    left = pa.Table.from_batches(list(_first_messages(iter(batches))))
    assert left.column("slot").to_pylist() == [i * 300 for i in range(10)]
    assert left.column("reading").to_pylist() == [float(i * 3000 + 2999) for i in range(10)]
    assert list(_first_messages(iter([]))) == []


def test_messages_reach_the_state_packed_by_node():
    """Made-up messages of five nodes, read in turn."""
    n = 1000
    at = np.arange(n)
    columns = {"node_id": at % 5, "slot": at // 5 * 300, "rank": np.zeros(n, "int32"), "reading": at + 0.5, "a_us": at * 7, "a_part": np.zeros(n, "int32"), "a_off": at}
    rows = pa.Table.from_batches(list(_by_node(iter(pa.table(columns).to_batches(max_chunksize=100))))).to_pylist()
    assert [(r["node_id"], r["last_us"]) for r in rows] == [(i, (n - 5 + i) * 7) for i in range(5)]
    for r in rows:
        held = np.frombuffer(r["messages"], MESSAGE)
        assert (held["a_off"] == np.arange(r["node_id"], n, 5)).all() and (held["reading"] == held["a_off"] + 0.5).all()


def test_messages_are_paired_by_stretches(spark):
    """Made-up readings of four nodes over two hours, one of them null and one repeated."""
    sent = spark.range(96).selectExpr("id % 4 AS node_id", "id DIV 4 * 300 AS slot", "IF(id = 5, NULL, CAST(id AS DOUBLE)) AS reading")
    rows = _stretches(sent.union(sent.where("slot = 600 AND node_id = 3")).coalesce(1), "speed", 300).collect()
    assert sorted((r.node_id, r.stretch) for r in rows) == [(n, i) for n in range(4) for i in range(2)]
    held = {(r.node_id, (r.stretch * 12 + at) * 300): v for r in rows for at, v in enumerate(r.speed)}
    assert held == {(i % 4, i // 4 * 300): [None] if i == 5 else [float(i)] * (2 if i == 11 else 1) for i in range(96)}


def test_state_of_pairs_has_a_row_per_node_and_stretch(spark, tmp_path):
    """Made-up messages of three nodes over an hour, each slot in a file of its own."""
    at = lambda i: utc(2025, 3, 10, 6) + dt.timedelta(minutes=5 * i)
    logs = []
    for measure in ("speed", "volume"):
        for i in range(12):
            sent = [message(measure, f"node_{n}", at(i).strftime("%Y-%m-%dT%H:%M:%S"), float(n), at(i), i * 3 + n) for n in range(3)]
            write_log(spark, str(tmp_path / measure / f"part{i}"), sent)
        logs.append(decode_stream(replay_files(spark, str(tmp_path / measure / "*")), measure))
    writer = align_stream(*logs).writeStream.format("noop").option("checkpointLocation", str(tmp_path / "ckpt"))
    query = started(writer, {"availableNow": True})
    query.awaitTermination()
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress) == 2 * 3


def test_messages_from_many_tasks_are_packed_together(spark):
    """Made-up messages of two nodes over six hours, read by eight tasks."""
    sent = spark.range(0, 144, 1, 8).selectExpr(
        "id % 2 AS node_id", "id DIV 2 * 300 AS slot", "0 AS rank", "1.5D AS reading", "id AS a_us", "0 AS a_part", "id AS a_off"
    )
    rows = _packed(sent, 6 * 3600).collect()
    assert sorted((r.node_id, len(r.messages) // MESSAGE.itemsize) for r in rows) == [(0, 72), (1, 72)]


def test_many_messages_of_one_node_take_little_memory():
    """Made-up node whose messages have waited for very long."""
    n = 100_000
    sent = np.zeros(2 * n, MESSAGE)
    sent["slot"], sent["rank"], sent["a_us"] = np.repeat(np.arange(n), 2) * 300, np.arange(2 * n) % 2, np.arange(2 * n)
    sent["reading"] = sent["slot"] // 300 + 0.5
    left, node = [], NodeFeatures()
    node.held = SimpleNamespace(exists=lambda: False, get=lambda: None, update=left.append)
    node.unpaired = SimpleNamespace(iterator=lambda: iter(()))
    tracemalloc.start()
    rows = node._take(5, sent, 2 * n)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(rows) == n - 12 and left == [((n - 1) * 300, [n - 0.5 - i for i in range(12)])]
    assert most < 400 * n


def test_slots_without_a_partner_are_forgotten(spark, tmp_path):
    """Made-up node that sends its speed only; one slot gets its volume hours later."""
    at = lambda minutes: utc(2025, 3, 10, 6) + dt.timedelta(minutes=minutes)
    speed = [message("speed", "node_1", at(5 * i).strftime("%Y-%m-%dT%H:%M:%S"), 40.0 + i, at(5 * i), i) for i in range(60)]
    volume = [message("volume", "node_1", at(0).strftime("%Y-%m-%dT%H:%M:%S"), 3.0, at(299), 0)]
    st = write_static(spark, str(tmp_path / "static"), [(50.0, 1.0, 2.0, 1.0)] * 2)
    t = Tables("", "", st, write_log(spark, str(tmp_path / "speed"), speed), write_log(spark, str(tmp_path / "volume"), volume))
    i = archived_inputs(spark, t, str(tmp_path / "ends"))
    ckpt = str(tmp_path / "ckpt")
    features = message_features(decode_stream(i.speed, "speed"), decode_stream(i.volume, "volume"), ends=i.ends, keep_unpaired=3600)
    started(features.writeStream.format("noop").option("checkpointLocation", ckpt), {"availableNow": True}).awaitTermination()
    left = spark.read.format("statestore").option("stateVarName", "unpaired").load(ckpt)
    assert 10 <= left.count() <= 12


def test_many_pairs_of_one_node_take_little_memory():
    """Made-up node with very many pairs in one micro-batch."""
    n, state = 300_000, SimpleNamespace(exists=True, get=([7.0, None],), update=lambda held: setattr(state, "left", held))
    pairs = pd.DataFrame({"slot": np.arange(n)[::-1] * 300, "speed": np.arange(n)[::-1] + 0.5, "volume": 1.0})
    rows = 0
    tracemalloc.start()
    for part in node_state_function()((5,), iter([pairs[: n // 2], pairs[n // 2 :]]), state):
        at = part["slot"] // 300
        assert (part["speed"] == at + 0.5).all() and (part["lag1_speed"] == at - 0.5).all()
        assert ((part["rolling_mean_1h_speed"] == at - 6) | (at < 12)).all()
        rows += len(part)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == n - 10 and state.left == ([n - 0.5 - i for i in range(12)],)
    assert most < 150 * n


def test_stream_features_per_batch_mode_runs(spark, staged):
    root, full, st, _ = staged
    s = replay_files(spark, os.path.join(full, "speed_msgs.parquet"))
    v = replay_files(spark, os.path.join(full, "volume_msgs.parquet"))
    pairs = align_stream(decode_stream(s, "speed"), decode_stream(v, "volume"))
    rows = run_available(stream_features(pairs, static_attributes(spark, st)), spark, "test_ref").collect()
    assert {r.node_id for r in rows} == {0, 1, 2, 5}


def test_watermarked_pairing_bounds_state(spark, staged):
    root, full, st, _ = staged
    s = replay_files(spark, os.path.join(full, "speed_msgs.parquet"))
    v = replay_files(spark, os.path.join(full, "volume_msgs.parquet"))
    pairs = align_stream(decode_stream(s, "speed"), decode_stream(v, "volume"), watermark="1 hour")
    rows = run_available(pairs.select("node_id", "event_ts", "speed", "volume"), spark, "test_wm").collect()
    assert len(rows) > 100


def test_features_and_state_equal_batch(spark, staged):
    root, full, st, _ = staged
    i = archived_inputs(spark, Tables.under(full), os.path.join(root, "msg_state_ends"))
    ckpt = os.path.join(root, "msg_state_ckpt")
    out = os.path.join(root, "msg_state_out")
    features = message_features(decode_stream(i.speed, "speed"), decode_stream(i.volume, "volume"), ends=i.ends)
    writer = features.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
    started(writer, {"availableNow": True}).awaitTermination()
    logs = MessageLogs(spark, os.path.join(full, "speed_msgs.parquet"), os.path.join(full, "volume_msgs.parquet"), st)
    cols = ["node_id", "event_ts", "speed", "volume", "lag1_speed", "lag6_speed", "rolling_mean_1h_speed"]
    got = sorted(tuple(_norm(x) if isinstance(x, float) or x is None else x for x in r) for r in spark.read.parquet(out).select(*cols).collect())
    want = sorted(tuple(_norm(x) if isinstance(x, float) or x is None else x for x in r) for r in logs.stream_features().select(*cols).collect())
    assert got == want
    state = {r.node_id: (r.last_slot, [_norm(x) for x in r.last_speeds]) for r in held_state(spark, ckpt).collect()}
    assert state == {r.node_id: (r.last_slot, [_norm(x) for x in r.last_speeds]) for r in logs.node_state().collect()}
