"""Message decoding, quarantine, pairing and the per-node stream rule in batch form."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorcast.operators.pairing import all_pairs, with_taken
from sensorcast.operators.quality import slot_collisions
from sensorcast.operators.ridge import RidgeModel
from sensorcast.plans.messages import MessageLogs
from sensorcast.sources import messages
from sensorcast.sources.messages import decode, payload, quarantine, read_log, with_decoded
from sensorcast.spec import FEATURES
from tests import stream_model
from tests.helpers import message, utc, write_log, write_static
from tests.stream_model import simulate

T0 = utc(2025, 3, 10, 6)


def generated_logs(seed: int = 7, nodes=(0, 1, 2, 5), slots: int = 40):
    """Made-up sensor messages: resends, late arrivals, off-grid times, colliding
    readings, NaN and null values, and undecodable messages."""
    rng = random.Random(seed)
    speed, volume, model_rows = [], [], []
    offsets = {"speed": 0, "volume": 0}

    def add(measure, node, slot_index, value, arrival, second=0, raw=None):
        ts = T0 + dt.timedelta(seconds=300 * slot_index + second)
        text = ts.strftime("%Y-%m-%dT%H:%M:%S")
        offsets[measure] += 1
        rec = message(measure, f"node_{node}", text, value, arrival, offsets[measure], partition=node % 3, raw=raw)
        (speed if measure == "speed" else volume).append(rec)
        if raw is None:
            v = None if value is None or (isinstance(value, float) and math.isnan(value)) else value
            model_rows.append(
                dict(measure=measure, node=node, slot=int(T0.timestamp()) + 300 * slot_index, value=v,
                     arrival=arrival, partition=node % 3, offset=offsets[measure])
            )

    for node in nodes:
        for i in range(slots):
            base = T0 + dt.timedelta(seconds=300 * i + 1)
            second = rng.randrange(300) if node == 2 else 0
            s_val = rng.choice([None, float("nan")]) if rng.random() < 0.05 else round(rng.uniform(20, 90), 2)
            if rng.random() < 0.03:
                continue
            late = dt.timedelta(minutes=rng.choice([20, 45, 90])) if rng.random() < 0.08 else dt.timedelta(0)
            add("speed", node, i, s_val, base + late + dt.timedelta(microseconds=node), second)
            add("volume", node, i, float(rng.randrange(5, 200)), base + dt.timedelta(seconds=2, microseconds=node), second)
            if node == 1 and i % 5 == 0:  # resend loop
                for k in range(3):
                    add("speed", node, i, s_val, base + dt.timedelta(seconds=10 + k), second)
            if node == 0 and i % 7 == 3:  # a second, different reading in the slot
                add("speed", node, i, 11.0, base + dt.timedelta(seconds=30), second)
    bad = [
        '{"timestamp": "2025-03-10T06:00:00", "node_id": "node_0", "valu',
        '{"timestamp": "2025-03-10T06:00:00", "node_id": "x", "value": 1.0}',
        '{"timestamp": "junk", "node_id": "node_0", "value": 1.0}',
        "[1, 2]",
    ]
    for j, raw in enumerate(bad):
        add("speed", 0, 0, None, T0 + dt.timedelta(seconds=j), raw=raw)
    return speed, volume, model_rows


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("logs"))
    speed, volume, model_rows = generated_logs()
    sp = write_log(spark, os.path.join(folder, "speed_msgs.parquet"), speed)
    vp = write_log(spark, os.path.join(folder, "volume_msgs.parquet"), volume)
    st = write_static(spark, os.path.join(folder, "node_static.parquet"), [(50.0 + n, 1.0, 2.0, float(n)) for n in range(3)])
    return MessageLogs(spark, sp, vp, st), model_rows


def test_quarantine_reasons(spark, logs):
    ml, _ = logs
    got = Counter(r.reason for r in quarantine(read_log(spark, ml.speed_path)).collect())
    assert got == Counter({"bad_json": 2, "bad_node": 1, "bad_time": 1})
    decoded = decode(read_log(spark, ml.speed_path)).count()
    assert decoded + 4 == read_log(spark, ml.speed_path).count()


def _norm(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else round(v, 9)


def test_taken_pairs_match_one_message_at_a_time(spark, logs):
    ml, model_rows = logs
    pairs, features, skipped, state = simulate(model_rows)
    got = sorted(
        (r.node_id, int(r.event_ts.timestamp()), _norm(r.speed), _norm(r.volume), _norm(r.lag1_speed), _norm(r.lag6_speed),
         _norm(r.rolling_mean_1h_speed))
        for r in ml.stream_features().collect()
    )
    want = sorted(tuple(_norm(x) if isinstance(x, float) or x is None else x for x in f) for f in features)
    assert got == want and len(want) > 50

    n_pairs = all_pairs(ml.speed(), ml.volume()).count()
    assert n_pairs == len(pairs)

    got_skipped = Counter(
        (r.node_id, int(r.event_ts.timestamp()), _norm(r.speed), _norm(r.volume), r.reason) for r in ml.skipped_pairs().collect()
    )
    want_skipped = Counter((n, s, _norm(a), _norm(b), why) for n, s, a, b, why in skipped)
    assert got_skipped == want_skipped and {"repeat", "late"} <= {k[-1] for k in want_skipped}

    snap = {r.node_id: (int(r.last_slot.timestamp()), [_norm(x) for x in r.last_speeds]) for r in ml.node_state().collect()}
    assert snap == {n: (s, [_norm(x) for x in h]) for n, (s, h) in state.items()}


def test_unknown_node_keeps_null_attributes(spark, logs):
    ml, _ = logs
    rows = ml.stream_features().where(F.col("node_id") == 5).collect()
    assert rows and all(r.speed_limit is None for r in rows)


def test_message_feature_table_uses_earliest_message(spark, logs):
    ml, model_rows = logs
    firsts = {}
    for m in sorted(model_rows, key=lambda m: (m["arrival"], m["partition"], m["offset"])):
        firsts.setdefault((m["measure"], m["node"], m["slot"]), m["value"])
    got = {(r.node_id, int(r.timestamp.timestamp())): (r.speed, r.volume) for r in ml.readings().collect()}
    want = {
        (n, s): (v, firsts[("volume", n, s)]) for (meas, n, s), v in firsts.items() if meas == "speed" and ("volume", n, s) in firsts
    }
    assert {k: tuple(_norm(x) for x in v) for k, v in got.items()} == {k: tuple(_norm(x) for x in v) for k, v in want.items()}


def test_live_forecast_errors(spark, logs):
    ml, model_rows = logs
    model = RidgeModel(1, FEATURES, tuple(0.05 * (i + 1) for i in range(len(FEATURES))), 2.0, 10, 0.1)
    simulate(model_rows)
    actual = {(n, s): _norm(v) for n, s, v in stream_model.TAKEN}
    forecasts = {(r.node_id, int(r.ts_now.timestamp())): r.pred_speed_5m for r in ml.forecast_rows(model).collect()}
    want = {}
    for (n, s), p in forecasts.items():
        a = actual.get((n, s + 300))
        if p is not None and a is not None:
            want[(n, s)] = (round(p, 9), a, round(p - a, 9))
    got = {
        (r.node_id, int(r.ts_now.timestamp())): (round(r.pred_speed_5m, 9), _norm(r.actual), round(r.error, 9))
        for r in ml.live_forecast_errors(model).collect()
    }
    assert got == want and len(want) > 20


def test_a_node_with_a_long_log_is_followed_in_linear_time(spark):
    """Made-up node with 60,000 slots, which arrive in order."""
    key = "named_struct('arrival', timestamp_seconds(id), 'rank', {0}, 'partition', 0, 'offset', id)"
    firsts = spark.range(60_000).selectExpr("1L AS node_id", "id * 300 AS slot", f"{key.format(0)} AS s_key", f"{key.format(1)} AS v_key")
    started = time.monotonic()
    left = with_taken(firsts).selectExpr("count_if(taken)", "count_if(unix_seconds(next_taken_avail.arrival) = slot / 300 + 1)").first()
    assert tuple(left) == (60_000, 59_999)
    assert time.monotonic() - started < 20


def test_usual_messages_need_no_parser(spark, monkeypatch):
    """Made-up messages in the usual form decode without the JSON parser, to what it gives."""
    fields = [
        ("2025-03-10T06:07:08", "node_7", "41.50"), ("2025-02-30T06:00:00", "node_7", "1"), ("2025-03-10T06:00:00", "no digits", "0.1"),
        ("2025-03-10T06:00:00", "a: {12} [3]", "null"), ("2025-03-10T06:00:00", "node_99999999999999999999", "-0"), ("2025-03-10T06:00:00", "", "123456789012345678"),
    ]
    texts = [f'{{"timestamp": "{t}", "node_id": "{n}", "value": {v}}}' for t, n, v in fields]
    decoded = lambda of: with_decoded(spark.createDataFrame([(i, bytearray(v, "utf8")) for i, v in enumerate(of)], "i int, value binary")).select("i", "node_id", "event_ts", "reading", "reason").orderBy("i").collect()
    parsed = decoded([" " + text for text in texts])
    monkeypatch.setattr(messages, "payload", lambda value: F.when(F.lit(False), payload(value)))
    assert decoded(texts) == parsed
    assert [r.reason for r in parsed] == [None, "bad_time", "bad_node", None, "bad_node", "bad_node"]


def test_slot_collisions_in_more_partitions(spark):
    """Made-up readings: the number of partitions is as asked, and changes no row."""
    rows = spark.range(4000).selectExpr("IF(id % 3 = 0, 'speed', 'volume') AS topic", "id % 50 AS node_id", "timestamp_seconds(id % 900 * 100) AS event_ts", "CAST(id % 7 AS DOUBLE) AS reading")
    many = slot_collisions(rows, partitions=37)
    assert many.rdd.getNumPartitions() == 37
    assert sorted(many.collect()) == sorted(slot_collisions(rows).collect())
