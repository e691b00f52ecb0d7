"""Feature rows, labels, split and static ids on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorcast.operators.align import wide_to_long
from sensorcast.plans.batch import feature_table, wide_forecaster
from sensorcast.sources.static import static_row_ids
from sensorcast.sources.wide import scan_wide
from tests.helpers import utc, write_static, write_wide

START = utc(2024, 1, 6, 23, 0, 0)  # a Saturday, one hour before midnight
STEP = dt.timedelta(minutes=5)


def ramp_rows(n_nodes=1, n=14, speeds=None, times=None):
    rows = []
    for i in range(n):
        row = {"timestamp": times[i] if times else START + i * STEP}
        for node in range(n_nodes):
            base = speeds[i] if speeds else float(i + 1)
            row[f"node_{node}"] = None if base is None else base + 100 * node
        rows.append(row)
    return rows


def volume_rows(speed_rows):
    return [{**{k: (v if k == "timestamp" else 10.0) for k, v in r.items()}} for r in speed_rows]


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def build(spark, folder, speed_rows, vol_rows=None, static=None):
    s = write_wide(spark, folder, speed_rows, "speed_wide")
    v = write_wide(spark, folder, vol_rows if vol_rows is not None else volume_rows(speed_rows), "volume_wide")
    st = write_static(spark, os.path.join(folder, "node_static.parquet"), static or [(50.0, 1.0, 2.0, 3.0)] * 3)
    return s, v, st


def test_ramp_gives_two_feature_rows(spark, folder):
    s, v, st = build(spark, folder, ramp_rows())
    rows = feature_table(spark, s, v, st).orderBy("ts_long").collect()
    assert len(rows) == 2
    a, b = rows
    assert (a.speed, a.lag1_speed, a.lag6_speed, a.rolling_mean_1h_speed) == (13.0, 12.0, 7.0, 6.5)
    assert (b.speed, b.lag1_speed, b.lag6_speed, b.rolling_mean_1h_speed) == (14.0, 13.0, 8.0, 7.5)
    assert a.ts_long == int(utc(2024, 1, 7).timestamp())
    # Midnight Sunday in UTC, although the session runs in another zone.
    assert (a.hour_of_day, a.day_of_week, b.hour_of_day, b.day_of_week) == (0, 1, 0, 1)
    assert (a.speed_limit, a.length, a.num_segments, a.region_id) == (50.0, 1.0, 2.0, 3.0)


def test_ramp_training_row(spark, folder):
    s, v, st = build(spark, folder, ramp_rows())
    fc = wide_forecaster(spark, s, v, st)
    rows = fc.training_rows().collect()
    assert [(r.speed, r.horizon, r.label) for r in rows] == [(13.0, 1, 14.0)]
    assert rows[0].complete


def test_null_and_nan_speed(spark, folder):
    for bad in (None, float("nan")):
        speeds = [float(i + 1) for i in range(14)]
        speeds[6] = bad
        s, v, st = build(spark, folder, ramp_rows(speeds=speeds))
        fc = wide_forecaster(spark, s, v, st)
        rows = fc.features().orderBy("ts_long").collect()
        assert [r.rolling_mean_1h_speed for r in rows] == [None, None]
        assert rows[0].lag6_speed is None and rows[1].lag6_speed == 8.0
        assert fc.training_rows().where("complete").count() == 0


def test_gap_labels_count_seconds(spark, folder):
    times = [START + i * STEP for i in range(13)] + [START + 14 * STEP]
    s, v, st = build(spark, folder, ramp_rows(times=times))
    fc = wide_forecaster(spark, s, v, st)
    rows = fc.features().orderBy("ts_long").collect()
    assert [(r.lag1_speed, r.lag6_speed) for r in rows] == [(12.0, 7.0), (13.0, 8.0)]
    labels = fc.training_rows().collect()
    assert [(r.ts_long, r.horizon, r.label) for r in labels] == [(rows[0].ts_long, 2, 14.0)]


def test_shuffled_input_and_partitioning(spark, folder):
    rows = ramp_rows(n_nodes=2)
    s, v, st = build(spark, folder, list(reversed(rows)))
    expected = sorted(tuple(r) for r in feature_table(spark, s, v, st).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = sorted(tuple(r) for r in feature_table(spark, s, v, st).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == expected and len(expected) == 4
    assert {r[0] for r in expected} == {0, 1}


def test_repeated_identical_steps_count_once(spark, folder):
    rows = ramp_rows()
    s, v, st = build(spark, folder, rows + [rows[3], rows[3]])
    assert feature_table(spark, s, v, st).count() == 2


def test_conflicting_steps_fail(spark, folder):
    rows = ramp_rows()
    s, v, st = build(spark, folder, rows + [{**rows[3], "node_0": 99.0}])
    with pytest.raises(Exception, match="differing rows"):
        feature_table(spark, s, v, st).collect()


def test_missing_volume_partner_names_column(spark, folder):
    rows = ramp_rows(n_nodes=4)
    vol = [{k: val for k, val in r.items() if k != "node_3"} for r in volume_rows(rows)]
    s, v, st = build(spark, folder, rows, vol)
    with pytest.raises(ValueError, match="node_3"):
        feature_table(spark, s, v, st)


def test_non_integer_speed_column_fails(spark, folder):
    rows = [{**r, "node_x": 1.0} for r in ramp_rows()]
    s, v, st = build(spark, folder, rows, [{**r, "node_x": 1.0} for r in volume_rows(ramp_rows())])
    with pytest.raises(ValueError, match="node_x"):
        feature_table(spark, s, v, st)


def test_static_ids_follow_path_then_row_order(spark, tmp_path):
    folder = tmp_path / "static"
    folder.mkdir()
    for name, limits in (("b", [3.0, 4.0, 5.0]), ("a", [1.0, 2.0])):
        table = pa.table({"speed_limit": limits, "length": [0.0] * len(limits)})
        pq.write_table(table, str(folder / f"{name}.parquet"), row_group_size=1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")
    try:
        rows = static_row_ids(spark, str(folder)).orderBy("node_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.node_id, r.speed_limit) for r in rows] == [(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0), (4, 5.0)]


def test_unknown_nodes_are_dropped(spark, folder):
    rows = ramp_rows(n_nodes=3)
    s, v, st = build(spark, folder, rows, static=[(50.0, 1.0, 2.0, 3.0)] * 2)
    assert {r.node_id for r in feature_table(spark, s, v, st).collect()} == {0, 1}


def test_multi_file_wide_tables(spark, tmp_path):
    rows = ramp_rows(n_nodes=4)
    sdir, vdir = tmp_path / "speed", tmp_path / "volume"
    write_wide(spark, str(sdir), [{k: r[k] for k in ("timestamp", "node_0", "node_1")} for r in rows], "a")
    write_wide(spark, str(sdir), [{k: r[k] for k in ("timestamp", "node_2", "node_3")} for r in rows], "b")
    vol = volume_rows(rows)
    write_wide(spark, str(vdir), [{k: r[k] for k in ("timestamp", "node_0", "node_2")} for r in vol], "a")
    write_wide(spark, str(vdir), [{k: r[k] for k in ("timestamp", "node_1", "node_3")} for r in vol[:-1]], "b")
    long = wide_to_long(spark, scan_wide(spark, str(sdir)), scan_wide(spark, str(vdir)))
    counts = {r.node_id: r["count"] for r in long.groupBy("node_id").count().collect()}
    assert counts == {0: 14, 1: 13, 2: 14, 3: 13}
    sample = long.where((F.col("node_id") == 3) & (F.col("speed") == 302.0)).collect()
    assert len(sample) == 1 and sample[0].volume == 10.0


def test_overlapping_files_count_once(spark, tmp_path):
    """The files of the history overlap by some steps and hold different columns."""
    rows = ramp_rows(n_nodes=3, n=28)
    vol = volume_rows(rows)
    sdir, vdir = str(tmp_path / "speed wide"), str(tmp_path / "volume")
    write_wide(spark, sdir, [{k: r[k] for k in ("timestamp", "node_0", "node_1")} for r in rows[:16]], "a")
    write_wide(spark, sdir, [{k: r[k] for k in ("timestamp", "node_0", "node_1")} for r in rows[12:20]], "b")
    write_wide(spark, sdir, [{k: r[k] for k in ("timestamp", "node_2", "node_0")} for r in rows[14:]], "c")
    write_wide(spark, vdir, vol[:15], "a")
    write_wide(spark, vdir, [{k: r[k] for k in ("timestamp", "node_2", "node_1", "node_0")} for r in vol[13:]], "b")
    assert [len(g.files) for g in scan_wide(spark, sdir).groups] == [2, 1]
    long = wide_to_long(spark, scan_wide(spark, sdir), scan_wide(spark, vdir))
    found = sorted((r.node_id, r.timestamp.timestamp(), r.speed, r.volume) for r in long.collect())
    held = {0: range(28), 1: range(20), 2: range(14, 28)}
    assert found == [(n, rows[i]["timestamp"].timestamp(), rows[i][f"node_{n}"], 10.0) for n, steps in held.items() for i in steps]
    write_wide(spark, sdir, [{"timestamp": rows[3]["timestamp"], "node_0": 1.0}], "d")
    with pytest.raises(Exception, match="files differ for node 0"):
        wide_to_long(spark, scan_wide(spark, sdir), scan_wide(spark, vdir)).collect()


def test_zero_fill_completes_rows(spark, folder):
    speeds = [float(i + 1) for i in range(14)]
    speeds[6] = None
    s, v, st = build(spark, folder, ramp_rows(speeds=speeds), static=[(50.0, None, 2.0, 3.0)])
    fc = wide_forecaster(spark, s, v, st, zero_fill=True)
    rows = fc.features().orderBy("ts_long").collect()
    assert rows[0].rolling_mean_1h_speed == pytest.approx((sum(range(1, 13)) - 7) / 12)
    assert rows[0].length == 0.0
