"""Input-health reports on small hand-built logs and tables."""

from __future__ import annotations

import datetime as dt
import os

from sensorcast.operators import quality
from sensorcast.sources.messages import decode, read_log
from sensorcast.sources.static import static_row_ids
from sensorcast.sources.wide import scan_wide
from tests.helpers import message, utc, write_log, write_static, write_wide

T0 = utc(2025, 3, 10, 6)


def test_slot_collisions_count_null_values_once(spark, tmp_path):
    # Made-up messages: node_1 sends a reading, its copy, a different reading and
    # two null readings within one slot; node_2 sends one reading.
    recs = [
        message("speed", "node_1", "2025-03-10T06:00:00", 40.0, T0, 1),
        message("speed", "node_1", "2025-03-10T06:00:00", 40.0, T0 + dt.timedelta(seconds=5), 2),
        message("speed", "node_1", "2025-03-10T06:03:00", 41.0, T0 + dt.timedelta(seconds=6), 3),
        message("speed", "node_1", "2025-03-10T06:04:00", None, T0 + dt.timedelta(seconds=7), 4),
        message("speed", "node_1", "2025-03-10T06:04:00", float("nan"), T0 + dt.timedelta(seconds=8), 5),
        message("speed", "node_2", "2025-03-10T06:00:00", 40.0, T0, 6),
    ]
    path = write_log(spark, os.path.join(tmp_path, "speed_msgs.parquet"), recs)
    rows = quality.slot_collisions(decode(read_log(spark, path))).collect()
    assert [(r.topic, r.node_id, r.n_messages, r.n_distinct) for r in rows] == [("speed", 1, 5, 3)]

    resent = quality.resent_messages(read_log(spark, path)).collect()
    assert [(r.key, r.copies) for r in resent] == [("node_1", 2)]
    assert resent[0].first_arrival < resent[0].last_arrival


def test_unknown_nodes_per_source(spark, tmp_path):
    folder = str(tmp_path)
    rows = [
        {"timestamp": T0 + dt.timedelta(minutes=5 * i), "node_0": 1.0, "node_7": None if i == 0 else 2.0, "node_9000000000001": float("nan")}
        for i in range(3)
    ]
    speed = write_wide(spark, folder, rows, "speed_wide")
    static = write_static(spark, os.path.join(folder, "node_static.parquet"), [(50.0, 1.0, 2.0, 3.0)] * 2)
    log = write_log(
        spark,
        os.path.join(folder, "speed_msgs.parquet"),
        [message("speed", "node_7", "2025-03-10T06:00:00", 1.0, T0, k) for k in range(3)]
        + [message("speed", "node_1", "2025-03-10T06:00:00", 1.0, T0, 9)],
    )
    sources = {
        "speed_wide": quality.wide_cell_counts(spark, scan_wide(spark, speed)),
        "speed_msgs": quality.message_counts(decode(read_log(spark, log))),
    }
    got = {(r.source, r.node_id): r.n for r in quality.unknown_nodes(sources, static_row_ids(spark, static)).collect()}
    assert got == {("speed_wide", 7): 2, ("speed_wide", 9000000000001): 3, ("speed_msgs", 7): 3}
