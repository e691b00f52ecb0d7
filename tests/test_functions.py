"""Column functions: time parsing, slots, calendar fields, node ids and text forms."""

from __future__ import annotations

import datetime as dt

import pytest

from sensorcast.functions import (
    day_of_week_utc,
    double_text,
    epoch_seconds,
    hour_of_day_utc,
    iso_utc_text,
    parse_event_time,
    parse_node_id,
    slot_start,
)
from tests.helpers import utc

# Made-up message time texts, including deliberately malformed ones.
TIME_CASES = [
    ("2025-03-10T06:00:00", utc(2025, 3, 10, 6)),
    ("2025-03-10 06:00:00.5", utc(2025, 3, 10, 6, 0, 0, 500000)),
    ("2025-03-10T06:00:00.123456", utc(2025, 3, 10, 6, 0, 0, 123456)),
    ("2025-03-10T06:00:00Z", utc(2025, 3, 10, 6)),
    ("2025-03-10T06:00:00+01:00", utc(2025, 3, 10, 5)),
    ("2025-03-10T06:00:00-05:30", utc(2025, 3, 10, 11, 30)),
    ("2025-03-10", utc(2025, 3, 10)),
    ("2025-13-10T06:00:00", None),
    ("2025-02-30T00:00:00", None),
    ("2025-03-10T99:00:00", None),
    (" 2025-03-10T06:00:00", None),
    ("2025-03-10T06:00:00 ", None),
    ("2025-03-10T06:00:00.1234567", None),
    ("10/03/2025 07:15", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def test_parse_event_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = [r.ts for r in df.select(parse_event_time("t").alias("ts")).collect()]
    want = [w.astimezone(dt.timezone.utc) if w else None for _, w in TIME_CASES]
    assert [g.astimezone(dt.timezone.utc) if g else None for g in got] == want


def test_parse_node_id(spark):
    cases = [
        ("node_7", 7),
        ("node_007", 7),
        ("a12b34", 12),
        ("node_9000000000001", 9000000000001),
        ("x", None),
        ("node_", None),
        ("sensor-north", None),
        ("node_99999999999999999999", None),
        ("node_٣", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    assert [r.n for r in df.select(parse_node_id("t").alias("n")).collect()] == [w for _, w in cases]


def test_slot_and_calendar_ignore_session_zone(spark):
    times = [utc(2025, 3, 10, 0, 7, 13, 900000), utc(2025, 3, 10, 0, 9, 59), utc(2024, 1, 6, 23, 55)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    rows = df.select(
        slot_start("ts").alias("slot"),
        epoch_seconds("ts").alias("secs"),
        hour_of_day_utc("ts").alias("h"),
        day_of_week_utc("ts").alias("d"),
    ).collect()
    assert rows[0].slot.astimezone(dt.timezone.utc) == utc(2025, 3, 10, 0, 5)
    assert rows[1].slot.astimezone(dt.timezone.utc) == utc(2025, 3, 10, 0, 5)
    assert rows[0].secs == int(utc(2025, 3, 10, 0, 7, 13).timestamp())
    assert (rows[2].h, rows[2].d) == (23, 7)  # Saturday 23:55 UTC
    assert (rows[0].h, rows[0].d) == (0, 2)  # Monday


def test_iso_utc_text(spark):
    df = spark.createDataFrame([(utc(2025, 3, 10, 6),), (utc(2025, 3, 10, 6, 0, 1, 120),)], "ts timestamp")
    rows = df.select(iso_utc_text("ts").alias("a"), iso_utc_text("ts", "millis").alias("b")).collect()
    assert [r.a for r in rows] == ["2025-03-10T06:00:00", "2025-03-10T06:00:01.000120"]
    assert [r.b for r in rows] == ["2025-03-10T06:00:00.000Z", "2025-03-10T06:00:01.000Z"]


@pytest.mark.parametrize(
    "value,text", [(40.0, "40.0"), (41.25, "41.25"), (0.0001, "1.0E-4"), (1e7, "1.0E7"), (None, "NaN"), (float("nan"), "NaN")]
)
def test_double_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(double_text("v", "NaN").alias("t")).first().t == text
    assert float(text) == value or value is None or value != value
