"""Builders of small input tables for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def write_wide(spark, folder: str, rows: list[dict], name: str) -> str:
    """Write a wide table (timestamp + node columns) as one Parquet file; return its path."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    cols = ["timestamp"] + [c for c in rows[0] if c != "timestamp"]
    arrays = {"timestamp": pa.array([r["timestamp"] for r in rows], pa.timestamp("us", tz="UTC"))}
    for c in cols[1:]:
        arrays[c] = pa.array([r.get(c) for r in rows], pa.float64())
    pq.write_table(pa.table(arrays), path)
    return path


def write_static(spark, path: str, rows: list[tuple]) -> str:
    spark.createDataFrame(
        rows, "speed_limit double, length double, num_segments double, region_id double"
    ).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def message(topic: str, node: str, ts: str, value, arrival: dt.datetime, offset: int, partition: int = 0, raw: str | None = None):
    """One log record; ``raw`` replaces the JSON text when given."""
    text = raw if raw is not None else json.dumps({"timestamp": ts, "node_id": node, "value": value})
    return (node.encode(), text.encode(), topic, partition, offset, arrival, 0)


MESSAGE_COLUMNS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def write_log(spark, path: str, records: list[tuple]) -> str:
    spark.createDataFrame(records, MESSAGE_COLUMNS).coalesce(1).write.mode("overwrite").parquet(path)
    return path
