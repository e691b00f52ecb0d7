"""Topics: the options that reach the message queue, and a table that follows the forecasts."""

from __future__ import annotations

from types import SimpleNamespace

from sensorcast.streaming.jobs import follow_newest_forecasts, newest_forecasts
from sensorcast.streaming.sinks import publish_kafka
from sensorcast.streaming.sources import subscribe


class Recorder:
    """Stands in for a stream reader or writer and keeps what it is told."""

    def __init__(self):
        self.told = {}

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, name, value):
        self.told[name] = value
        return self

    def outputMode(self, mode):
        self.told["mode"] = mode
        return self

    def trigger(self, **how):
        self.told |= how
        return self

    def load(self):
        return self.told

    start = load


def test_subscription_options():
    told = subscribe(SimpleNamespace(readStream=Recorder()), "broker:9092", "speed")
    assert told == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "speed", "startingOffsets": "latest"}
    told = subscribe(SimpleNamespace(readStream=Recorder()), "b", "t", "earliest", max_offsets_per_trigger=500, min_partitions=12)
    assert (told["startingOffsets"], told["maxOffsetsPerTrigger"], told["minPartitions"]) == ("earliest", "500", "12")


def test_publication_options():
    told = publish_kafka(SimpleNamespace(writeStream=Recorder()), "broker:9092", "shared/ckpt", trigger={"availableNow": True})
    assert told == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "traffic",
        "checkpointLocation": "shared/ckpt",
        "mode": "append",
        "availableNow": True,
    }


def message(node, minute, speed):
    """A made-up forecast message."""
    prediction = "" if speed is None else f', "pred_speed_5m": {speed}'
    return ("traffic", str(node), f'{{"node_id": {node}, "ts_now": "2025-03-10T07:{minute:02}:00.000Z", "ts_plus_5m": "2025-03-10T07:{minute + 5:02}:00.000Z"{prediction}}}')


def test_table_follows_the_newest_forecast(spark, tmp_path):
    topic, table = str(tmp_path / "topic"), str(tmp_path / "table")
    deliveries = [
        [message(1, 10, 50.0), message(2, 10, 30.0)],
        [message(1, 5, 99.0), message(1, 10, 50.0), message(2, 15, None)],  # late, repeated, without a prediction
        [message(2, 10, 30.0), message(3, 0, 20.0)],
    ]

    def deliver(rows):
        spark.createDataFrame(rows, "topic string, key string, value string").coalesce(1).write.mode("append").parquet(topic)

    def follow(checkpoint):
        follow_newest_forecasts(spark, topic, table, str(tmp_path / checkpoint), max_files_per_trigger=1).awaitTermination()
        found = newest_forecasts(spark.read.parquet(table)).selectExpr("node_id", "date_format(to_utc_timestamp(ts_now, current_timezone()), 'mm') m", "pred_speed_5m")
        return sorted(tuple(r) for r in found.collect())

    deliver(deliveries[0])
    assert follow("first") == [(1, "10", 50.0), (2, "10", 30.0)]
    for rows in deliveries[1:]:
        deliver(rows)
    expected = [(1, "10", 50.0), (2, "15", None), (3, "00", 20.0)]
    assert follow("first") == expected
    assert follow("again") == expected  # the topic read from its start
