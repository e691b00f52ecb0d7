"""The command line (batch default, streaming on request) and the console sink."""

from __future__ import annotations

import os
import subprocess
import sys

from sensorcast.__main__ import main
from sensorcast.jobs import message_backfill_forecast
from sensorcast.streaming.jobs import ensure_output_topic, topic_rows
from sensorcast.streaming.sinks import ensure_topic_folder


def test_command_line_batch_then_replayed_stream(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    main(["--data", small_dir, "--out", out])
    lines = [r.value for r in spark.read.text(os.path.join(out, "forecast.txt")).collect()]
    assert lines and all(line.count(",") == 5 for line in lines)
    assert os.path.isdir(os.path.join(out, "models", "forecast_5m"))
    main(["--data", small_dir, "--out", out, "--streaming", "--replay"])
    published = topic_rows(spark, os.path.join(out, "topics", "traffic")).collect()
    assert published and {r.topic for r in published} == {"traffic"}
    assert sorted(os.listdir(os.path.join(out, "topics", "traffic"))) == ["_spark_metadata", "partition=0", "partition=1", "partition=2"]


def test_topic_folder_is_created_once(spark, tmp_path):
    folder = str(tmp_path / "topic")
    assert ensure_topic_folder(spark, folder, 3) is True
    assert ensure_topic_folder(spark, folder, 3) is False


PRINTING = """
import sys
from pyspark.sql import SparkSession
from sensorcast.streaming.jobs import console_sink
settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": sys.argv[2]}
spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
print("counted", sum(r.rows_printed for r in console_sink(spark, sys.argv[1]).collect()))
"""


def test_console_prints_every_forecast(spark, small_dir, tmp_path):
    """In a process of its own, whose output can be read."""
    run = subprocess.run([sys.executable, "-c", PRINTING, small_dir, str(tmp_path)], capture_output=True, text=True, check=True)
    rows = [line.split("|")[1:-1] for line in run.stdout.splitlines() if line.startswith("|") and "node_id" not in line]
    want = message_backfill_forecast(spark, small_dir).collect()
    assert sorted(int(r[0]) for r in rows) == sorted(r.node_id for r in want)
    assert f"counted {len(want)}" in run.stdout


PRINTING_MANY = """
import sys
from pyspark.sql import SparkSession
from sensorcast.streaming.sinks import console
settings = {"spark.ui.enabled": "false", "spark.driver.maxResultSize": "16m", "spark.checkpoint.dir": sys.argv[1]}
spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
spark.range(600_000).selectExpr("id", "sha2(string(id), 256) AS text").write.parquet(sys.argv[1] + "/rows")
stream = spark.readStream.schema("id long, text string").parquet(sys.argv[1] + "/rows")
console(stream, sys.argv[1] + "/checkpoint", {"availableNow": True}).awaitTermination()
"""


def test_console_prints_more_than_the_driver_may_hold(tmp_path):
    run = subprocess.run([sys.executable, "-c", PRINTING_MANY, str(tmp_path)], capture_output=True, text=True, check=True)
    assert len({line.split("|")[1].strip() for line in run.stdout.splitlines() if line.startswith("|") and "text" not in line}) == 600_000


def test_published_messages_lie_in_the_topics_partitions(spark, small_dir):
    found = ensure_output_topic(spark, small_dir).orderBy("partition").collect()
    assert [(r.topic, r.partition, r.created) for r in found] == [("traffic", p, True) for p in range(3)]
    assert sum(r.messages for r in found) == message_backfill_forecast(spark, small_dir).count()
