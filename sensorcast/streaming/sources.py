"""Streaming sources delivering raw message records.

Both deliver ``(key, value, topic, partition, offset, timestamp, timestampType)``:
the message-queue source, and a Parquet file folder of the same records (archived
logs replayed as a stream, and the stand-in used where no broker is reachable).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorcast.sources.messages import MESSAGE_SCHEMA

#: How far behind the newest message of its topic a message may arrive in another partition.
ARRIVAL_DELAY = "10 seconds"


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to one measure topic from ``starting_offsets`` (latest by default).

    ``max_offsets_per_trigger`` bounds each micro-batch, which bounds what one node's
    state function receives at once; ``min_partitions`` splits topic partitions into
    more tasks so decoding uses the cluster.  Needs the Spark Kafka connector.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def replay_files(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    spread: int | None = None,
) -> DataFrame:
    """Stream message records from Parquet files in ``folder`` (optionally one glob).

    Files are taken in modification-time order; ``max_files_per_trigger`` cuts the
    replay into several micro-batches.  ``spread`` round-robins each micro-batch over
    that many tasks before decoding, for archives packed into few large row groups.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    return stream.repartition(spread) if spread else stream


def mark_end(spark: SparkSession, folder: str, *logs: str) -> None:
    """Note in ``folder`` that both topics are complete up to the last arrival in the archived
    ``logs``, and thereby make the folder; without any message there, just make it."""
    end = f"max(timestamp) + INTERVAL {ARRIVAL_DELAY} + INTERVAL 1 MILLISECOND AS timestamp"
    marks = spark.createDataFrame([], "timestamp timestamp")
    for path in logs:
        marks = marks.union(spark.read.schema(MESSAGE_SCHEMA).parquet(path).selectExpr("timestamp"))
    marks.selectExpr(end).coalesce(1).write.mode("append").parquet(folder)


def end_marks(spark: SparkSession, folder: str) -> DataFrame:
    """The times noted by :func:`mark_end` as a stream."""
    return spark.readStream.schema("timestamp timestamp").parquet(folder).where("timestamp IS NOT NULL")
