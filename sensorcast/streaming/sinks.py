"""Streaming sinks: the output topic (message queue or a file folder standing in for
it) and the console.  All append only; offsets and state go to the checkpoint."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorcast.session import rocksdb_state, stored

OUTPUT_TOPIC = "traffic"
#: Texts of up to 10,000 printed rows that the driver fetches together.
_BLOCKS_AT_ONCE = 16


def started(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """The query, started with the state store that the node features need."""
    with rocksdb_state(SparkSession.getActiveSession()):
        return (writer.trigger(**trigger) if trigger else writer).start()


def ensure_topic(bootstrap_servers: str, topic: str = OUTPUT_TOPIC, partitions: int = 3, replication: int = 1) -> bool:
    """Create the topic if missing; True when created, False when it existed.

    Uses a Kafka admin client (kafka-python or confluent-kafka, whichever is installed).
    """
    try:
        from kafka.admin import KafkaAdminClient, NewTopic
        from kafka.errors import TopicAlreadyExistsError
    except ImportError:
        KafkaAdminClient = None
    if KafkaAdminClient is not None:
        admin = KafkaAdminClient(bootstrap_servers=bootstrap_servers)
        try:
            admin.create_topics([NewTopic(topic, partitions, replication)])
            return True
        except TopicAlreadyExistsError:
            return False
        finally:
            admin.close()
    try:
        from confluent_kafka.admin import AdminClient, NewTopic as CNewTopic
    except ImportError as err:
        raise RuntimeError("no Kafka admin client installed (kafka-python or confluent-kafka)") from err
    futures = AdminClient({"bootstrap.servers": bootstrap_servers}).create_topics([CNewTopic(topic, partitions, replication)])
    try:
        futures[topic].result()
        return True
    except Exception as err:
        if "TOPIC_ALREADY_EXISTS" in str(err):
            return False
        raise


def ensure_topic_folder(spark: SparkSession, folder: str, partitions: int = 3) -> bool:
    """File stand-in for a topic: a folder with one sub-folder per partition, on whatever
    storage its URI names.  True when created, False when it existed."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    storage = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    created = not storage.exists(path(folder))
    for p in range(partitions):
        storage.mkdirs(path(f"{folder.rstrip('/')}/partition={p}"))
    return created


def publish_kafka(encoded: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str = OUTPUT_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Append keyed messages to ``topic`` (at least once); needs the Kafka connector."""
    w = (
        encoded.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return started(w, trigger)


def publish_files(encoded: DataFrame, folder: str, checkpoint: str, topic: str = OUTPUT_TOPIC, partitions: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Append keyed messages to a file-backed topic folder.

    Messages are placed in a partition by key hash (as a producer does), so one
    node's messages stay in one partition, in slot order within each micro-batch.
    """
    rows = encoded.select(
        F.lit(topic).alias("topic"),
        "key",
        "value",
        F.pmod(F.hash("key"), F.lit(partitions)).alias("partition"),
    )
    w = (
        rows.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .partitionBy("partition")
        .outputMode("append")
    )
    return started(w, trigger)


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each batch as one text, and their number."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pydict({"text": ["\n".join(batch.column(0).to_pylist())], "n": [batch.num_rows]})


def print_rows(rows: DataFrame, title: str) -> int:
    """Print all rows untruncated, one a line, and return their number.

    Tasks write the lines; the driver fetches and prints a few thousand at a time, so it never
    holds all of them.
    """
    cells = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("NULL")) for c in rows.columns]
    line = F.concat(F.lit("|"), F.concat_ws("|", *cells), F.lit("|"))
    blocks = stored(rows.select(line).mapInArrow(_text_blocks, "text string, n long"), "printed_rows")
    parts, n = blocks.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    print(f"{'-' * 43}\n{title}\n{'-' * 43}\n|{'|'.join(rows.columns)}|")
    for block in blocks.select("text").repartition(parts // _BLOCKS_AT_ONCE + 1).toLocalIterator():
        print(block.text)
    print(flush=True)
    return n


def console(rows: DataFrame, checkpoint: str, trigger: dict | None = None, printed: dict[int, int] | None = None) -> StreamingQuery:
    """Print each micro-batch untruncated; ``printed`` takes the number of rows by batch id."""
    counts = {} if printed is None else printed

    def show(batch: DataFrame, batch_id: int) -> None:
        counts[batch_id] = print_rows(batch, f"Batch: {batch_id}")

    w = rows.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint).outputMode("append")
    return started(w, trigger)
