"""One long table of readings from the wide history and the message logs, split by day.

The table only grows: each run adds what it doesn't hold yet, so a run that is repeated or
was stopped half-way does no harm.  An entry is one measure of a node at a time, with where it
came from.  Readers take the first one for each: history before messages, and of these the one
that arrived first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.operators.pairing import slotted_messages
from sensorcast.sources.wide import wide_cells
from sensorcast.spec import DEFAULT_SPEC, FeatureSpec

MEASURES = ("speed", "volume")
ENTRY_SCHEMA = "node_id long, ts timestamp, measure string, source struct<live: boolean, arrival: timestamp, partition: int, offset: long>, value double, day date"
_KEY = ["node_id", "ts", "measure"]


def utc_day(ts: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def _entries(readings: DataFrame, measure: str) -> DataFrame:
    value = F.nanvl("value", F.lit(None).cast("double"))
    return readings.select("node_id", "ts", F.lit(measure).alias("measure"), "source", value.alias("value"), utc_day("ts").alias("day"))


def history_entries(spark: SparkSession, path: str, measure: str) -> DataFrame:
    """An entry for each cell of a wide table; equal copies count once, others fail the job."""
    source = F.expr("named_struct('live', false, 'arrival', timestamp(null), 'partition', int(null), 'offset', bigint(null))")
    return _entries(wide_cells(spark, path).select("node_id", F.col("timestamp").alias("ts"), source.alias("source"), "value"), measure)


def message_entry_columns(measure: str) -> list[F.Column]:
    """The columns of an entry, but for its day, from :func:`slotted_messages`."""
    source = F.struct(F.lit(True).alias("live"), *(F.col(f"key.{c}").alias(c) for c in ("arrival", "partition", "offset")))
    return [F.col("node_id"), F.col("slot_ts").alias("ts"), F.lit(measure).alias("measure"), source.alias("source"), F.col("reading").alias("value")]


def message_entries(log: DataFrame, measure: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """An entry for each node and slot of a message log: the first message that arrived."""
    return _entries(first_entries(slotted_messages(log, measure, spec).select(*message_entry_columns(measure))), measure)


def first_entries(entries: DataFrame) -> DataFrame:
    """Of each node, time and measure the entry that counts."""
    return entries.groupBy(*_KEY).agg(F.min_by(F.struct("value", "source"), "source").alias("first")).select(*_KEY, "first.*")


def add_entries(entries: DataFrame, table: str) -> None:
    """Add to the table the entries, unique per node, time and measure, that will count there."""
    days = entries.select("day").distinct()
    held = first_entries(read_entries(entries.sparkSession, table).join(F.broadcast(days), "day", "left_semi")).select(*_KEY, F.col("source").alias("held"))
    new = entries.join(held, _KEY, "left").filter("held IS NULL OR source < held").drop("held")
    # Rows of a day are dealt over few files, and over more of them where a task would get too many.
    new.withColumn("part", F.pmod("node_id", F.lit(16))).hint("rebalance", "day", "part").drop("part").write.mode("append").partitionBy("day").parquet(table)


def start_table(spark: SparkSession, table: str) -> None:
    """Make the table without any entry, unless it is there."""
    spark.createDataFrame([], ENTRY_SCHEMA).write.mode("append").partitionBy("day").parquet(table)


def read_entries(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(ENTRY_SCHEMA).parquet(table)


def archived_readings(spark: SparkSession, table: str, days: DataFrame | None = None) -> DataFrame:
    """node_id, ts, day, speed and volume for every node and time with an entry, on the given
    ``days`` only if there are any; a measure that is missing or null is null."""
    entries = read_entries(spark, table)
    if days is not None:
        entries = entries.join(F.broadcast(days), "day", "left_semi")
    firsts = [F.min_by("value", F.when(F.col("measure") == m, F.col("source"))).alias(m) for m in MEASURES]
    return entries.groupBy("node_id", "ts").agg(*firsts).select("node_id", "ts", utc_day("ts").alias("day"), *MEASURES)
