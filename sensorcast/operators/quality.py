"""Input-health reports over the history tables and message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.time import slot_start
from sensorcast.sources.wide import WideTable, node_id_from_column, quoted



def wide_cell_counts(spark: SparkSession, table: WideTable) -> DataFrame:
    """node_id and n = non-null cells of each integer-named node column (a NaN cell
    is a present, failed reading and counts).

    One aggregation per file layout producing a single row, unpivoted afterwards.
    """
    parts = []
    for group in table.groups:
        nodes = [(c, node_id_from_column(c)) for c in group.value_columns]
        nodes = [(c, n) for c, n in nodes if n is not None]
        if not nodes:
            continue
        df = table.read(spark, group)
        counts = df.selectExpr(
            *[f"count({quoted(c)}) AS c{i}" for i, (c, _) in enumerate(nodes)]
        )
        entries = ", ".join(f"CAST({n} AS BIGINT), c{i}" for i, (_, n) in enumerate(nodes))
        parts.append(counts.selectExpr(f"stack({len(nodes)}, {entries}) AS (node_id, n)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("node_id").agg(F.sum("n").cast("long").alias("n"))


def unknown_nodes(sources: dict[str, DataFrame], known_ids: DataFrame) -> DataFrame:
    """source, node_id, n for node ids absent from ``known_ids`` (column node_id)."""
    parts = [df.withColumn("source", F.lit(name)) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(known_ids.select("node_id"), "node_id", "left_anti").select("source", "node_id", "n")


def message_counts(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("node_id").agg(F.count(F.lit(1)).alias("n"))


def node_coverage(
    spark: SparkSession, speed_nodes: list[int], readings: DataFrame, known_ids: DataFrame, window: int = 12
) -> DataFrame:
    """Per speed node: readings, null measures, first/last time, static row, feature rows."""
    stats = readings.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("speed").isNull(), F.lit(1))).alias("n_null_speed"),
        F.count(F.when(F.col("volume").isNull(), F.lit(1))).alias("n_null_volume"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    # The node list is the speed table's columns: one row per column.
    nodes = spark.createDataFrame([(n,) for n in speed_nodes], "node_id long")
    known = known_ids.select("node_id", F.lit(True).alias("_known"))
    df = nodes.join(stats, "node_id", "left").join(known, "node_id", "left")
    n = F.coalesce(F.col("n_readings"), F.lit(0)).cast("long")
    has_static = F.coalesce(F.col("_known"), F.lit(False))
    return df.select(
        "node_id",
        n.alias("n_readings"),
        F.coalesce(F.col("n_null_speed"), F.lit(0)).cast("long").alias("n_null_speed"),
        F.coalesce(F.col("n_null_volume"), F.lit(0)).cast("long").alias("n_null_volume"),
        "first_ts",
        "last_ts",
        has_static.alias("has_static"),
        F.when(has_static, F.greatest(n - F.lit(window), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_feature_rows"),
    )


def slot_collisions(decoded: DataFrame, step_seconds: int = 300, partitions: int | None = None) -> DataFrame:
    """topic, node_id, slot_ts with 2+ messages: n_messages, n_distinct (event_ts, value).

    A task keeps all slots of its partition in memory, so large logs need more ``partitions``
    than the session's usual number.
    """
    df = decoded.withColumn("slot_ts", slot_start("event_ts", step_seconds))
    if partitions:
        df = df.select("topic", "node_id", "slot_ts", "event_ts", "reading").repartition(partitions, "topic", "node_id", "slot_ts")
    return (
        df.groupBy("topic", "node_id", "slot_ts")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_distinct(F.struct("event_ts", "reading")).alias("n_distinct"),
        )
        .where(F.col("n_messages") >= 2)
    )


def resent_messages(raw: DataFrame) -> DataFrame:
    """Messages delivered two or more times with byte-identical key and value."""
    return (
        raw.groupBy("topic", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "topic",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "copies",
            "first_arrival",
            "last_arrival",
        )
    )
