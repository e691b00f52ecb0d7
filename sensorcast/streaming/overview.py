"""An hourly traffic overview per region that follows both measure topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorcast.operators.pairing import slotted_messages
from sensorcast.plans.archive import add_entries, archived_readings, first_entries, message_entry_columns, start_table, utc_day
from sensorcast.session import stored
from sensorcast.spec import DEFAULT_SPEC, FeatureSpec

#: One row per hour and version, with all regions, so that a newer version replaces all of them.
HOURS_SCHEMA = "hour_start timestamp, version long, regions array<struct<region_id: double, n_nodes: long, vehicles: double, mean_speed: double>>"


def _hour(ts: str) -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * 3600)


def region_hours(readings: DataFrame, static: DataFrame) -> DataFrame:
    """region_id, hour_start, n_nodes, vehicles and mean_speed, weighted by vehicles, from readings
    (node_id, ts, speed, volume) of nodes in ``static``; those that lack a measure don't count."""
    region = F.nanvl("region_id", F.lit(None).cast("double")).alias("region_id")
    known = readings.where("speed IS NOT NULL AND volume IS NOT NULL").join(static.select("node_id", region), "node_id")
    hours = known.groupBy("region_id", _hour("ts").alias("hour_start")).agg(
        F.count_distinct("node_id").alias("n_nodes"), F.sum("volume").alias("vehicles"), F.sum(F.col("speed") * F.col("volume")).alias("_weighted")
    )
    return hours.withColumn("mean_speed", F.try_divide("_weighted", "vehicles")).drop("_weighted")


def follow_region_hours(speed: DataFrame, volume: DataFrame, static: DataFrame, folder: str, checkpoint: str, spec: FeatureSpec = DEFAULT_SPEC) -> StreamingQuery:
    """Follow the raw message streams to their present end and keep the overview in ``folder``.

    Each micro-batch adds its messages to a table of readings and works out anew the hours that
    they belong to, however late they are.  A repeated micro-batch changes nothing.
    """
    spark = speed.sparkSession
    start_table(spark, f"{folder}/readings")

    def update(messages: DataFrame, batch: int) -> None:
        entries = stored(first_entries(messages).withColumn("day", utc_day("ts")), "arrived_readings")
        add_entries(entries, f"{folder}/readings")
        touched = entries.select("day", _hour("ts").alias("hour_start")).distinct()
        days = touched.select("day").distinct()
        readings = archived_readings(spark, f"{folder}/readings", days).withColumn("hour_start", _hour("ts"))
        hours = region_hours(readings.join(F.broadcast(touched.select("hour_start")), "hour_start", "left_semi"), static)
        regions = hours.groupBy("hour_start").agg(F.collect_list(F.struct("region_id", "n_nodes", "vehicles", "mean_speed")).alias("regions"))
        versions = touched.select("hour_start", F.lit(batch).cast("long").alias("version")).join(regions, "hour_start", "left")
        versions.write.mode("append").parquet(f"{folder}/hours")

    both = slotted_messages(speed, "speed", spec).select(*message_entry_columns("speed")).unionByName(slotted_messages(volume, "volume", spec).select(*message_entry_columns("volume")))
    return both.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_region_hours(hours: DataFrame) -> DataFrame:
    """region_id, hour_start, n_nodes, vehicles and mean_speed: the newest version of each hour."""
    newest = hours.groupBy("hour_start").agg(F.max_by("regions", "version").alias("regions"))
    return newest.select("hour_start", F.inline("regions")).select("region_id", "hour_start", "n_nodes", "vehicles", "mean_speed")
