"""Traffic jams: stretches in which a road stays far below its speed limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def traffic_jams(speeds: DataFrame, limits: DataFrame, share: float = 0.5, gap_seconds: int = 900) -> DataFrame:
    """Jams from speeds (node_id, ts, speed), unique per node and time, and limits (node_id,
    speed_limit).

    A reading is slow below ``share`` of the limit.  A jam is a longest run of slow readings, each
    at most ``gap_seconds`` after the one before, without another reading between them.  Null
    speeds are left out, so they neither end a jam nor count.  Output: node_id, start_ts,
    end_ts, n_readings, min_speed, mean_speed.
    """
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    limit = limits.select("node_id", (number("speed_limit") * share).alias("slow_below")).where("slow_below IS NOT NULL")
    read = speeds.select("node_id", "ts", number("speed").alias("speed")).where("speed IS NOT NULL").join(limit, "node_id")
    by_time = Window.partitionBy("node_id").orderBy("ts")
    slow = F.col("speed") < F.col("slow_below")
    goes_on = F.lag(slow).over(by_time) & (F.unix_micros("ts") - F.lag(F.unix_micros("ts")).over(by_time) <= gap_seconds * 1_000_000)
    marked = read.select("node_id", "ts", "speed", slow.alias("slow"), (~F.coalesce(goes_on, F.lit(False))).cast("int").alias("starts"))
    jams = marked.withColumn("jam", F.sum("starts").over(by_time)).where("slow").groupBy("node_id", "jam")
    return jams.agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("speed").alias("n_readings"),
        F.min("speed").alias("min_speed"), F.avg("speed").alias("mean_speed"),
    ).drop("jam")
