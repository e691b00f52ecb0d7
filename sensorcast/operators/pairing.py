"""Pairing of speed and volume messages by node and 5-minute slot, and the per-node
"taken pair" rule of the streaming feature state, expressed with batch operators.

Stream rule: pairs become available when their later message arrives (arrival time,
speed before volume, partition, offset); per node, a pair is taken when its slot is
later than the node's last taken slot, otherwise skipped.

Two facts make this a pair of window functions instead of a sequential scan:

* For each (node, slot) the first available pair is (earliest speed message,
  earliest volume message), available at the later of the two.  Every other pair of
  that slot comes later and is skipped, so only one row per (node, slot) matters.
* A first pair is taken iff its slot exceeds the maximum slot of all first pairs
  that became available before it (skipped pairs never raise that maximum).

The per-slot reduction is an aggregation with map-side combine, so a sensor stuck
in a resend loop collapses before any per-node step sees its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.time import epoch_seconds, slot_start
from sensorcast.sources.messages import MEASURE_RANK, arrival_key, decode
from sensorcast.spec import DEFAULT_SPEC, FeatureSpec


def slotted_messages(raw: DataFrame, measure: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Decodable messages of one measure: node_id, slot (epoch seconds), slot_ts,
    event_ts, reading, key (arrival order struct) and rank of the measure."""
    decoded = decode(raw, keep=("topic", "partition", "offset", "timestamp"))
    slot_ts = slot_start("event_ts", spec.step_seconds)
    return decoded.select(
        "node_id",
        epoch_seconds(slot_ts).alias("slot"),
        slot_ts.alias("slot_ts"),
        "event_ts",
        "reading",
        arrival_key(measure).alias("key"),
        F.lit(MEASURE_RANK[measure]).alias("rank"),
    )


def first_messages(speed: DataFrame, volume: DataFrame) -> DataFrame:
    """One row per (node, slot) holding both measures: the earliest-arriving speed
    and volume message of the slot and their message counts.

    Output: node_id, slot, slot_ts, speed, volume, s_key, v_key, n_speed, n_volume.
    One shuffle on (node_id, slot) with partial aggregation before it.
    """
    both = speed.unionByName(volume)
    entry = F.struct(F.col("key").alias("k"), F.col("reading").alias("r"))
    is_speed = F.col("rank") == MEASURE_RANK["speed"]
    agg = both.groupBy("node_id", "slot").agg(
        F.min(F.when(is_speed, entry)).alias("_s"),
        F.min(F.when(~is_speed, entry)).alias("_v"),
        F.count(F.when(is_speed, F.lit(1))).alias("n_speed"),
        F.count(F.when(~is_speed, F.lit(1))).alias("n_volume"),
    )
    return agg.where(F.col("_s").isNotNull() & F.col("_v").isNotNull()).select(
        "node_id",
        "slot",
        F.timestamp_seconds("slot").alias("slot_ts"),
        F.col("_s.r").alias("speed"),
        F.col("_v.r").alias("volume"),
        F.col("_s.k").alias("s_key"),
        F.col("_v.k").alias("v_key"),
        "n_speed",
        "n_volume",
    )


def with_taken(firsts: DataFrame) -> DataFrame:
    """Add ``avail`` (when the slot's first pair became available), ``taken`` and
    ``next_taken_avail`` (availability of the node's next taken pair)."""
    df = firsts.withColumn("avail", F.greatest("s_key", "v_key"))
    w = Window.partitionBy("node_id").orderBy("avail")
    prior_max = F.max("slot").over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("taken", prior_max.isNull() | (F.col("slot") > prior_max))
    # Among taken pairs, slots rise with availability, so the next taken pair is the
    # first later row whose slot exceeds this one's; min over later taken rows.  They come
    # first in descending order, so each row adds to the minimum instead of starting anew.
    later = Window.partitionBy("node_id").orderBy(F.desc("avail")).rowsBetween(Window.unboundedPreceding, -1)
    nxt = F.min(F.when(F.col("taken"), F.col("avail"))).over(later)
    return df.withColumn("next_taken_avail", nxt)


def all_pairs(speed: DataFrame, volume: DataFrame) -> DataFrame:
    """Every (speed message, volume message) pair of equal node and slot, repeats
    multiplying: node_id, slot, slot_ts, speed, volume, s_key, v_key, avail."""
    s = speed.select("node_id", "slot", "slot_ts", F.col("reading").alias("speed"), F.col("key").alias("s_key"))
    v = volume.select("node_id", "slot", F.col("reading").alias("volume"), F.col("key").alias("v_key"))
    return s.join(v, ["node_id", "slot"], "inner").withColumn("avail", F.greatest("s_key", "v_key"))


def skipped_pairs(pairs: DataFrame, taken_info: DataFrame) -> DataFrame:
    """Pairs the feature state ignores, with reason repeat (slot equals the node's
    last taken slot) or late (slot before it).

    ``taken_info`` is :func:`with_taken` output; the join is on (node_id, slot), so a
    hot sensor's repeats spread over its slots.
    """
    info = taken_info.select(
        "node_id", "slot", F.col("s_key").alias("_s1"), F.col("v_key").alias("_v1"), "taken", "next_taken_avail"
    )
    j = pairs.join(info, ["node_id", "slot"], "inner")
    is_taken_pair = F.col("taken") & (F.col("s_key") == F.col("_s1")) & (F.col("v_key") == F.col("_v1"))
    repeat = F.col("taken") & (F.col("next_taken_avail").isNull() | (F.col("avail") < F.col("next_taken_avail")))
    return j.where(~is_taken_pair).select(
        "node_id",
        F.col("slot_ts").alias("event_ts"),
        "speed",
        "volume",
        F.when(repeat, F.lit("repeat")).otherwise(F.lit("late")).alias("reason"),
    )
