"""The streaming forecaster, built from the same column expressions as the batch jobs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.time import day_of_week_utc, hour_of_day_utc
from sensorcast.operators.encode import encode_forecasts
from sensorcast.operators.pairing import slotted_messages
from sensorcast.operators.ridge import RidgeModel
from sensorcast.plans.messages import STREAM_FEATURE_COLUMNS, score_stream_rows
from sensorcast.sources.static import static_attributes
from sensorcast.spec import DEFAULT_SPEC, FeatureSpec
from sensorcast.streaming.sources import ARRIVAL_DELAY
from sensorcast.streaming.state import MESSAGE, NO_NODE, STATE_OUTPUT, STATE_SCHEMA, NodeFeatures, node_state_function

_MESSAGES_AT_ONCE = 1 << 18
#: Slots whose messages are paired together.
_STRETCH = 12
#: Stretches of a node that reach its state together; a sensor in a resend loop has several tasks.
_STRETCHES_AT_ONCE = 6


def decode_stream(raw: DataFrame, measure: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Decodable messages of one measure with their slot; bad messages are dropped
    and the query keeps running.  Output: node_id, slot, slot_ts, event_ts,
    reading, key (arrival order), rank."""
    return slotted_messages(raw, measure, spec)


def _in_chunks(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.Table]:
    """The rows as tables of about ``n``, each in one piece."""
    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= n:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _by_place(messages: DataFrame, seconds: int) -> DataFrame:
    """The messages with those of a node and so many seconds in one task, so that they can be packed
    however many other nodes report in between."""
    return messages.repartition("node_id", F.floor(F.col("slot") / seconds))


def _stretches(messages: DataFrame, reading: str, step_seconds: int) -> DataFrame:
    """node_id, stretch and ``reading``: for each of the slots of a stretch, the readings of messages
    that lie close together."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_chunks(batches, _MESSAGES_AT_ONCE):
            node, step, value = rows.column("node_id").to_numpy(), rows.column("slot").to_numpy() // step_seconds, rows.column("reading").to_numpy()
            order = np.lexsort([step, node])
            node, step, value = node[order], step[order], value[order]
            stretch = step // _STRETCH
            new = (np.diff(node, prepend=-1 - node[0]) != 0) | (np.diff(stretch, prepend=-1 - stretch[0]) != 0)
            n = int(new.sum())
            held = np.bincount((np.cumsum(new) - 1) * _STRETCH + step % _STRETCH, minlength=n * _STRETCH)
            by_slot = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(held)), "int32"), pa.array(value, from_pandas=True))
            readings = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * _STRETCH, "int32"), by_slot)
            yield pa.RecordBatch.from_arrays([pa.array(node[new]), pa.array(stretch[new]), readings], ["node_id", "stretch", reading])

    return messages.select("node_id", "slot", "reading").mapInArrow(pack, f"node_id long, stretch long, {reading} array<array<double>>")


def align_stream(speed: DataFrame, volume: DataFrame, watermark: str | None = None, step_seconds: int = DEFAULT_SPEC.step_seconds) -> DataFrame:
    """Pair speed and volume messages of equal node and slot (repeats multiply).

    Without ``watermark`` join state is kept forever, so a message pairs however late
    it arrives; with one (e.g. "1 hour") state older than the watermark on the slot is
    dropped, a stretch of slots at a time.  Output: node_id, slot, event_ts (slot start), speed, volume.

    The join state has one row for the messages of a node and stretch that a micro-batch brings,
    as it takes far longer to keep and look up each message by itself.
    """
    seconds = _STRETCH * step_seconds
    s, v = (_stretches(_by_place(m.select("node_id", "slot", "reading"), seconds), c, step_seconds) for m, c in ((speed, "speed"), (volume, "volume")))
    v = v.withColumnsRenamed({"node_id": "v_node", "stretch": "v_stretch"})
    s = s.withColumn("end", F.timestamp_seconds((F.col("stretch") + 1) * seconds))
    v = v.withColumn("v_end", F.timestamp_seconds((F.col("v_stretch") + 1) * seconds))
    if watermark:  # counted from the end of a stretch, so no slot is dropped too early
        s = s.withWatermark("end", f"{watermark} {seconds} seconds")
        v = v.withWatermark("v_end", f"{watermark} {seconds} seconds")
    j = s.join(v, (F.col("node_id") == F.col("v_node")) & (F.col("end") == F.col("v_end")), "inner")
    slots = j.select("node_id", "stretch", F.posexplode(F.arrays_zip("speed", "volume")).alias("at", "both"))
    slot = (F.col("stretch") * _STRETCH + F.col("at")) * step_seconds
    speeds = slots.select("node_id", slot.alias("slot"), F.explode("both.speed").alias("speed"), F.col("both.volume").alias("volumes"))
    return speeds.select("node_id", "slot", F.timestamp_seconds("slot").alias("event_ts"), "speed", F.explode("volumes").alias("volume"))


def enrich(pairs: DataFrame, static: DataFrame) -> DataFrame:
    """Left-join static attributes (unknown nodes keep nulls) and add UTC calendar fields."""
    return pairs.join(static, "node_id", "left").withColumns(
        {"hour_of_day": hour_of_day_utc("event_ts"), "day_of_week": day_of_week_utc("event_ts")}
    )


def node_features(pairs: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-node lag and trailing-mean features of paired readings, in slot order within each
    micro-batch and without skipping any.

    Output: node_id, event_ts, speed, volume, lag1_speed, lag6_speed, rolling_mean_1h_speed.
    """
    out = (
        pairs.select("node_id", "slot", "speed", "volume")
        .groupBy("node_id")
        .applyInPandasWithState(node_state_function(spec), STATE_OUTPUT, STATE_SCHEMA, "append", "NoTimeout")
    )
    return _finish_features(out)


def _finish_features(out: DataFrame) -> DataFrame:
    nan_null = {
        c: F.nanvl(F.col(c), F.lit(None).cast("double"))
        for c in ("lag1_speed", "lag6_speed", "rolling_mean_1h_speed", "speed", "volume")
    }
    return out.withColumns(nan_null).select(
        "node_id", F.timestamp_seconds("slot").alias("event_ts"), "speed", "volume", "lag1_speed", "lag6_speed",
        "rolling_mean_1h_speed",
    )


def _first_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first message for each node and slot among those that lie close together."""

    for rows in _in_chunks(batches, _MESSAGES_AT_ONCE):
        order = np.lexsort([rows.column(c).to_numpy() for c in ("a_off", "a_part", "a_us", "slot", "node_id")])
        new = [np.diff(now := rows.column(c).to_numpy()[order], prepend=-1 - now[0]) != 0 for c in ("node_id", "slot")]
        yield from rows.take(pa.array(order[new[0] | new[1]])).to_batches()


def _by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first messages as one row per node, packed as :data:`MESSAGE`, with its last arrival."""
    for batch in _first_messages(batches):
        nodes = batch.column("node_id").to_numpy()
        messages = np.empty(len(nodes), MESSAGE)
        for name in MESSAGE.names:
            messages[name] = batch.column(name).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(nodes, prepend=-1 - nodes[0]))
        ends = (np.append(starts, len(nodes)) * MESSAGE.itemsize).astype("int32")
        packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(messages)])
        yield pa.RecordBatch.from_arrays([pa.array(nodes[starts]), pa.array(np.maximum.reduceat(messages["a_us"], starts)), packed], ["node_id", "last_us", "messages"])


def _packed(messages: DataFrame, seconds: int) -> DataFrame:
    """node_id, arrival of the last one and messages: a row for those of a node and so many seconds at most."""
    rows = _by_place(messages, seconds).mapInArrow(_by_node, "node_id long, last_us long, messages binary")
    return rows.select("node_id", F.timestamp_micros("last_us").alias("arrival"), "messages")


def message_features(
    speed: DataFrame,
    volume: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    ends: DataFrame | None = None,
    arrival_delay: str = ARRIVAL_DELAY,
    keep_unpaired: int | None = None,
) -> DataFrame:
    """Per-node features straight from the two decoded message streams.

    A message counts once both topics hold one that arrived ``arrival_delay`` later, so the
    rows don't depend on how the topics are cut into micro-batches.  ``ends`` is a stream of
    times (column ``timestamp``) up to which both topics are known to be complete; it lets the
    last messages of an archived log count.  See :class:`NodeFeatures` for the rest.

    The messages of a node and some hours meet in one task first.  There repeated ones are reduced,
    so a sensor stuck in a resend loop sends one message per slot to its state, and the rest is packed
    into one row, as the state keeps it.  Streams of these rows need the RocksDB state store; see
    :func:`sensorcast.session.rocksdb_state`.
    """
    def timed(df: DataFrame) -> DataFrame:
        key = F.col("key")
        rows = df.select(
            "node_id", "slot", "rank", "reading", F.unix_micros(key["arrival"]).alias("a_us"), key["partition"].alias("a_part"), key["offset"].alias("a_off")
        )
        rows = _packed(rows, _STRETCHES_AT_ONCE * _STRETCH * spec.step_seconds)
        if ends is not None:
            rows = rows.union(ends.selectExpr(f"{NO_NODE}L", "timestamp", "X''"))
        return rows.withWatermark("arrival", arrival_delay)

    both = timed(speed).unionByName(timed(volume))
    return _finish_features(both.groupBy("node_id").transformWithStateInPandas(NodeFeatures(spec, keep_unpaired), STATE_OUTPUT, "Append", "EventTime"))


def stream_features(pairs: DataFrame, static: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """:func:`node_features` in the 13-column stream shape (attributes joined after the state)."""
    return enrich(node_features(pairs, spec), static).select(*STREAM_FEATURE_COLUMNS)


def message_stream_features(speed: DataFrame, volume: DataFrame, static: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, **options) -> DataFrame:
    """:func:`message_features` in the 13-column stream shape; it takes the ``options``."""
    return enrich(message_features(speed, volume, spec, **options), static).select(*STREAM_FEATURE_COLUMNS)


def held_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The per-node state that a :func:`message_features` stream left in its checkpoint: node_id,
    last_slot, last_speeds (newest first, at most ``window``).  Nodes without a taken pair are
    left out."""
    state = spark.read.format("statestore").option("stateVarName", "held").load(checkpoint)
    return state.select(
        F.col("key.node_id").alias("node_id"),
        F.timestamp_seconds(F.col("value.last_slot")).alias("last_slot"),
        F.transform("value.speeds", lambda v: F.nanvl(v, F.lit(None).cast("double"))).alias("last_speeds"),
    )


@dataclass(frozen=True)
class StreamInputs:
    """The two raw message streams, the static table path and, for archived logs, the stream
    of times up to which they are complete."""

    speed: DataFrame
    volume: DataFrame
    static_path: str
    ends: DataFrame | None = None


def forecast_stream(spark: SparkSession, inputs: StreamInputs, model: RidgeModel, spec: FeatureSpec = DEFAULT_SPEC, keep_unpaired: int | None = None) -> DataFrame:
    """node_id, ts_now, ts_plus_5m, pred_speed_5m for every feature row of the stream."""
    speed, volume = decode_stream(inputs.speed, "speed", spec), decode_stream(inputs.volume, "volume", spec)
    static = static_attributes(spark, inputs.static_path)
    features = message_stream_features(speed, volume, static, spec, ends=inputs.ends, keep_unpaired=keep_unpaired)
    return score_stream_rows(features, model, spec.step_seconds)


def encoded_forecast_stream(spark: SparkSession, inputs: StreamInputs, model: RidgeModel, spec: FeatureSpec = DEFAULT_SPEC, keep_unpaired: int | None = None) -> DataFrame:
    """The forecast stream as (key, value) messages for the output topic."""
    return encode_forecasts(forecast_stream(spark, inputs, model, spec, keep_unpaired))


__all__ = [
    "held_state",
    "message_features",
    "message_stream_features",
    "StreamInputs",
    "align_stream",
    "decode_stream",
    "encoded_forecast_stream",
    "enrich",
    "forecast_stream",
    "node_features",
    "stream_features",
]
