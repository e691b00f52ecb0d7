"""Streaming jobs over a data folder: the message logs replayed as streams.

Each job runs its streaming query to the end of the available input
(``availableNow``) into a fresh run folder under the checkpoint folder, and returns
what the query wrote, read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorcast.operators.ridge import RidgeModel
from sensorcast.plans.batch import wide_forecaster
from sensorcast.session import run_folder
from sensorcast.sources.messages import MESSAGE_SCHEMA
from sensorcast.sources.static import static_attributes
from sensorcast.spec import DEFAULT_SPEC, STATIC_ATTRIBUTES, FeatureSpec
from sensorcast.streaming.overview import HOURS_SCHEMA, current_region_hours, follow_region_hours
from sensorcast.streaming.pipeline import (
    StreamInputs,
    align_stream,
    decode_stream,
    encoded_forecast_stream,
    enrich,
    forecast_stream,
    held_state,
    message_features,
    message_stream_features,
)
from sensorcast.streaming.pipeline import stream_features as _stream_features
from sensorcast.streaming.sinks import OUTPUT_TOPIC, console, ensure_topic_folder, publish_files, started
from sensorcast.streaming.sources import end_marks, mark_end, replay_files
from sensorcast.tables import Tables

FORECAST_ROW_SCHEMA = "node_id long, ts_now timestamp, ts_plus_5m timestamp, pred_speed_5m double"
TOPIC_SCHEMA = "topic string, key string, value string, partition int"


def replay_table(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream an archived log table, whether it is one Parquet file or a folder."""
    files = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path).inputFiles()
    is_file = len(files) == 1 and files[0].rstrip("/").endswith(table_path.rstrip("/").split("/")[-1])
    if is_file:
        folder, name = table_path.rstrip("/").rsplit("/", 1)
        return replay_files(spark, folder, file_glob=name, max_files_per_trigger=max_files_per_trigger)
    return replay_files(spark, table_path, max_files_per_trigger=max_files_per_trigger)


def run_available(stream: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Run ``stream`` over all available input into a Parquet folder; read it back."""
    run = run_folder(spark, name)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/checkpoint")
        .outputMode("append")
    )
    started(writer, {"availableNow": True}).awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{run}/out")


def archived_inputs(spark: SparkSession, t: Tables, marks: str) -> StreamInputs:
    """Both archived logs as streams, complete with their last message.  ``marks`` is a new
    folder for the times up to which they are complete."""
    mark_end(spark, marks, t.speed_msgs, t.volume_msgs)
    return StreamInputs(replay_table(spark, t.speed_msgs), replay_table(spark, t.volume_msgs), t.node_static, end_marks(spark, marks))


def _inputs(spark: SparkSession, data_dir: str) -> StreamInputs:
    return archived_inputs(spark, Tables.under(data_dir), run_folder(spark, "end_marks"))


def trained_model(spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> RidgeModel:
    """Train on the wide history, save the 5-minute model, and load it back once."""
    t = Tables.under(data_dir)
    path = run_folder(spark, "model") + "/forecast_5m"
    wide_forecaster(spark, t.speed_wide, t.volume_wide, t.node_static, spec).models()[spec.horizons[0]].save(spark, path)
    return RidgeModel.load(spark, path)


def topic_rows(spark: SparkSession, topic_folder: str) -> DataFrame:
    """Published messages of a file-backed topic: topic, key, value."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(topic_folder).select("topic", "key", "value")


def decoded_forecasts(messages: DataFrame) -> DataFrame:
    """Forecast rows parsed back from published JSON values."""
    parsed = F.from_json("value", FORECAST_ROW_SCHEMA, {"timeZone": "UTC"})
    return messages.select(parsed.alias("m")).select("m.*")


def newest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per node: its forecast with the greatest ts_now, with or without a prediction.

    Repeated, late and reordered rows change nothing, on a stream or in a table.
    """
    newest = F.max(F.struct("ts_now", "ts_plus_5m", "pred_speed_5m")).alias("newest")
    return forecasts.groupBy("node_id").agg(newest).select("node_id", "newest.*")


def follow_newest_forecasts(
    spark: SparkSession, topic_folder: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Follow a file-backed forecast topic to its present end and add each node's newest
    forecast to the Parquet table whenever it changes.

    A micro-batch that is repeated after a failure adds rows that are there already, so read
    the table with :func:`newest_forecasts`.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    newest = newest_forecasts(decoded_forecasts(reader.parquet(topic_folder)))
    return (
        newest.writeStream.foreachBatch(lambda rows, _: rows.write.mode("append").parquet(table))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


def publish_forecasts(
    spark: SparkSession,
    inputs: StreamInputs,
    model: RidgeModel,
    topic_folder: str,
    checkpoint: str,
    keep_unpaired: int | None = None,
) -> None:
    """Run the forecaster over all available messages into the topic folder,
    creating the topic (3 partitions) first when it is missing."""
    ensure_topic_folder(spark, topic_folder, partitions=3)
    q = publish_files(
        encoded_forecast_stream(spark, inputs, model, DEFAULT_SPEC, keep_unpaired),
        topic_folder,
        checkpoint,
        OUTPUT_TOPIC,
        trigger={"availableNow": True},
    )
    q.awaitTermination()


# ---- jobs -------------------------------------------------------------------------
def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keyed records of the speed topic as the decoder receives them."""
    return run_available(_inputs(spark, data_dir).speed, spark, "topic_subscribe")


def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speed stream decoded into typed readings."""
    d = decode_stream(_inputs(spark, data_dir).speed, "speed")
    return run_available(d.select("node_id", "event_ts", F.col("reading").alias("speed")), spark, "stream_decode")


def _pairs(spark: SparkSession, data_dir: str, watermark: str | None = None) -> DataFrame:
    i = _inputs(spark, data_dir)
    return align_stream(decode_stream(i.speed, "speed"), decode_stream(i.volume, "volume"), watermark)


def stream_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and volume paired per node and slot on the stream, join state kept."""
    return run_available(_pairs(spark, data_dir).select("node_id", "event_ts", "speed", "volume"), spark, "stream_align")


def stream_align_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairing with join state bounded by a one-hour watermark on the slot."""
    pairs = _pairs(spark, data_dir, watermark="1 hour").select("node_id", "event_ts", "speed", "volume")
    return run_available(pairs, spark, "stream_align_watermarked")


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired stream readings with static attributes and UTC calendar fields."""
    t = Tables.under(data_dir)
    rows = enrich(_pairs(spark, data_dir), static_attributes(spark, t.node_static)).select(
        "node_id", "event_ts", "speed", "volume", *STATIC_ATTRIBUTES, "hour_of_day", "day_of_week"
    )
    return run_available(rows, spark, "stream_enrich")


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag and trailing-hour features from per-node stream state (pairing inside the
    state, so no join state is kept)."""
    t = Tables.under(data_dir)
    i = _inputs(spark, data_dir)
    rows = message_stream_features(
        decode_stream(i.speed, "speed"), decode_stream(i.volume, "volume"), static_attributes(spark, t.node_static), ends=i.ends
    )
    return run_available(rows, spark, "stream_features")


def node_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's feature state after the stream consumed both logs, read back from
    the stream's checkpoint: last taken slot and up to 12 most recent speeds."""
    run = run_folder(spark, "node_state_snapshot")
    i = _inputs(spark, data_dir)
    features = message_features(decode_stream(i.speed, "speed"), decode_stream(i.volume, "volume"), ends=i.ends)
    writer = features.writeStream.format("noop").option("checkpointLocation", f"{run}/checkpoint")
    started(writer, {"availableNow": True}).awaitTermination()
    return held_state(spark, f"{run}/checkpoint")


def stream_features_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream features with per-batch semantics: slot order within each micro-batch,
    no skipping, join state kept forever (results depend on batch boundaries)."""
    t = Tables.under(data_dir)
    rows = _stream_features(_pairs(spark, data_dir), static_attributes(spark, t.node_static))
    return run_available(rows, spark, "stream_features_per_batch")


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming forecaster over both logs and return the published forecasts."""
    run = run_folder(spark, "stream_forecast")
    publish_forecasts(spark, _inputs(spark, data_dir), trained_model(spark, data_dir), f"{run}/topic", f"{run}/checkpoint")
    return decoded_forecasts(topic_rows(spark, f"{run}/topic"))


def forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content of the output topic after the forecaster consumed both logs."""
    run = run_folder(spark, "forecast_publish")
    publish_forecasts(spark, _inputs(spark, data_dir), trained_model(spark, data_dir), f"{run}/topic", f"{run}/checkpoint")
    return topic_rows(spark, f"{run}/topic")


def current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's newest forecast, from a table that follows the output topic."""
    run = run_folder(spark, "current_forecasts")
    publish_forecasts(spark, _inputs(spark, data_dir), trained_model(spark, data_dir), f"{run}/topic", f"{run}/checkpoint")
    follow_newest_forecasts(spark, f"{run}/topic", f"{run}/table", f"{run}/table_checkpoint").awaitTermination()
    return newest_forecasts(spark.read.schema(FORECAST_ROW_SCHEMA).parquet(f"{run}/table"))


def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print all forecasts; batch_id and rows_printed of each micro-batch."""
    stream = forecast_stream(spark, _inputs(spark, data_dir), trained_model(spark, data_dir))
    printed: dict[int, int] = {}
    console(stream, run_folder(spark, "console_sink") + "/checkpoint", {"availableNow": True}, printed).awaitTermination()
    return spark.createDataFrame(list(printed.items()), "batch_id long, rows_printed long")


def ensure_output_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the output topic, publish the forecasts to it, which finds it there, and list its
    partitions with the messages that each one holds."""
    run = run_folder(spark, "ensure_output_topic")
    created = ensure_topic_folder(spark, f"{run}/topic", partitions=3)
    publish_forecasts(spark, _inputs(spark, data_dir), trained_model(spark, data_dir), f"{run}/topic", f"{run}/checkpoint")
    held = spark.read.schema(TOPIC_SCHEMA).parquet(f"{run}/topic").groupBy("partition").agg(F.count(F.lit(1)).alias("messages"))
    partitions = spark.range(3).select(F.col("id").cast("int").alias("partition"))
    return partitions.join(held, "partition", "left").select(
        F.lit(OUTPUT_TOPIC).alias("topic"), "partition", F.lit(created).alias("created"), F.coalesce("messages", F.lit(0)).alias("messages")
    )


def region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sensors, vehicles and mean speed per region, from a table that follows both topics."""
    t, run = Tables.under(data_dir), run_folder(spark, "region_traffic")
    speed, volume = replay_table(spark, t.speed_msgs), replay_table(spark, t.volume_msgs)
    follow_region_hours(speed, volume, static_attributes(spark, t.node_static), f"{run}/overview", f"{run}/checkpoint").awaitTermination()
    return current_region_hours(spark.read.schema(HOURS_SCHEMA).parquet(f"{run}/overview/hours"))
