"""Ready-to-run jobs over a data folder (see :mod:`sensorcast.tables`).

Each function takes ``(spark, data_dir)`` and returns a DataFrame; jobs that must
write (model folder, forecast file, stream checkpoints) write under a fresh run
folder inside the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.text import parse_node_id
from sensorcast.functions.time import parse_event_time, slot_start
from sensorcast.operators import quality
from sensorcast.operators.align import wide_align as _wide_align
from sensorcast.operators.align import wide_to_long as _wide_to_long
from sensorcast.operators.encode import encode_forecasts as _encode_forecasts
from sensorcast.operators.encode import encode_wide, first_messages_of, send_history
from sensorcast.operators.features import add_calendar, reading_gaps as _reading_gaps, sequence_frame
from sensorcast.operators.labels import horizon_labels as _horizon_labels
from sensorcast.operators.labels import complete, is_train
from sensorcast.operators.jams import traffic_jams as _traffic_jams
from sensorcast.operators.model_store import ModelStore
from sensorcast.operators.ridge import RidgeModel, weights_frame
from sensorcast.plans.batch import (
    Forecaster,
    enriched_readings,
    forecast_lines,
    run_batch_forecast,
    wide_forecaster,
    wide_readings,
    write_forecast_text,
)
from sensorcast.plans.messages import MessageLogs, score_stream_rows
from sensorcast.plans.messages import forecast_drift as _forecast_drift
from sensorcast.plans.archive import add_entries, archived_readings, first_entries, history_entries, message_entries, start_table
from sensorcast.plans.refresh import penalty_search as _penalty_search
from sensorcast.plans.refresh import refresh_models, whole_series
from sensorcast.session import run_folder
from sensorcast.sources.messages import decode, parsed_payloads, quarantine, read_log
from sensorcast.sources.static import static_attributes, static_row_ids as _static_row_ids
from sensorcast.sources.wide import duplicate_steps, node_id_from_column, scan_wide, wide_columns
from sensorcast.spec import DEFAULT_SPEC, FEATURES, STATIC_ATTRIBUTES
from sensorcast.tables import Tables


#: Messages whose slots one task keeps in memory.
MESSAGES_A_TASK = 1 << 18


def _forecaster(spark: SparkSession, data_dir: str, zero_fill: bool = False) -> Forecaster:
    t = Tables.under(data_dir)
    return wide_forecaster(spark, t.speed_wide, t.volume_wide, t.node_static, DEFAULT_SPEC, zero_fill=zero_fill)


def _logs(spark: SparkSession, data_dir: str) -> MessageLogs:
    t = Tables.under(data_dir)
    return MessageLogs(spark, t.speed_msgs, t.volume_msgs, t.node_static, DEFAULT_SPEC)


def _saved_model(spark: SparkSession, data_dir: str) -> RidgeModel:
    """Fit on the wide history, save the 5-minute model, and load it back once."""
    path = run_folder(spark, "model") + "/forecast_5m"
    _forecaster(spark, data_dir).models()[DEFAULT_SPEC.horizons[0]].save(spark, path)
    return RidgeModel.load(spark, path)


def _both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.under(data_dir)
    return read_log(spark, t.speed_msgs).unionByName(read_log(spark, t.volume_msgs))


# ---- wide history: scans, reshaping, features --------------------------------------
def wide_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of speed_wide with their parsed node id and position."""
    return wide_columns(spark, scan_wide(spark, Tables.under(data_dir).speed_wide))


def wide_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """speed_wide and volume_wide joined on time, columns suffixed by measure."""
    t = Tables.under(data_dir)
    return _wide_align(spark, scan_wide(spark, t.speed_wide), scan_wide(spark, t.volume_wide))


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per aligned row and speed node, repeated rows kept."""
    t = Tables.under(data_dir)
    return _wide_to_long(spark, scan_wide(spark, t.speed_wide), scan_wide(spark, t.volume_wide), dedupe=False)


def static_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The static table numbered by position."""
    return _static_row_ids(spark, Tables.under(data_dir).node_static)


def enrich_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long readings with static attributes and UTC calendar fields (event shape)."""
    t = Tables.under(data_dir)
    readings = _wide_to_long(spark, scan_wide(spark, t.speed_wide), scan_wide(spark, t.volume_wide), dedupe=False)
    df = add_calendar(readings.join(static_attributes(spark, t.node_static), "node_id", "inner"), "timestamp")
    return df.select(
        "node_id", F.col("timestamp").alias("event_ts"), "speed", "volume", *STATIC_ATTRIBUTES, "hour_of_day", "day_of_week"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds, hour and day of week (UTC) of each distinct speed_wide time."""
    table = scan_wide(spark, Tables.under(data_dir).speed_wide)
    times = None
    for g in table.groups:
        part = table.read(spark, g).select("timestamp")
        times = part if times is None else times.unionByName(part)
    return add_calendar(times.distinct(), "timestamp").select("timestamp", "ts_long", "hour_of_day", "day_of_week")


def _all_speed_node_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.under(data_dir)
    readings = add_calendar(wide_readings(spark, t.speed_wide, t.volume_wide), "timestamp")
    return sequence_frame(readings, DEFAULT_SPEC)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed one and six readings earlier, for every speed node."""
    return _all_speed_node_frame(spark, data_dir).select("node_id", "ts_long", "lag1_speed", "lag6_speed")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the 12 previous speeds (null unless all 12 exist and are non-null)."""
    return _all_speed_node_frame(spark, data_dir).select("node_id", "ts_long", "rolling_mean_1h_speed")


def warmup_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of static nodes with at least 12 earlier readings."""
    t = Tables.under(data_dir)
    frame = sequence_frame(enriched_readings(spark, t.speed_wide, t.volume_wide, t.node_static), DEFAULT_SPEC)
    return frame.where(F.col("n_earlier") >= DEFAULT_SPEC.window).select("node_id", "ts_long", "n_earlier")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13-column feature table from the wide history."""
    return _forecaster(spark, data_dir).features()


def latest_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's latest feature row."""
    return _forecaster(spark, data_dir).latest()


def latest_node_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest speed, lags and trailing-hour mean per sensor."""
    return _forecaster(spark, data_dir).latest().select(
        "node_id", "ts_long", "speed", "lag1_speed", "lag6_speed", "rolling_mean_1h_speed"
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive aligned readings of a node more than 300 s apart."""
    t = Tables.under(data_dir)
    return _reading_gaps(wide_readings(spark, t.speed_wide, t.volume_wide), DEFAULT_SPEC)


def wide_duplicate_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated time steps in either wide table and whether the copies agree."""
    t = Tables.under(data_dir)
    return duplicate_steps(spark, scan_wide(spark, t.speed_wide), "speed_wide").unionByName(
        duplicate_steps(spark, scan_wide(spark, t.volume_wide), "volume_wide")
    )


def node_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per speed node: readings, missing values, time range, static row, feature rows."""
    t = Tables.under(data_dir)
    speed = scan_wide(spark, t.speed_wide)
    nodes = sorted({n for c, _, _ in speed.columns_in_order() if (n := node_id_from_column(c)) is not None})
    readings = _wide_to_long(spark, speed, scan_wide(spark, t.volume_wide), dedupe=True)
    known = _static_row_ids(spark, t.node_static)
    return quality.node_coverage(spark, nodes, readings, known, DEFAULT_SPEC.window)


def unknown_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors with readings but no static row, per source."""
    t = Tables.under(data_dir)
    sources = {
        "speed_wide": quality.wide_cell_counts(spark, scan_wide(spark, t.speed_wide)),
        "volume_wide": quality.wide_cell_counts(spark, scan_wide(spark, t.volume_wide)),
        "speed_msgs": quality.message_counts(decode(read_log(spark, t.speed_msgs))),
        "volume_msgs": quality.message_counts(decode(read_log(spark, t.volume_msgs))),
    }
    return quality.unknown_nodes(sources, _static_row_ids(spark, t.node_static))


# ---- labels, split, models, forecasts -----------------------------------------------
def horizon_labels(spark: SparkSession, data_dir: str, h: int = 1) -> DataFrame:
    """Feature rows labelled with the speed exactly h steps later."""
    return _horizon_labels(_forecaster(spark, data_dir).feature_rows_with_labels(), h)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled (feature row, horizon) with split and completeness flags."""
    return _forecaster(spark, data_dir).training_rows().select(
        "node_id", "ts_long", "horizon", "label", "is_train", "complete"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 split of the h = 1 labelled rows."""
    labelled = _horizon_labels(_forecaster(spark, data_dir).feature_rows_with_labels(), 1)
    return labelled.select("node_id", "ts_long", is_train(DEFAULT_SPEC).alias("is_train"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 model features as an ordered array, with a completeness flag."""
    rows = _forecaster(spark, data_dir).features()
    return rows.select(
        "node_id",
        "ts_long",
        F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"),
        complete().alias("complete"),
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and intercept of the 5-minute model."""
    m = _forecaster(spark, data_dir).models()[1]
    return spark.createDataFrame(m.weight_rows(), "feature string, weight double")


def horizon_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and intercepts of all six horizon models (72 rows)."""
    return weights_frame(spark, _forecaster(spark, data_dir).models())


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-minute model saved to a folder, loaded back, and its stored weights."""
    m = _saved_model(spark, data_dir)
    return spark.createDataFrame(m.weight_rows(), "feature string, weight double")


def score_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's latest feature row scored with the 5-minute model."""
    fc = _forecaster(spark, data_dir)
    return fc.latest().select("node_id", "ts_long", fc.models()[1].prediction().alias("prediction"))


def batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job: six models, 5-minute model saved, forecast file written, rows returned."""
    t = Tables.under(data_dir)
    run = run_folder(spark, "batch_forecast")
    return run_batch_forecast(
        spark, t.speed_wide, t.volume_wide, t.node_static, f"{run}/model_5m", f"{run}/forecast.txt", f"{run}/forecast", DEFAULT_SPEC
    )


def forecast_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six horizons' predictions in one row per node."""
    return _forecaster(spark, data_dir).forecast()


def batch_forecast_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch forecast with missing measures and attributes read as 0.0."""
    return _forecaster(spark, data_dir, zero_fill=True).forecast()


def backfill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every historical feature row scored with all six models."""
    return _forecaster(spark, data_dir).backfill()


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R2 per horizon on the 20% holdout."""
    return _forecaster(spark, data_dir).holdout_metrics()


def holdout_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE per horizon against the persistence forecast, and the skill score."""
    return _forecaster(spark, data_dir).holdout_skill()


def node_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error per node and horizon."""
    return _forecaster(spark, data_dir).node_holdout_errors()


def forecast_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast text file (overwriting) and return its lines with node ids."""
    forecast = _forecaster(spark, data_dir).forecast()
    write_forecast_text(forecast, run_folder(spark, "forecast_text") + "/forecast.txt", DEFAULT_SPEC)
    return forecast_lines(forecast, DEFAULT_SPEC)


# ---- replay encodings ------------------------------------------------------------
def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """speed_wide as keyed JSON messages, one per cell."""
    return encode_wide(spark, scan_wide(spark, Tables.under(data_dir).speed_wide)).select("key", "value")


def encode_readings_limit(spark: SparkSession, data_dir: str, n: int | None = 1000) -> DataFrame:
    """The first n messages of speed_wide (row time, then column position)."""
    messages = encode_wide(spark, scan_wide(spark, Tables.under(data_dir).speed_wide))
    return first_messages_of(messages, n).select("key", "value")


def encode_readings_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both wide tables as messages for their topics, each key's in time order."""
    t = Tables.under(data_dir)
    s = encode_wide(spark, scan_wide(spark, t.speed_wide), topic="speed")
    v = encode_wide(spark, scan_wide(spark, t.volume_wide), topic="volume")
    together = s.unionByName(v).repartition("topic", "key").sortWithinPartitions("topic", "key", "_ts")
    return together.select("topic", "key", "value")


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send both wide tables to their topics and return what the topics then hold."""
    t = Tables.under(data_dir)
    folder = run_folder(spark, "replay_history")
    send_history(spark, {"speed": t.speed_wide, "volume": t.volume_wide}, folder)
    return spark.read.parquet(folder).select("topic", "key", F.col("offset").alias("position"), "value")


# ---- message logs ---------------------------------------------------------------
def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs decoded into typed readings; undecodable messages dropped."""
    return decode(_both_logs(spark, data_dir)).withColumnRenamed("reading", "value")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the decoder drops, with the reason."""
    return quarantine(_both_logs(spark, data_dir))


def parse_event_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct message time texts of speed_msgs and the instants they parse to."""
    p = parsed_payloads(read_log(spark, Tables.under(data_dir).speed_msgs))
    texts = p.select(F.col("payload.timestamp").alias("ts_text")).where(F.col("ts_text").isNotNull()).distinct()
    return texts.select("ts_text", parse_event_time("ts_text").alias("event_ts"))


def parse_node_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct node name texts of speed_msgs and their numeric ids."""
    p = parsed_payloads(read_log(spark, Tables.under(data_dir).speed_msgs))
    texts = p.select(F.col("payload.node_id").alias("node_text")).where(F.col("node_text").isNotNull()).distinct()
    return texts.select("node_text", parse_node_id("node_text").alias("node_id"))


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded speed messages with their 5-minute slot."""
    d = decode(read_log(spark, Tables.under(data_dir).speed_msgs), keep=("partition", "offset"))
    return d.select("partition", "offset", "event_ts", slot_start("event_ts", DEFAULT_SPEC.step_seconds).alias("slot_ts"))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once with identical bytes."""
    return quality.resent_messages(_both_logs(spark, data_dir))


def slot_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node slots where one measure has several messages."""
    logs = _both_logs(spark, data_dir)
    return quality.slot_collisions(decode(logs), DEFAULT_SPEC.step_seconds, partitions=logs.count() // MESSAGES_A_TASK + 1)


def message_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table backfilled from the message logs."""
    return _logs(spark, data_dir).forecaster().features()


def message_batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six models trained and applied on the message-log feature table."""
    return _logs(spark, data_dir).forecaster().forecast()


# ---- the streaming forecaster's results, recomputed in batch ----------------------
def skipped_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired readings the stream state skips, with reason repeat or late."""
    return _logs(spark, data_dir).skipped_pairs()


def node_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's stream state after all messages: last slot and recent speeds."""
    return _logs(spark, data_dir).node_state()


def message_backfill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live period's 5-minute forecasts recomputed in one batch pass."""
    return _logs(spark, data_dir).forecast_rows(_saved_model(spark, data_dir))


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feature rows scored with the saved 5-minute model."""
    return score_stream_rows(_logs(spark, data_dir).stream_features(), _saved_model(spark, data_dir))


def encode_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live forecasts as keyed JSON messages."""
    return _encode_forecasts(message_backfill_forecast(spark, data_dir))


def live_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live forecast against the speed reported for its target slot."""
    return _logs(spark, data_dir).live_forecast_errors(_saved_model(spark, data_dir))


def forecast_drift(spark: SparkSession, data_dir: str, hours: int = 6) -> DataFrame:
    """Each node's mean absolute forecast error against that of the same hours the day before."""
    return _forecast_drift(live_forecast_errors(spark, data_dir), hours)


# ---- history and messages together -------------------------------------------------
def model_refresh(spark: SparkSession, data_dir: str, cut: dt.datetime = dt.datetime(2025, 3, 11, 6, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Fit new models on all readings before ``cut``, save them beside those of the batch
    forecast, and compare both on the readings after it."""
    store = ModelStore(spark, run_folder(spark, "models"))
    store.use(store.add(_forecaster(spark, data_dir).models()))
    return refresh_models(whole_series(spark, Tables.under(data_dir)), store, int(cut.timestamp()))[1]


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """How ridge penalties from 0.001 to 10 do on each of four days after those they were fitted on."""
    cuts = tuple(int(dt.datetime(2025, 3, day, 6, tzinfo=dt.timezone.utc).timestamp()) for day in (8, 9, 10, 11))
    return _penalty_search(whole_series(spark, Tables.under(data_dir)), (0.001, 0.01, 0.1, 1.0, 10.0), cuts)


def reading_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a table of readings split by day, add the message logs, read it."""
    t, table = Tables.under(data_dir), run_folder(spark, "reading_archive")
    start_table(spark, table)
    add_entries(history_entries(spark, t.speed_wide, "speed").unionByName(history_entries(spark, t.volume_wide, "volume")), table)
    add_entries(message_entries(read_log(spark, t.speed_msgs), "speed").unionByName(message_entries(read_log(spark, t.volume_msgs), "volume")), table)
    return archived_readings(spark, table)


def traffic_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches below half the speed limit, with gaps of up to 15 minutes, over history and
    messages."""
    t = Tables.under(data_dir)
    both = history_entries(spark, t.speed_wide, "speed").unionByName(message_entries(read_log(spark, t.speed_msgs), "speed"))
    speeds = first_entries(both).select("node_id", "ts", F.col("value").alias("speed"))
    return _traffic_jams(speeds, static_attributes(spark, t.node_static))
