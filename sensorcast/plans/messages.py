"""Jobs over archived speed and volume message logs.

* Backfill the feature table from the logs (earliest message per node, slot and
  measure gives the value) and train / forecast from it.
* Reproduce, in one batch pass, what the streaming forecaster produces: the same
  pairing, availability order, skip rule, warm-up and model.  The streaming job and
  this backfill share every column expression; only the per-node state differs in
  form (a window here, a state function on the stream).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.functions.time import day_of_week_utc, hour_of_day_utc
from sensorcast.operators.features import add_calendar, sequence_frame
from sensorcast.operators.pairing import all_pairs, first_messages, skipped_pairs, slotted_messages, with_taken
from sensorcast.operators.ridge import RidgeModel
from sensorcast.plans.batch import Forecaster
from sensorcast.sources.messages import read_log
from sensorcast.sources.static import static_attributes
from sensorcast.spec import DEFAULT_SPEC, FeatureSpec

STREAM_FEATURE_COLUMNS = (
    "node_id",
    "event_ts",
    "speed",
    "volume",
    "lag1_speed",
    "lag6_speed",
    "rolling_mean_1h_speed",
    "speed_limit",
    "length",
    "num_segments",
    "region_id",
    "hour_of_day",
    "day_of_week",
)


def score_stream_rows(features: DataFrame, model: RidgeModel, step_seconds: int = 300) -> DataFrame:
    """node_id, ts_now, ts_plus_5m, pred_speed_5m from stream-shaped feature rows."""
    return features.select(
        "node_id",
        F.col("event_ts").alias("ts_now"),
        (F.col("event_ts") + F.make_dt_interval(secs=F.lit(step_seconds))).alias("ts_plus_5m"),
        model.prediction().alias("pred_speed_5m"),
    )


@dataclass
class MessageLogs:
    """Both message logs and the static table, with the derived tables cached lazily."""

    spark: SparkSession
    speed_path: str
    volume_path: str
    static_path: str
    spec: FeatureSpec = DEFAULT_SPEC
    _firsts: DataFrame | None = field(default=None, repr=False)
    _logs: dict = field(default_factory=dict, repr=False)

    def _log(self, path: str) -> DataFrame:
        # One scan per log (file listing, schema) however often the log is used.
        if path not in self._logs:
            self._logs[path] = read_log(self.spark, path)
        return self._logs[path]

    def speed(self) -> DataFrame:
        return slotted_messages(self._log(self.speed_path), "speed", self.spec)

    def volume(self) -> DataFrame:
        return slotted_messages(self._log(self.volume_path), "volume", self.spec)

    def firsts(self) -> DataFrame:
        """One row per (node, slot) with both measures; see ``first_messages``."""
        if self._firsts is None:
            self._firsts = first_messages(self.speed(), self.volume())
        return self._firsts

    # ---- feature table from the logs --------------------------------------------
    def readings(self) -> DataFrame:
        """(timestamp = slot start, node_id, speed, volume) per node and slot."""
        return self.firsts().select(F.col("slot_ts").alias("timestamp"), "node_id", "speed", "volume")

    def forecaster(self) -> Forecaster:
        enriched = add_calendar(
            self.readings().join(static_attributes(self.spark, self.static_path), "node_id", "inner"), "timestamp"
        )
        return Forecaster(self.spark, sequence_frame(enriched, self.spec, with_labels=True, with_latest=True), self.spec)

    # ---- the streaming feature state, in batch ------------------------------------
    def taken_info(self) -> DataFrame:
        return with_taken(self.firsts())

    def taken_pairs(self) -> DataFrame:
        """Pairs the per-node state takes: node_id, slot, event_ts, speed, volume."""
        return (
            self.taken_info()
            .where("taken")
            .select("node_id", "slot", F.col("slot_ts").alias("event_ts"), "speed", "volume")
        )

    def stream_features(self) -> DataFrame:
        """Feature rows the stream emits: taken pairs after a node's first 12, with
        lags over taken pairs and static attributes left-joined (nulls kept)."""
        taken = self.taken_pairs().withColumnRenamed("slot", "ts_long")
        enriched = taken.join(static_attributes(self.spark, self.static_path), "node_id", "left")
        enriched = enriched.withColumns(
            {"hour_of_day": hour_of_day_utc("event_ts"), "day_of_week": day_of_week_utc("event_ts")}
        )
        frame = sequence_frame(enriched, self.spec)
        return frame.where(F.col("n_earlier") >= self.spec.window).select(*STREAM_FEATURE_COLUMNS)

    def skipped_pairs(self) -> DataFrame:
        """Pairs the stream state skips.  The first pair of each (node, slot) is taken
        from the pair join itself (earliest speed and volume message), so both logs are
        decoded and shuffled once; the join output is already partitioned and sorted on
        (node_id, slot), so the reduction needs no further exchange or sort."""
        pairs = all_pairs(self.speed(), self.volume())
        firsts = pairs.groupBy("node_id", "slot").agg(F.min("s_key").alias("s_key"), F.min("v_key").alias("v_key"))
        return skipped_pairs(pairs, with_taken(firsts))

    def node_state(self) -> DataFrame:
        """Per node: last taken slot and up to 12 latest taken speeds, newest first."""
        w = Window.partitionBy("node_id").orderBy(F.col("slot").desc())
        recent = self.taken_pairs().withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= self.spec.window)
        agg = recent.groupBy("node_id").agg(
            F.max("event_ts").alias("last_slot"),
            F.sort_array(F.collect_list(F.struct(F.col("slot"), F.col("speed"))), asc=False).alias("_hist"),
        )
        return agg.select("node_id", "last_slot", F.transform("_hist", lambda e: e["speed"]).alias("last_speeds"))

    def forecast_rows(self, model: RidgeModel) -> DataFrame:
        """What the streaming forecaster publishes, as rows."""
        return score_stream_rows(self.stream_features(), model, self.spec.step_seconds)

    def live_forecast_errors(self, model: RidgeModel) -> DataFrame:
        """Each forecast against the speed the node reported for the target slot."""
        fc = self.forecast_rows(model)
        actual = self.taken_pairs().select(
            "node_id", F.col("event_ts").alias("ts_plus_5m"), F.col("speed").alias("actual")
        )
        return (
            fc.join(actual, ["node_id", "ts_plus_5m"], "inner")
            .where(F.col("pred_speed_5m").isNotNull() & F.col("actual").isNotNull())
            .select(
                "node_id", "ts_now", "pred_speed_5m", "actual", (F.col("pred_speed_5m") - F.col("actual")).alias("error")
            )
        )


def forecast_drift(errors: DataFrame, hours: int = 6) -> DataFrame:
    """How each node's recent forecasts compare with those of the same hours a day before.

    ``errors`` are rows of :meth:`MessageLogs.live_forecast_errors`.  For each of them: n and mae
    over the node's rows of the last ``hours``, itself included, n_before and mae_before over
    those exactly one day earlier, and drift = mae / mae_before.  The windows go by time, so after
    a gap they hold fewer rows.
    """
    seconds, day = hours * 3600, 24 * 3600
    by_time = Window.partitionBy("node_id").orderBy(F.unix_seconds("ts_now"))
    now, before = by_time.rangeBetween(1 - seconds, 0), by_time.rangeBetween(1 - seconds - day, -day)
    size = F.abs("error")
    return errors.select(
        "node_id", "ts_now",
        F.count(size).over(now).alias("n"), F.avg(size).over(now).alias("mae"),
        F.count(size).over(before).alias("n_before"), F.avg(size).over(before).alias("mae_before"),
    ).withColumn("drift", F.try_divide("mae", "mae_before"))


__all__ = ["MessageLogs", "STREAM_FEATURE_COLUMNS", "forecast_drift", "score_stream_rows"]
