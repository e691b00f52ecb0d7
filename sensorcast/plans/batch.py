"""Batch forecaster over the wide speed and volume history.

Plan shape (one exchange on the readings):

    wide scans -> step de-duplication (tiny aggregate) -> join on time while wide
    -> unpivot -> join static attributes (broadcast by size, else shuffled on node_id)
    -> one node window: lags, trailing mean, labels for six horizons, latest flag
    -> (a) moments per task, merged per horizon -> six ridge models on the driver
    -> (b) latest row per node scored with all six models (projection only)

Nothing is cached: (b) reads the history again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.operators.align import wide_to_long
from sensorcast.operators.features import add_calendar, feature_rows, select_feature_columns, sequence_frame
from sensorcast.operators.labels import complete, is_train, labelled_rows
from sensorcast.operators.ridge import RidgeModel, fit_horizon_models, horizon_prediction
from sensorcast.sources.static import static_attributes
from sensorcast.sources.wide import scan_wide
from sensorcast.spec import DEFAULT_SPEC, FeatureSpec


def _null_double():
    return F.lit(None).cast("double")


def zero_filled(readings: DataFrame) -> DataFrame:
    """Null (or NaN) speed and volume as 0.0 (zero-fill null handling)."""
    return readings.withColumns(
        {c: F.coalesce(F.nanvl(F.col(c), _null_double()), F.lit(0.0)) for c in ("speed", "volume")}
    )


@dataclass
class Forecaster:
    """Features, models and forecasts derived from one set of feature rows.

    ``frame`` holds every reading of the nodes with static attributes, with
    sequence features, ``label_<h>`` columns and ``is_latest``; feature rows are
    those with ``n_earlier >= spec.window``.
    """

    spark: SparkSession
    frame: DataFrame
    spec: FeatureSpec = DEFAULT_SPEC
    _models: dict[int, RidgeModel] | None = field(default=None, repr=False)

    # ---- features and labels -------------------------------------------------
    def features(self) -> DataFrame:
        """The 13-column feature table."""
        return select_feature_columns(feature_rows(self.frame, self.spec))

    def feature_rows_with_labels(self) -> DataFrame:
        return feature_rows(self.frame, self.spec)

    def training_rows(self) -> DataFrame:
        """(node_id, ts_long, horizon, label, is_train, complete) plus the features."""
        return labelled_rows(self.feature_rows_with_labels(), self.spec)

    def latest(self) -> DataFrame:
        """Each node's latest feature row (13 columns)."""
        return select_feature_columns(self.feature_rows_with_labels().where(F.col("is_latest")))

    # ---- models ---------------------------------------------------------------
    def models(self) -> dict[int, RidgeModel]:
        """Six ridge models fitted on complete, labelled rows of the training split."""
        if self._models is None:
            train = self.feature_rows_with_labels().where(complete() & is_train(self.spec))
            self._models = fit_horizon_models(train, self.spec)
        return self._models

    def scored(self, rows: DataFrame) -> DataFrame:
        models = self.models()
        return rows.select(
            "node_id", "ts_long", *[models[h].prediction().alias(self.spec.pred_column(h)) for h in self.spec.horizons]
        )

    def forecast(self) -> DataFrame:
        """One row per node from its latest feature row: node_id, ts_long, pred_5..pred_30."""
        return self.scored(self.latest())

    def backfill(self) -> DataFrame:
        """Every feature row scored with all horizon models."""
        return self.scored(self.features())

    # ---- evaluation on the holdout ---------------------------------------------
    def holdout_predictions(self) -> DataFrame:
        models = self.models()
        rows = self.training_rows().where(F.col("complete") & ~F.col("is_train"))
        return rows.select("node_id", "ts_long", "horizon", "label", horizon_prediction(models).alias("prediction"))

    def holdout_metrics(self) -> DataFrame:
        """Per horizon: n_test, rmse, mae, r2 on the 20% holdout."""
        p = self.holdout_predictions()
        err = F.col("prediction") - F.col("label")
        agg = p.groupBy("horizon").agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.abs(err)).alias("mae"),
            F.sum(err * err).alias("_sse"),
            (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"),
        )
        horizons = self.spark.createDataFrame([(h,) for h in self.spec.horizons], "horizon int")
        return horizons.join(agg, "horizon", "left").select(
            "horizon",
            F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"),
            "rmse",
            "mae",
            (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
        )

    def holdout_skill(self) -> DataFrame:
        """Per horizon: model RMSE against the persistence forecast (speed now) on the
        same holdout rows, and skill = 1 - rmse / rmse_persistence."""
        models = self.models()
        rows = self.training_rows().where(F.col("complete") & ~F.col("is_train"))
        err = horizon_prediction(models) - F.col("label")
        naive = F.col("speed") - F.col("label")
        agg = rows.groupBy("horizon").agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.sqrt(F.avg(naive * naive)).alias("rmse_persistence"),
        )
        return agg.select(
            "horizon", "n_test", "rmse", "rmse_persistence",
            (F.lit(1.0) - F.try_divide(F.col("rmse"), F.col("rmse_persistence"))).alias("skill"),
        )

    def node_holdout_errors(self) -> DataFrame:
        """Per node and horizon: n_test, rmse, mae, bias on the holdout."""
        p = self.holdout_predictions()
        err = F.col("prediction") - F.col("label")
        return p.groupBy("node_id", "horizon").agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.abs(err)).alias("mae"),
            F.avg(err).alias("bias"),
        )


def wide_readings(
    spark: SparkSession, speed_path: str, volume_path: str, dedupe: bool = True
) -> DataFrame:
    """Aligned readings (timestamp, node_id, speed, volume) of every speed node."""
    return wide_to_long(spark, scan_wide(spark, speed_path), scan_wide(spark, volume_path), dedupe=dedupe)


def enriched_readings(
    spark: SparkSession,
    speed_path: str,
    volume_path: str,
    static_path: str,
    zero_fill: bool = False,
) -> DataFrame:
    """Readings of nodes with a static row, with attributes and UTC calendar fields."""
    readings = wide_readings(spark, speed_path, volume_path)
    if zero_fill:
        readings = zero_filled(readings)
    joined = readings.join(static_attributes(spark, static_path, zero_fill=zero_fill), "node_id", "inner")
    return add_calendar(joined, "timestamp")


def wide_forecaster(
    spark: SparkSession,
    speed_path: str,
    volume_path: str,
    static_path: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    zero_fill: bool = False,
) -> Forecaster:
    """Forecaster over the wide history tables."""
    enriched = enriched_readings(spark, speed_path, volume_path, static_path, zero_fill=zero_fill)
    frame = sequence_frame(enriched, spec, with_labels=True, with_latest=True)
    return Forecaster(spark, frame, spec)


def feature_table(
    spark: SparkSession, speed_path: str, volume_path: str, static_path: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per-node, per-step feature table from the wide history (13 columns)."""
    enriched = enriched_readings(spark, speed_path, volume_path, static_path)
    return select_feature_columns(feature_rows(sequence_frame(enriched, spec), spec))


def forecast_lines(forecast: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """node_id and the text line: six predictions joined by commas, null as empty."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in spec.pred_columns]
    return forecast.select("node_id", F.concat_ws(",", *fields).alias("line"))


def write_forecast_text(forecast: DataFrame, path: str, spec: FeatureSpec = DEFAULT_SPEC) -> None:
    """Overwrite ``path`` with one headerless text file, lines in node_id order.

    A single file needs a single writer; the sort runs in that task too.
    """
    (
        forecast_lines(forecast, spec)
        .repartition(1)
        .sortWithinPartitions("node_id")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )


def read_forecast_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def run_batch_forecast(
    spark: SparkSession,
    speed_path: str,
    volume_path: str,
    static_path: str,
    model_path: str,
    forecast_path: str,
    rows_path: str,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The batch job: fit six models, save the first horizon's model, and write the forecast as
    a table to ``rows_path`` and from there as a text file, all overwriting; return the table."""
    fc = wide_forecaster(spark, speed_path, volume_path, static_path, spec)
    models = fc.models()
    models[spec.horizons[0]].save(spark, model_path)
    forecast = fc.forecast()
    forecast.write.mode("overwrite").parquet(rows_path)
    written = spark.read.schema(forecast.schema).parquet(rows_path)
    write_forecast_text(written, forecast_path, spec)
    return written


__all__ = [
    "Forecaster",
    "enriched_readings",
    "feature_table",
    "forecast_lines",
    "read_forecast_text",
    "run_batch_forecast",
    "wide_forecaster",
    "wide_readings",
    "write_forecast_text",
    "zero_filled",
]
