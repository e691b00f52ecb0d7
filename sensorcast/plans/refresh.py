"""Models renewed on history and live messages together, compared with those in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.operators.features import add_calendar, sequence_frame
from sensorcast.operators.labels import complete, is_train, labelled_rows
from sensorcast.operators.model_store import ModelStore
from sensorcast.operators.ridge import RidgeModel, fit_horizon_models, horizon_prediction, label_moments, ridge_model, squared_error
from sensorcast.plans.batch import Forecaster, wide_readings
from sensorcast.plans.messages import MessageLogs
from sensorcast.sources.static import static_attributes
from sensorcast.spec import DEFAULT_SPEC, FeatureSpec
from sensorcast.tables import Tables


def one_series(history: DataFrame, live: DataFrame) -> DataFrame:
    """Both tables of readings (timestamp, node_id, speed, volume) as one, each unique per node
    and time.  Where both have a reading, that of the history counts, null or not."""
    ranked = history.withColumn("_rank", F.lit(0)).unionByName(live.withColumn("_rank", F.lit(1)))
    # Dealt by node, the readings need no further exchange for the features.
    first = ranked.repartition("node_id").groupBy("node_id", "timestamp").agg(F.min_by(F.struct("speed", "volume"), "_rank").alias("_r"))
    return first.select("timestamp", "node_id", "_r.*")


def series_forecaster(readings: DataFrame, static: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> Forecaster:
    """Forecaster over readings (timestamp, node_id, speed, volume) of the nodes in ``static``."""
    enriched = add_calendar(readings.join(static, "node_id", "inner"), "timestamp")
    return Forecaster(readings.sparkSession, sequence_frame(enriched, spec, with_labels=True, with_latest=True), spec)


def whole_series(spark: SparkSession, t: Tables, spec: FeatureSpec = DEFAULT_SPEC) -> Forecaster:
    """Forecaster over the wide history and the message logs together."""
    live = MessageLogs(spark, t.speed_msgs, t.volume_msgs, t.node_static, spec).readings()
    return series_forecaster(one_series(wide_readings(spark, t.speed_wide, t.volume_wide), live), static_attributes(spark, t.node_static), spec)


def models_before(series: Forecaster, cut: int) -> dict[int, RidgeModel]:
    """Horizon models from training rows whose label lies before ``cut`` (epoch seconds)."""
    spec = series.spec
    known = {f"label_{h}": F.when(F.col("ts_long") + h * spec.step_seconds < cut, F.col(f"label_{h}")) for h in spec.horizons}
    rows = series.feature_rows_with_labels().where((F.col("ts_long") < cut) & complete() & is_train(spec))
    return fit_horizon_models(rows.withColumns(known), spec)


def compare_models(series: Forecaster, cut: int, current: dict[int, RidgeModel], new: dict[int, RidgeModel]) -> DataFrame:
    """horizon, n_test, rmse_current and rmse_new over all complete rows from ``cut`` on, which
    neither of the models has seen if ``current`` was fitted before."""
    spec = series.spec
    rows = labelled_rows(series.feature_rows_with_labels().where(F.col("ts_long") >= cut), spec).where("complete")
    error = lambda models: F.sqrt(F.avg(F.pow(horizon_prediction(models) - F.col("label"), 2)))
    errors = rows.groupBy("horizon").agg(F.count(F.lit(1)).alias("n_test"), error(current).alias("rmse_current"), error(new).alias("rmse_new"))
    horizons = series.spark.createDataFrame([(h,) for h in spec.horizons], "horizon int")
    return horizons.join(errors, "horizon", "left").select("horizon", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "rmse_current", "rmse_new")


def penalty_search(series: Forecaster, penalties: tuple[float, ...], cuts: tuple[int, ...]) -> DataFrame:
    """horizon, penalty, n_test, rmse and chosen: how each ridge penalty does on later days.

    For each cut (epoch seconds), models are fitted on the rows whose label lies before it and
    tested on those that lie, label included, in the 24 hours after.  The horizon's penalty with
    the least error over all cuts is chosen, of equal ones the greatest.  One pass over the rows
    gives the moments of all these parts, and fits and errors follow from them.
    """
    spec, rows = series.spec, series.feature_rows_with_labels().where(complete())
    time, parts = F.col("ts_long"), {}
    for h in spec.horizons:
        labelled = time + h * spec.step_seconds
        for cut in cuts:
            parts[f"fit_{h}_{cut}"] = F.when(labelled < cut, F.col(f"label_{h}"))
            parts[f"test_{h}_{cut}"] = F.when((time >= cut) & (labelled < cut + 86_400), F.col(f"label_{h}"))
    moments = label_moments(rows.withColumns(parts), list(parts))
    out = []
    for h in spec.horizons:
        tested = [(moments[f"fit_{h}_{c}"], moments[f"test_{h}_{c}"]) for c in cuts if f"fit_{h}_{c}" in moments and f"test_{h}_{c}" in moments]
        n = sum(test.n for _, test in tested)
        errors = {p: sum(squared_error(ridge_model(h, fit, p), test) for fit, test in tested) for p in penalties}
        best = min(penalties, key=lambda p: (errors[p], -p)) if n else None
        out += [(h, float(p), n, (max(errors[p], 0.0) / n) ** 0.5 if n else None, p == best) for p in penalties]
    return series.spark.createDataFrame(out, "horizon int, penalty double, n_test long, rmse double, chosen boolean")


def refresh_models(series: Forecaster, store: ModelStore, cut: int) -> tuple[str, DataFrame]:
    """Fit new models before ``cut`` and save them in ``store`` without putting them in use.

    Gives their version and how they compare with the current ones (:func:`compare_models`);
    ``store.use(version)`` replaces these.
    """
    version = store.current()
    current = {h: store.load(version, h) for h in series.spec.horizons}
    new = models_before(series, cut)
    return store.add(new), compare_models(series, cut, current, new)
