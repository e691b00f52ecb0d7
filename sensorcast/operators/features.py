"""Per-node sequence features: lags, trailing mean, warm-up filter, horizon labels.

Everything is one window specification, ``partitionBy(node_id).orderBy(time)``, so
Spark plans a single exchange on ``node_id`` and a single sort for all of the lags,
the trailing mean, the six label look-ups and the latest-row flag.  Lags count
readings; labels count seconds (a label is the speed exactly ``h`` steps later and is
missing after a gap rather than taken from the next reading).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.time import day_of_week_utc, epoch_seconds, hour_of_day_utc
from sensorcast.spec import DEFAULT_SPEC, FEATURE_ROW_COLUMNS, FeatureSpec


def add_calendar(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add ``ts_long`` (epoch seconds), ``hour_of_day`` and ``day_of_week`` in UTC."""
    return df.withColumns(
        {
            "ts_long": epoch_seconds(ts_col),
            "hour_of_day": hour_of_day_utc(ts_col),
            "day_of_week": day_of_week_utc(ts_col),
        }
    )


def node_window(order_col: str = "ts_long"):
    return Window.partitionBy("node_id").orderBy(order_col)


def sequence_columns(spec: FeatureSpec = DEFAULT_SPEC, order_col: str = "ts_long") -> dict[str, Column]:
    """n_earlier, lag1_speed, lag6_speed and rolling_mean_1h_speed over the node window.

    The mean covers the ``spec.window`` previous readings, excludes the current one,
    and is null unless all of them exist and are non-null.
    """
    w = node_window(order_col)
    prev = w.rowsBetween(-spec.window, -1)
    speed = F.col("speed")
    return {
        "n_earlier": (F.row_number().over(w) - F.lit(1)).cast("long"),
        "lag1_speed": F.lag(speed, spec.short_lag).over(w),
        "lag6_speed": F.lag(speed, spec.long_lag).over(w),
        "rolling_mean_1h_speed": F.when(F.count(speed).over(prev) == spec.window, F.avg(speed).over(prev)),
    }


def label_columns(spec: FeatureSpec = DEFAULT_SPEC, order_col: str = "ts_long") -> dict[str, Column]:
    """For each horizon h: ``label_h`` (speed exactly h steps later, may be null) and
    ``has_label_h`` (whether a reading exists at that time)."""
    w = node_window(order_col)
    cols: dict[str, Column] = {}
    for h in spec.horizons:
        at = w.rangeBetween(h * spec.step_seconds, h * spec.step_seconds)
        cols[f"label_{h}"] = F.first("speed").over(at)
        cols[f"has_label_{h}"] = F.count(F.lit(1)).over(at) > 0
    return cols


def latest_flag(order_col: str = "ts_long") -> Column:
    """True on a node's last row (no later row in the same window)."""
    return F.lead(order_col, 1).over(node_window(order_col)).isNull()


def sequence_frame(
    readings: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    with_labels: bool = False,
    with_latest: bool = False,
    order_col: str = "ts_long",
) -> DataFrame:
    """All readings with sequence features (and optionally labels / latest flag)."""
    cols = sequence_columns(spec, order_col)
    if with_labels:
        cols.update(label_columns(spec, order_col))
    if with_latest:
        cols["is_latest"] = latest_flag(order_col)
    return readings.withColumns(cols)


def feature_rows(frame: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep readings with at least ``spec.window`` earlier readings of their node."""
    return frame.where(F.col("n_earlier") >= spec.window)


def select_feature_columns(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*FEATURE_ROW_COLUMNS, *extra)


def reading_gaps(readings: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Consecutive readings of a node more than one step apart.

    Input: node_id, timestamp (unique per node).  Output: node_id, gap_start,
    gap_end, missing_steps = floor((gap_end - gap_start) / step) - 1.
    """
    w = Window.partitionBy("node_id").orderBy("ts_long")
    df = readings.select("node_id", "timestamp", epoch_seconds("timestamp").alias("ts_long"))
    df = df.select(
        "node_id",
        F.lag("timestamp").over(w).alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        (F.col("ts_long") - F.lag("ts_long").over(w)).alias("_secs"),
    )
    return df.where(F.col("_secs") > spec.step_seconds).select(
        "node_id",
        "gap_start",
        "gap_end",
        (F.floor(F.col("_secs") / F.lit(spec.step_seconds)) - F.lit(1)).cast("long").alias("missing_steps"),
    )
