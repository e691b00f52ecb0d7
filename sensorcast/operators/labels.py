"""Training labels, completeness and the seeded 80/20 split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.spec import DEFAULT_SPEC, FEATURES, FeatureSpec


def split_bucket(spec: FeatureSpec = DEFAULT_SPEC, node_col: str = "node_id", ts_col: str = "ts_long") -> Column:
    """0-99 from the first 8 hex digits of md5('<seed>:<node_id>:<ts_long>').

    A pure function of the row's key, so the split is the same for any
    partitioning, input order or horizon.
    """
    key = F.concat(
        F.lit(f"{spec.split_seed}:"), F.col(node_col).cast("string"), F.lit(":"), F.col(ts_col).cast("string")
    )
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), F.lit(100))


def is_train(spec: FeatureSpec = DEFAULT_SPEC, node_col: str = "node_id", ts_col: str = "ts_long") -> Column:
    return split_bucket(spec, node_col, ts_col) < spec.train_percent


def complete(features: tuple[str, ...] = FEATURES) -> Column:
    """True when none of the model features is null or NaN."""
    cond = F.lit(True)
    for f in features:
        c = F.col(f).cast("double")
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def labelled_rows(frame: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, keep: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row per feature row and horizon with a non-null label.

    Input: feature rows carrying ``label_<h>`` columns (see
    :func:`sensorcast.operators.features.label_columns`).  Output: node_id, ts_long,
    horizon, label, is_train, complete and the ``keep`` columns.  The per-row label
    array is filtered before it is exploded, so rows without labels never multiply.
    """
    entries = F.array(
        *[F.struct(F.lit(h).alias("horizon"), F.col(f"label_{h}").alias("label")) for h in spec.horizons]
    )
    present = F.filter(entries, lambda e: e["label"].isNotNull())
    return frame.select(
        "node_id",
        "ts_long",
        *[c for c in keep if c not in ("node_id", "ts_long")],
        is_train(spec).alias("is_train"),
        complete().alias("complete"),
        F.inline(present),
    )


def horizon_labels(frame: DataFrame, h: int) -> DataFrame:
    """Feature rows with a feature row exactly ``h`` steps later; label may be null."""
    return frame.where(F.col(f"has_label_{h}")).select("node_id", "ts_long", F.col(f"label_{h}").alias("label"))
