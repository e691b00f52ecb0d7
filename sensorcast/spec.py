"""Shared parameters of the feature and model definitions.

Batch and streaming code take the same spec, so training and serving features
cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

# The eleven model inputs, in the order the regression weights refer to them.
FEATURES: tuple[str, ...] = (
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

# Static road attributes carried into the feature rows.
STATIC_ATTRIBUTES: tuple[str, ...] = ("speed_limit", "length", "num_segments", "region_id")

# Columns of a feature row, batch form (time as epoch seconds).
FEATURE_ROW_COLUMNS: tuple[str, ...] = (
    "node_id",
    "ts_long",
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


@dataclass(frozen=True)
class FeatureSpec:
    """Time grid, feature window, horizons, penalty and split of the forecaster.

    step_seconds: spacing of the reading grid; labels sit exactly h steps ahead.
    short_lag / long_lag: readings back for ``lag1_speed`` and ``lag6_speed``.
    window: readings averaged by ``rolling_mean_1h_speed``; also the warm-up length.
    horizons: forecast steps ahead, one model each.
    reg_param: ridge penalty on standardized features and label.
    split_seed / train_percent: deterministic hash split of labelled rows.
    """

    step_seconds: int = 300
    short_lag: int = 1
    long_lag: int = 6
    window: int = 12
    horizons: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    reg_param: float = 0.1
    split_seed: int = 42
    train_percent: int = 80

    def pred_column(self, h: int) -> str:
        """Name of the prediction column for horizon ``h`` (minutes ahead)."""
        return f"pred_{h * self.step_seconds // 60}"

    @property
    def pred_columns(self) -> tuple[str, ...]:
        return tuple(self.pred_column(h) for h in self.horizons)


DEFAULT_SPEC = FeatureSpec()
