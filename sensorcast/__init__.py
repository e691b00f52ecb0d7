"""Keyed sensor time-series features and multi-horizon ridge forecasting on Spark.

The library turns wide per-measure history tables (one column per sensor) or keyed
JSON message logs into one row per sensor and 5-minute step, derives lag,
trailing-mean, static and calendar features, fits one ridge regression per forecast
horizon, and applies the saved model to live message streams with the same feature
definitions.  Everything is expressed with DataFrames, built-in column functions and
Structured Streaming; the only Python execution is the per-sensor streaming state.
"""

from sensorcast.spec import FEATURES, FeatureSpec

__all__ = ["FEATURES", "FeatureSpec"]
