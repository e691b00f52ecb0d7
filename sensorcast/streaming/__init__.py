"""Structured Streaming forecaster: message topics in, keyed forecasts out.

subscribe / replay -> decode (stateless) -> slot -> stream-stream join on
(node_id, slot) -> per-node state (applyInPandasWithState) -> static attributes and
calendar -> 5-minute model -> keyed JSON -> topic sink.  Offsets, join state and
node state live in the checkpoint folder, so a restarted query resumes where it
stopped.
"""
