"""Column expressions shared by batch and streaming code.

All of them are built-in Spark expressions (no Python UDFs), and none depends on the
session time zone: times are handled as UTC instants through epoch arithmetic.
"""

from sensorcast.functions.text import double_text, json_string_literal, parse_node_id
from sensorcast.functions.time import (
    day_of_week_utc,
    epoch_seconds,
    hour_of_day_utc,
    iso_utc_text,
    parse_event_time,
    slot_start,
)

__all__ = [
    "day_of_week_utc",
    "double_text",
    "epoch_seconds",
    "hour_of_day_utc",
    "iso_utc_text",
    "json_string_literal",
    "parse_event_time",
    "parse_node_id",
    "slot_start",
]
