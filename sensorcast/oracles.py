"""Oracle SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the input tables as views named speed_wide, volume_wide,
node_static, speed_msgs and volume_msgs.  The files sit beside the code of the job
they describe; the test suite runs them and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent

ORACLE_SQL_FILES = {
    "static_row_ids": "sources/static_row_ids.sql",
    "wide_duplicate_steps": "sources/wide_duplicate_steps.sql",
    "calendar_features": "operators/calendar_features.sql",
    "resent_messages": "operators/resent_messages.sql",
    "reading_gaps": "operators/reading_gaps.sql",
    "node_coverage": "operators/node_coverage.sql",
    "enrich_static": "operators/enrich_static.sql",
    "lag_features": "operators/lag_features.sql",
    "horizon_labels": "operators/horizon_labels.sql",
    "message_feature_table": "plans/message_feature_table.sql",
    "parse_event_time": "functions/parse_event_time.sql",
    "wide_scan": "sources/wide_scan.sql",
    "skipped_pairs": "streaming/skipped_pairs.sql",
    "topic_subscribe": "streaming/topic_subscribe.sql",
    "horizon_models": "operators/horizon_models.sql",
}


def oracle_statements() -> dict[str, str]:
    """Job name to SQL text."""
    return {name: (_ROOT / rel).read_text() for name, rel in ORACLE_SQL_FILES.items()}
