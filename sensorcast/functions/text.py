"""Text expressions: node names, number formatting and JSON literals."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_node_id(text: Column | str) -> Column:
    """First maximal run of ASCII digits as a BIGINT (``node_007`` gives 7).

    Null when there is no digit or the number does not fit 64 bits; never an error.
    """
    digits = F.regexp_extract(_col(text), r"([0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("long")


def double_text(value: Column | str, null_text: str | None = None) -> Column:
    """Shortest decimal text that reads back to the same double.

    Spark's own double-to-text form: ``40.0``, ``1.0E-4`` below 0.001 and
    ``1.0E7`` from 10^7 on.  Null and NaN give ``null_text`` (null by default).
    """
    v = _col(value)
    text = F.nanvl(v, F.lit(None).cast("double")).cast("string")
    return text if null_text is None else F.coalesce(text, F.lit(null_text))


def json_string_literal(name: str) -> str:
    """A Python string as a JSON string literal, for building message text."""
    return json.dumps(name)
