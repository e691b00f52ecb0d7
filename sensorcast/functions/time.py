"""Time expressions evaluated in UTC whatever the session or host time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000
_DAY = 86_400

# Accepted message time text: a date, optionally followed by T or a space, a time
# with up to six fractional digits, and an optional Z or +HH:MM / -HH:MM offset.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down (BIGINT)."""
    return F.unix_seconds(_col(ts))


def hour_of_day_utc(ts: Column | str) -> Column:
    """Hour 0-23 of the instant in UTC (INT)."""
    secs = epoch_seconds(ts)
    return (F.pmod(secs, F.lit(_DAY)) / F.lit(3600)).cast("int")


def day_of_week_utc(ts: Column | str) -> Column:
    """Day of week in UTC, 1 = Sunday to 7 = Saturday (INT).

    1970-01-01 was a Thursday (day 5), hence the offset of 4.
    """
    secs = epoch_seconds(ts)
    days = ((secs - F.pmod(secs, F.lit(_DAY))) / F.lit(_DAY)).cast("long")
    return (F.pmod(days + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def slot_start(ts: Column | str, step_seconds: int = 300) -> Column:
    """Start of the ``step_seconds`` slot holding the instant (TIMESTAMP).

    Fractions of a second are dropped first, so on-grid times are unchanged.
    """
    secs = epoch_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(step_seconds)))


def parse_event_time(text: Column | str) -> Column:
    """Parse ISO-8601 message time text to a TIMESTAMP; null for anything else.

    Text without an offset is read as UTC; ``Z`` or ``+HH:MM`` offsets are applied.
    A date alone means midnight.  Impossible dates and times give null, never an
    error, and surrounding white space is rejected.  One regular expression validates
    the form; a time zone is then added where the text has none, so that the session's
    zone doesn't matter, and a plain cast reads it.
    """
    t = _col(text)
    n = F.length(t)
    zoned = (n > 19) & (t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-"))
    full = F.when(n == 10, F.concat(t, F.lit("T00:00:00Z"))).when(zoned, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIME_PATTERN), full.try_cast("timestamp"))


def iso_utc_text(ts: Column | str, fraction: str = "micros_if_any") -> Column:
    """Render an instant as UTC text ``YYYY-MM-DDTHH:MM:SS``.

    fraction="micros_if_any" appends ``.ffffff`` only when the microseconds are
    non-zero; fraction="millis" always appends ``.sss`` and a trailing ``Z``.
    """
    micros = F.unix_micros(_col(ts))
    sub = F.pmod(micros, F.lit(_MICROS))
    secs = ((micros - sub) / F.lit(_MICROS)).cast("long")
    sod = F.pmod(secs, F.lit(_DAY))
    days = ((secs - sod) / F.lit(_DAY)).cast("int")
    hh = (sod / F.lit(3600)).cast("int")
    mm = (F.pmod(sod, F.lit(3600)) / F.lit(60)).cast("int")
    ss = F.pmod(sod, F.lit(60)).cast("int")
    base = F.concat(
        F.date_from_unix_date(days).cast("string"),
        F.lit("T"),
        F.lpad(hh.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(mm.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"),
    )
    if fraction == "millis":
        ms = (sub / F.lit(1000)).cast("int")
        return F.concat(base, F.lit("."), F.lpad(ms.cast("string"), 3, "0"), F.lit("Z"))
    return F.concat(base, F.when(sub != 0, F.concat(F.lit("."), F.lpad(sub.cast("string"), 6, "0"))).otherwise(F.lit("")))
