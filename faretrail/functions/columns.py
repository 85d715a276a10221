"""Parsing and bucketing expressions.

All of these are built-in Spark expressions, so they compile into
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of feed text: ASCII space, tab, line
# feed, carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

# Valid event-time text: date, 'T', time to the second, then optionally a
# dot and one to six fraction digits. Nothing else may surround it.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# A decimal number: optional sign, digits, optional dot and fraction digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove surrounding white space; an empty result becomes null. Case and Unicode are kept."""
    t = F.trim(_col(c), F.lit(WHITESPACE))
    return F.when(t != "", t)


def is_valid_event_time(c: Column | str) -> Column:
    """True when the text is a well-formed timestamp naming a real date and time."""
    return event_time(c).isNotNull()


def event_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]`` into TIMESTAMP_NTZ; anything else is null.

    The pattern gate rejects text that Spark's lenient cast would accept
    (padding, a space separator, seven fraction digits); ``try_cast`` then
    rejects impossible dates such as day 40.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def fare_value(c: Column | str) -> Column:
    """Fare text to BIGINT: trimmed decimal text truncated toward zero, otherwise null."""
    t = F.trim(_col(c), F.lit(WHITESPACE))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(DECIMAL_PATTERN), whole.try_cast("bigint"))


def epoch_micros_ntz(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp, independent of the session zone."""
    c = _col(c)
    seconds = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def utc_instant(c: Column | str) -> Column:
    """Read a zoneless timestamp as a UTC wall clock and return the TIMESTAMP instant."""
    return F.timestamp_micros(epoch_micros_ntz(c))


def bucket_start(c: Column | str, seconds: int) -> Column:
    """Start of the half-open, epoch-aligned bucket of ``seconds`` that holds the timestamp.

    Works on TIMESTAMP_NTZ without touching the session time zone.
    """
    micros = epoch_micros_ntz(c)
    width = seconds * 1_000_000
    start = micros - F.pmod(micros, F.lit(width))
    return F.timestamp_add("MICROSECOND", start, F.expr(_NTZ_EPOCH))


def hour_of_day(c: Column | str) -> Column:
    """Hour 0-23 of a timestamp's wall clock."""
    return F.hour(_col(c)).cast("int")
