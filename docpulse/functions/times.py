"""Event-time parsing, weekday names and whole-second durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docpulse.functions.strings import strip_space

# Accepted time text after trimming: an ISO-8601 date, optionally 'T' or a
# space and HH:mm, optional :ss and a fraction, and an optional 'Z' or
# +-HH:mm offset.  Anything else (epoch numbers, other layouts) is not a time.
ISO_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(Z|[+-]\d{2}:\d{2})?$"
)



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_event_ts(text: Column) -> Column:
    """The UTC instant of an event-time text, as TIMESTAMP_NTZ, or null.

    No offset means UTC and a date alone means midnight.  The text is rebuilt
    with an explicit offset, parsed as an instant, and turned into UTC wall
    time through epoch microseconds, so the session time zone plays no part.
    """
    t = strip_space(text)
    matched = t.rlike(ISO_TIME_PATTERN)

    def group(i: int) -> Column:
        return F.regexp_extract(t, ISO_TIME_PATTERN, i)

    hhmm = F.when(group(2) != "", group(2)).otherwise(F.lit("00:00"))
    ss = F.when(group(3) != "", group(3)).otherwise(F.lit("00"))
    frac = F.when(group(4) != "", F.concat(F.lit("."), F.substring(group(4), 1, 6))).otherwise(F.lit(""))
    zone = F.when(group(5) != "", group(5)).otherwise(F.lit("Z"))
    rebuilt = F.concat(group(1), F.lit("T"), hhmm, F.lit(":"), ss, frac, zone)
    instant = rebuilt.try_cast("timestamp")
    micros = F.unix_micros(instant)
    return F.when(matched & micros.isNotNull(), F.timestamp_add("MICROSECOND", micros, _epoch()))


def utc_wall_time(instant: Column) -> Column:
    """An instant (TIMESTAMP) as UTC wall time (TIMESTAMP_NTZ), whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a TIMESTAMP_NTZ, from its fields and so in no time zone."""
    seconds = F.unix_date(F.to_date(ts)) * F.lit(86_400) + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds.cast("bigint") * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from one TIMESTAMP_NTZ to another, whatever the session time zone."""
    return epoch_micros(end) - epoch_micros(start)


def hour_start(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour, computed without the session time zone."""
    hours = F.floor(epoch_micros(ts) / F.lit(3_600_000_000))
    return F.timestamp_add("HOUR", hours, _epoch())


def weekday_name(ts: Column) -> Column:
    """Full English weekday name ('Sunday'..'Saturday') of a timestamp, or null."""
    return F.date_format(ts, "EEEE")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Exact elapsed time from start to end, truncated to whole seconds."""
    return (micros_between(start, end) / F.lit(1_000_000)).cast("bigint")
