"""Processing-time stamps and default message ids.

The service stamps each message with the clock as local ISO text (six fraction
digits, none when the microseconds are zero, no zone suffix) and as epoch
milliseconds, truncated. A message without its own ``message_id`` gets
``msg_<milliseconds>``. The clock is any timestamp column: the record's own
timestamp for reproducible runs, or ``current_timestamp()`` for live ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def as_instant(clock: Column) -> Column:
    """Read a wall-clock timestamp (with or without zone) as an instant in the session zone."""
    return clock.cast("timestamp")


def processed_at(clock: Column) -> Column:
    return F.regexp_replace(F.date_format(clock, ISO_MICROS), r"\.000000$", "")


def processing_timestamp(clock: Column) -> Column:
    micros = F.unix_micros(as_instant(clock))
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long")


def generated_message_id(millis: Column) -> Column:
    return F.concat(F.lit("msg_"), millis.cast("string"))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double, fraction kept to the microsecond) to a timestamp."""
    return F.timestamp_micros(F.round(seconds * F.lit(1_000_000)).cast("long"))
