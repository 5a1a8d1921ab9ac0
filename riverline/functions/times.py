"""Column expressions for the feeds' clocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local reading time of the delimited feed: exactly yyyy-MM-dd HH:mm:ss.
LOCAL_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# ISO local time with a UTC offset, as the JSON feed writes it; group 1 is the
# local part (minutes required, seconds and up to 9 fraction digits optional).
ISO_WITH_OFFSET_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

# Local time without offset, as staged points carry it.
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_local_seconds(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ; null for any other shape or an
    impossible date or time.  ``24:00:00`` is the next day's midnight."""
    midnight = F.date_add(F.substring(text, 1, 10).try_cast("date"), 1).cast("timestamp_ntz")
    return F.when(
        text.rlike(LOCAL_SECONDS_PATTERN),
        F.when(F.substring(text, 12, 8) == "24:00:00", midnight).otherwise(
            text.try_cast("timestamp_ntz")
        ),
    )


def parse_iso_drop_offset(text: Column) -> Column:
    """ISO time with offset as TIMESTAMP_NTZ of its local part; the offset is
    read and discarded, not applied."""
    # Without a match the local part is empty, which is no time.
    return F.regexp_extract(text, ISO_WITH_OFFSET_PATTERN, 1).try_cast("timestamp_ntz")


def iso_offset_text(text: Column) -> Column:
    """The offset written in an ISO time (``Z`` or ``+hh:mm``), null if none."""
    return F.when(
        text.rlike(ISO_WITH_OFFSET_PATTERN), F.regexp_extract(text, ISO_WITH_OFFSET_PATTERN, 2)
    )


def parse_iso_local(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` as TIMESTAMP_NTZ, null otherwise."""
    return F.when(text.rlike(ISO_LOCAL_PATTERN), text.try_cast("timestamp_ntz"))


def wall_clock(ts: Column, zone: str) -> Column:
    """Instant ``ts`` as wall-clock time (TIMESTAMP_NTZ) in ``zone``. whatever the session's time zone is."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


HOUR_US = 3600 * 1_000_000


EPOCH_NTZ = "1970-01-01 00:00:00"


def _epoch() -> Column:
    return F.lit(EPOCH_NTZ).cast("timestamp_ntz")


def ntz_micros(c: Column) -> Column:
    """Microseconds of a wall-clock (NTZ) time since 1970-01-01 00:00, with no
    time zone involved."""
    return F.timestamp_diff("MICROSECOND", _epoch(), c)


def hour_floor(c: Column) -> Column:
    """Wall-clock (NTZ) time truncated to the hour, as TIMESTAMP_NTZ."""
    return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", _epoch(), c), _epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in (fractional) seconds, both NTZ."""
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c != float("inf")) & (c != float("-inf"))
