"""Frame stripping and keying of the delimited feed's lines.

Every payload starts with a binary frame that decodes to ``frame_chars``
characters for short text (more for long text).  Dropping exactly that many
characters and keying by the upper-cased first field reproduces how the feed
has always been keyed, including its quirks: a long line keeps a stray frame
character in front of its name, and a station line drops one more character
unless it is an upper-case letter (a name starting in lower case therefore
loses its first letter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverline.functions.text import drop_chars, first_field

KEYED_COLUMNS = ["key", "line", "ingest_ts", "partition", "offset"]

# Java's notion of an upper-case character, which the feed's station keying uses.
UPPER_CASE_START = r"^\p{javaUpperCase}"


def envelope_ok(value: Column, frame_chars: int = 6) -> Column:
    """A value that can be keyed: not null, and a first field at least as long
    as the frame."""
    return value.isNotNull() & (F.length(first_field(value)) >= frame_chars)


def measurement_line(value: Column, frame_chars: int = 6) -> Column:
    return drop_chars(value, frame_chars)


def station_line(value: Column, frame_chars: int = 6) -> Column:
    line = drop_chars(value, frame_chars)
    return F.when(line.rlike(UPPER_CASE_START), line).otherwise(drop_chars(line, 1))


def line_key(line: Column) -> Column:
    """Upper-cased (full Unicode rules) text before the first ';'."""
    return F.upper(first_field(line))


def key_measurement_lines(records: DataFrame, frame_chars: int = 6) -> DataFrame:
    """Decoded measurement records to ``key, line, ingest_ts, partition, offset``;
    records that cannot be keyed are left out.  Input keys are ignored."""
    line = measurement_line(F.col("value"), frame_chars)
    return records.filter(envelope_ok(F.col("value"), frame_chars)).select(
        line_key(line).alias("key"), line.alias("line"), "ingest_ts", "partition", "offset"
    )


def key_station_lines(records: DataFrame, frame_chars: int = 6) -> DataFrame:
    """Decoded station records to ``key, line, ingest_ts, partition, offset``."""
    line = station_line(F.col("value"), frame_chars)
    return records.filter(envelope_ok(F.col("value"), frame_chars)).select(
        line_key(line).alias("key"), line.alias("line"), "ingest_ts", "partition", "offset"
    )
