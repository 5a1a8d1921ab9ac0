"""Reading message-log exports and decoding their records.

Every input topic is stored with the message log's own columns:
``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP``.  The same record can appear more than once (exports
overlap); ``(topic, partition, offset)`` names one record.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverline.functions.text import decode_utf8

# Fixed envelope schema of a log export; applied on read, never inferred.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]

# Topic tables of the two feeds.
GAUGE_LINES = "gauge_lines"
GAUGE_STATIONS = "gauge_stations"
LEVEL_BATCHES = "level_batches"
LEVEL_STATIONS = "level_stations"
STAGED_POINTS = "staged_points"


def table_path(root: str, name: str) -> str:
    """Location of topic table ``name`` under folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A log export as a batch DataFrame with the fixed envelope schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_log(spark, table_path(root, name))


def arrived_by(records: DataFrame, now: datetime | None) -> DataFrame:
    """The log records that had arrived at the instant ``now``; all if it is None."""
    return records if now is None else records.where(F.col("timestamp") <= F.lit(now).cast("timestamp"))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: exact repeats of ``(topic, partition, offset)`` count once.

    Rows equal in those columns are equal in every column (repeats are
    copies), so removing full-row duplicates is the same thing; it runs as a
    hash aggregate with map-side combine on evenly spread keys, where keying
    on the three columns alone would need a sort-based aggregate to carry the
    text columns.  ``df`` must still hold the three columns."""
    return df.distinct()


def decode_envelope(df: DataFrame) -> DataFrame:
    """Key and value as text (invalid UTF-8 repaired), with arrival metadata.

    Output: ``topic, partition, offset, key, value, ingest_ts``."""
    return df.select(
        "topic",
        "partition",
        "offset",
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
        F.col("timestamp").alias("ingest_ts"),
    )


def scan_keyed_records(df: DataFrame) -> DataFrame:
    """Raw log rows to distinct decoded records (works for every topic)."""
    return decode_envelope(distinct_records(df))
