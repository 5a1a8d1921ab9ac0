"""Writing keyed records and typed points.

A keyed sink keeps all rows of one key in one output partition, as a
message log does.  The partition is a column (``log_partition``, a hash of the
key) that lays the table out in directories; many tasks write into one
directory in parallel, so a key holding a large share of the rows never
funnels through a single writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_PARTITION = "log_partition"
# Instants keep their microseconds and their offset.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def keyed_partition(key: str, n_partitions: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n_partitions)).cast("int")


def write_keyed(
    df: DataFrame,
    path: str,
    key: str = "key",
    n_partitions: int = 16,
    mode: str = "overwrite",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` so that all rows of one ``key`` share one output partition.

    ``fmt="kafka"`` writes ``key`` / ``value`` columns to a topic instead
    (``options`` must name the servers and topic); the broker then places
    each key in one partition itself."""
    if fmt == "kafka":
        df.write.format("kafka").options(**(options or {})).save()
        return
    (
        df.withColumn(LOG_PARTITION, keyed_partition(key, n_partitions))
        .write.mode(mode)
        .options(**(options or {}))
        .partitionBy(LOG_PARTITION)
        .format(fmt)
        .save(path)
    )


def read_keyed(spark: SparkSession, path: str, columns: Sequence[str] | None = None, schema: str | None = None) -> DataFrame:
    """Read a keyed table back; ``columns`` selects and orders the columns.  A table that may
    be empty needs its ``schema``, as it then has no file to tell it."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df.select(*columns) if columns else df


def check_written(written: DataFrame, read: DataFrame) -> DataFrame:
    """``read``, once it is known to hold the rows of ``written``: as many, with
    the same sum of row hashes, whatever their order.  Raises ValueError if not."""

    def digest(df: DataFrame) -> tuple:
        total = F.sum(F.xxhash64(*[F.col(c) for c in written.columns]).cast("decimal(20,0)"))
        return tuple(df.agg(F.count(F.lit(1)), total).first())

    before, after = digest(written), digest(read)
    if before != after:
        raise ValueError(f"rows read back differ from those written: {after[0]} read, {before[0]} written")
    return read


def read_log_topic(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """Everything in a log topic that was written with these options: ``key`` and ``value`` as text."""
    if fmt == "kafka":
        options = options | {"subscribe": options["topic"], "startingOffsets": "earliest", "endingOffsets": "latest"}
    elif not path_exists(spark, options["path"]):
        return spark.createDataFrame([], "key STRING, value STRING")
    return spark.read.format(fmt).options(**options).load().select(F.col("key").cast("string"), F.col("value").cast("string"))


def send_to_topic(rows: DataFrame, fmt: str, options: dict[str, str], retry: bool) -> None:
    """Append ``key`` and ``value`` rows to a log topic.  A log can't take back what a failed
    attempt has sent: with ``retry``, rows that are in the topic already are not sent again."""
    if retry:
        rows = rows.join(read_log_topic(rows.sparkSession, fmt, options), ["key", "value"], "left_anti")
    rows.write.format(fmt).mode("append").options(**options).save()


def encode_json(df: DataFrame, key: str = "key", timestamp_ntz_format: str = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]") -> DataFrame:
    """``key`` plus one JSON text (``value``) holding every other column.

    NTZ times keep full seconds precision and carry no zone; nulls are
    written as JSON null."""
    others = [c for c in df.columns if c != key]
    return df.select(
        F.col(key),
        F.to_json(
            F.struct(*[F.col(c) for c in others]),
            {"timestampNTZFormat": timestamp_ntz_format, "timestampFormat": INSTANT_FORMAT, "ignoreNullFields": "false"},
        ).alias("value"),
    )


def decode_json(df: DataFrame, schema: str, key: str = "key") -> DataFrame:
    """Inverse of ``encode_json`` for a known schema (DDL string)."""
    return df.select(
        F.col(key),
        F.from_json(F.col("value"), schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "timestampFormat": INSTANT_FORMAT}).alias("__v"),
    ).select(key, "__v.*")
