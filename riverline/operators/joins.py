"""Stream-table joins of readings to their station records.

A reading sees the station version in force when it arrived: the version of
its key with the greatest ``(timestamp, partition, offset)`` among those that
arrived at or before it (a station counts as earlier at equal times).  Later
versions never revise earlier readings, and a reading that arrives before its
station's first version finds nothing.

The join is an equi-join on the key with a range condition on arrival time
against each version's validity interval, so every reading meets only the few
versions of its own station.  Spark picks the join by the measured size of the
station side: a broadcast while it is small, else a sort-merge join whose hot
keys are split by adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_force(reading_ts: Column, valid_from: Column, valid_to: Column) -> Column:
    return (valid_from <= reading_ts) & (valid_to.isNull() | (reading_ts < valid_to))


def join_asof(
    readings: DataFrame,
    versions: DataFrame,
    reading_key: str,
    version_key: str,
    reading_ts: str = "ingest_ts",
    how: str = "inner",
) -> DataFrame:
    """Join each reading to the version in force at ``reading_ts``.

    ``versions`` must carry ``valid_from`` / ``valid_to`` (see
    ``changelog.version_intervals``) and column names distinct from the
    readings'.  ``how`` is ``inner`` or ``left``."""
    cond = (F.col(reading_key) == F.col(version_key)) & in_force(
        F.col(reading_ts), F.col("valid_from"), F.col("valid_to")
    )
    return readings.join(versions, cond, how)


def join_latest(
    readings: DataFrame,
    latest: DataFrame,
    reading_key: str,
    table_key: str,
    how: str = "inner",
) -> DataFrame:
    """Many-to-one equi-join of readings to a table holding one row per key."""
    return readings.join(latest, F.col(reading_key) == F.col(table_key), how)


def join_next(
    readings: DataFrame,
    versions: DataFrame,
    reading_key: str,
    version_key: str,
    reading_ts: str = "ingest_ts",
    order: Sequence[str] = ("station_ts", "station_partition", "station_offset"),
) -> DataFrame:
    """Inner join of each reading to the first version of its key in ``order`` that arrived
    after ``reading_ts`` (the first column of ``order`` is the arrival time).

    Every version is the next one for the readings since the version before it, so this too
    is an equi-join with a range.  Column names must differ between the two sides."""
    ts = order[0]
    since = versions.withColumn("__since", F.lag(ts).over(Window.partitionBy(version_key).orderBy(*order)))
    waiting = (F.col(reading_ts) < F.col(ts)) & (F.col("__since").isNull() | (F.col("__since") <= F.col(reading_ts)))
    return readings.join(since, (F.col(reading_key) == F.col(version_key)) & waiting).drop("__since")
