"""Changelog tables: the latest value per key, and the versions between changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ["ingest_ts", "partition", "offset"]


def changelog_latest(
    df: DataFrame,
    key: str,
    order: Sequence[str] = ARRIVAL,
    value_cols: Sequence[str] = ("line",),
    deleted_when_null: str | None = None,
) -> DataFrame:
    """Per ``key``, the row of the last record in ``order``.

    With ``deleted_when_null``, a key whose last record has a null in that
    column is deleted and left out.  Rows with a null key are skipped.

    Runs as one hash aggregate of ``max(struct(order..., values...))``: partial
    aggregation combines map-side, so a key holding most of the records never
    piles up in one task."""
    cols = list(order) + [c for c in value_cols if c not in order]
    latest = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("__last"))
        .select(key, *[F.col("__last")[c].alias(c) for c in cols])
    )
    if deleted_when_null:
        latest = latest.filter(F.col(deleted_when_null).isNotNull())
    return latest


def version_intervals(
    versions: DataFrame,
    key: str,
    order: Sequence[str] = ARRIVAL,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Give every version of a key the interval ``[valid_from, valid_to)`` of
    arrival times for which it is the one in force.

    ``valid_from`` is the version's own time (first column of ``order``) and
    ``valid_to`` the next version's (null for the last).  Of two versions with
    equal time only the later in ``order`` is ever in force; the other's
    interval is empty.  The window is partitioned by station key over the
    station records only, which are few per key."""
    ts = order[0]
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    return versions.withColumn(valid_from, F.col(ts)).withColumn(valid_to, F.lead(ts).over(w))
