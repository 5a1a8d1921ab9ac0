"""Sequential operations on each station's time series.

A station's series is split into days, so that a station reporting far more
often than others is spread over many tasks rather than sorted in one.
Within a day, windows do the work; across day boundaries a small summary
(one row per station and day) carries what the next day needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverline.functions.times import HOUR_US, ntz_micros

BUCKET = "__day"


def _bucketed(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(BUCKET, F.to_date(F.col(ts)))


def with_previous(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + ts`` and ``prefix + c`` for ``c`` in ``cols``: the values
    of the previous row of the same ``keys`` in ``ts`` order (null for the
    first).  ``ts`` (a TIMESTAMP_NTZ) must be unique and non-null per key."""
    keys = list(keys)
    d = _bucketed(df, ts)
    w = Window.partitionBy(*keys, BUCKET).orderBy(ts)
    d = d.withColumn("__first", F.lag(F.lit(1)).over(w).isNull())
    for c in [ts, *cols]:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    last = d.groupBy(*keys, BUCKET).agg(F.max(F.struct(F.col(ts), *[F.col(c) for c in cols])).alias("__last"))
    carry = last.withColumn(
        "__carry", F.lag("__last").over(Window.partitionBy(*keys).orderBy(BUCKET))
    ).select(*keys, BUCKET, "__carry")
    d = d.join(carry, [*keys, BUCKET], "left")
    for c in [ts, *cols]:
        d = d.withColumn(prefix + c, F.when(F.col("__first"), F.col("__carry")[c]).otherwise(F.col(prefix + c)))
    return d.drop("__first", "__carry", BUCKET)


def running_max_before(
    df: DataFrame, keys: Sequence[str], ts: str, value: Column, out: str
) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` over rows of the same keys
    up to and including this one in ``ts`` order."""
    keys = list(keys)
    d = _bucketed(df, ts).withColumn("__val", value)
    w = Window.partitionBy(*keys, BUCKET).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__within", F.max("__val").over(w))
    per_day = d.groupBy(*keys, BUCKET).agg(F.max("__val").alias("__day_max"))
    carry = per_day.withColumn(
        "__carry",
        F.max("__day_max").over(
            Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*keys, BUCKET, "__carry")
    d = d.join(carry, [*keys, BUCKET], "left")
    return d.withColumn(out, F.greatest("__within", "__carry")).drop("__val", "__within", "__carry", BUCKET)


def greatest_so_far(records: DataFrame, value: str, out: str, block: int = 100_000) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the same log partition up to this ``offset``.
    Log partitions are few and long, so each is cut into blocks of ``block`` offsets."""
    log = ["topic", "partition"]
    d = records.withColumn("__block", F.floor(F.col("offset") / block))
    before = Window.partitionBy(*log).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carry = d.groupBy(*log, "__block").agg(F.max(value).alias("__most")).select(*log, "__block", F.max("__most").over(before).alias("__carry"))
    within = Window.partitionBy(*log, "__block").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("__within", F.max(value).over(within)).join(carry, [*log, "__block"])
    return d.withColumn(out, F.greatest("__within", "__carry")).select(*records.columns, out)


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: Column,
    hours: int = 24,
    mean_col: str = "mean",
    count_col: str = "n",
) -> DataFrame:
    """Mean and count of non-null ``value`` over rows of the same keys with
    time in ``(ts - hours, ts]``, for every row.  ``hours`` must not exceed 24:
    each row is also placed as context into the next day's partition, so a
    day's window sees all it needs."""
    if hours > 24:
        raise ValueError("trailing windows longer than a day are not supported")
    keys = list(keys)
    base = df.withColumn("__val", value).withColumn("__t", ntz_micros(F.col(ts)))
    own = base.withColumn(BUCKET, F.to_date(F.col(ts))).withColumn("__own", F.lit(True))
    ctx = base.withColumn(BUCKET, F.date_add(F.to_date(F.col(ts)), 1)).withColumn("__own", F.lit(False))
    w = Window.partitionBy(*keys, BUCKET).orderBy("__t").rangeBetween(-(hours * HOUR_US - 1), 0)
    return (
        own.unionByName(ctx)
        .withColumn(mean_col, F.avg("__val").over(w))
        .withColumn(count_col, F.count("__val").over(w))
        .filter(F.col("__own"))
        .drop("__val", "__t", "__own", BUCKET)
    )


def latest_level(points: DataFrame) -> DataFrame:
    """Per feed and station the point with the greatest record_time; ties go
    to the greater ingest_ts, then the smaller measurement (NaN largest)."""
    best = F.min(
        F.struct(
            (-ntz_micros(F.col("record_time"))).alias("r"),
            (-F.unix_micros(F.col("ingest_ts"))).alias("i"),
            F.col("measurement").alias("m"),
            F.col("record_time").alias("record_time"),
            F.col("ingest_ts").alias("ingest_ts"),
        )
    )
    return points.groupBy("feed", "station").agg(best.alias("__b")).select(
        "feed", "station", F.col("__b.record_time").alias("record_time"),
        F.col("__b.m").alias("measurement"), F.col("__b.ingest_ts").alias("ingest_ts"),
    )
