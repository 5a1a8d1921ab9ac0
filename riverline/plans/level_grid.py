"""One regular water-level series per gauge from the points of both feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.functions.times import EPOCH_NTZ, is_finite, ntz_micros
from riverline.operators.series import with_previous
from riverline.plans import both_feeds
from riverline.session import materialize

MINUTE_US = 60 * 1_000_000


def _at(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def regular_series(points: DataFrame, step_minutes: int = 15, bridge_minutes: int = 60) -> DataFrame:
    """Levels at full steps of local time: ``station, grid_time, level, source``.

    ``points`` has ``feed, station, record_time, measurement, ingest_ts``.  Of several finite
    points at one time the first feed by name counts, then the first to arrive, then the
    lower level.  A step without a point gets the straight line between its neighbours if
    these are at most ``bridge_minutes`` apart, and is absent otherwise.  Every point looks
    back to the one before it, so a series is worked on by day, in many tasks."""
    step = step_minutes * MINUTE_US
    first = F.min(F.struct("feed", "ingest_ts", "measurement")).alias("first")
    single = points.where(is_finite(F.col("measurement"))).groupBy("station", "record_time").agg(first).select(
        "station", "record_time", F.col("first.measurement").alias("level"), F.col("first.feed").alias("source")
    )
    single = materialize(single, "single-levels")  # read three times below
    linked = with_previous(single, ["station"], "record_time", ["level"])
    now, before = ntz_micros(F.col("record_time")), ntz_micros(F.col("prev_record_time"))
    from_step, to_step = F.floor(before / step) + 1, F.ceil(now / step) - 1
    gap = F.when((now - before <= bridge_minutes * MINUTE_US) & (from_step <= to_step), F.sequence(from_step, to_step))
    bridged = linked.select("station", "level", "prev_level", now.alias("now"), before.alias("before"), F.explode(gap).alias("k")).select(
        "station", _at(F.col("k") * step).alias("grid_time"),
        (F.col("prev_level") + (F.col("level") - F.col("prev_level")) * (F.col("k") * step - F.col("before")) / (F.col("now") - F.col("before"))).alias("level"),
        F.lit("interpolated").alias("source"),
    )
    exact = single.where(ntz_micros(F.col("record_time")) % step == 0).select("station", F.col("record_time").alias("grid_time"), "level", "source")
    return exact.unionByName(bridged)


def unified_level_series(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-hourly levels of every gauge; one that is in both feeds has one series."""
    return regular_series(both_feeds.points_both(spark, root).withColumn("station", F.col("key")))
