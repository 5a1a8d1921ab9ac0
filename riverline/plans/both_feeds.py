"""Work over both feeds together: shared dedup, combined outputs and exports.

Points of both feeds share the columns ``feed, key, name, record_time,
measurement, ingest_ts``; the station of a point is its ``key`` (upper-cased
name).
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.operators.changelog import changelog_latest
from riverline.operators.dedup import dedup_time_window
from riverline.plans import delimited_feed as gauge
from riverline.plans import json_feed as level
from riverline.settings import DEFAULT, GAUGE, LEVEL, FeedSettings
from riverline.sources.logs import GAUGE_STATIONS, LEVEL_STATIONS, read_topic

SHARED_COLUMNS = [
    "feed", "partition", "offset", "pos", "key", "name", "record_time", "measurement", "ingest_ts",
]
COMBINED_POINT_COLUMNS = ["feed", "key", "name", "record_time", "measurement", "lon", "lat", "ingest_ts"]


def staged_both(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Staged points of both feeds in one table (``feed``; ``pos`` null for
    the delimited feed; one feed's own columns null for the other)."""
    g = gauge.staged_table(spark, root, settings).withColumn("feed", F.lit(GAUGE)).withColumn(
        "pos", F.lit(None).cast("int")
    )
    lv = level.staged_table(spark, root, settings).withColumn("feed", F.lit(LEVEL))
    return g.unionByName(lv, allowMissingColumns=True)


def dedup_shared(staged: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    """One dedup over both feeds; the feed is part of the identity, so equal
    readings in different feeds both survive."""
    return dedup_time_window(
        staged,
        ["feed", "name", "record_time"],
        "ingest_ts",
        ["ingest_ts", "partition", "offset", "pos", "feed"],
        settings.dedup_before_h,
        settings.dedup_after_h,
    )


def dedup_shared_feeds(spark: SparkSession, root: str) -> DataFrame:
    from riverline.session import materialize

    staged = materialize(staged_both(spark, root).select(*SHARED_COLUMNS), "shared-staged")
    return dedup_shared(staged).select(*SHARED_COLUMNS)


def points_both(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Deduplicated points of both feeds: ``feed, key, name, record_time,
    measurement, lon, lat, ingest_ts`` plus each feed's own columns."""
    from riverline.session import work_path
    from riverline.sources.sinks import read_keyed

    gp = gauge.run_feed(spark, root, work_path(spark, "gauge-feed"), settings)
    lp = level.run_feed(spark, root, work_path(spark, "level-feed"), settings)
    g = read_keyed(spark, gp["points"], gauge.POINT_COLUMNS, gauge.POINT_TABLE).withColumn("feed", F.lit(GAUGE))
    lv = read_keyed(spark, lp["points"], level.POINT_COLUMNS, level.POINT_TABLE).withColumn("feed", F.lit(LEVEL))
    return g.unionByName(lv, allowMissingColumns=True)


def all_feeds_points(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds' deduplicated points, computed in batch."""
    return points_both(spark, root).select(*COMBINED_POINT_COLUMNS)


DEFAULT_START = datetime(2026, 10, 20, 0, 0, 0, tzinfo=timezone.utc)


def fresh_points_at(spark: SparkSession, root: str, now: datetime = DEFAULT_START) -> DataFrame:
    """Both feeds run over the retained logs as if started at ``now``: later records don't
    exist yet, and a reading is stale by its age then, not at its arrival."""
    return points_both(spark, root, replace(DEFAULT, now=now)).select(*COMBINED_POINT_COLUMNS)


def rejects_both(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Reject logs of both feeds: ``feed, station, reject_reason, ingest_ts,
    partition, offset, pos``; the station is the key (delimited feed) or the
    station id (JSON feed)."""
    g = gauge.checked_table(spark, root, settings)
    lv = level.checked_table(spark, root, settings)
    gr = g.filter(F.col("reject_reason").isNotNull()).select(
        F.lit(GAUGE).alias("feed"),
        F.col("key").alias("station"),
        "reject_reason",
        "ingest_ts",
        "partition",
        "offset",
        F.lit(None).cast("int").alias("pos"),
    )
    lr = lv.filter(F.col("reject_reason").isNotNull()).select(
        F.lit(LEVEL).alias("feed"),
        F.col("station_id").alias("station"),
        "reject_reason",
        "ingest_ts",
        "partition",
        "offset",
        "pos",
    )
    return gr.unionByName(lr)


def export_points_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds' points written to one folder in directories by feed and
    local reading date, then read back.  Partitions are overwritten, not
    appended to, when the export runs again (it runs twice here)."""
    from riverline.session import work_path
    from riverline.sources.sinks import check_written

    cols = ["feed", "day", "key", "name", "record_time", "measurement", "lon", "lat", "ingest_ts"]
    points = all_feeds_points(spark, root).withColumn("day", F.to_date("record_time"))
    path = work_path(spark, "points-by-day")
    for _ in range(2):
        (
            points.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("feed", "day")
            .parquet(path)
        )
    return check_written(points.select(*cols), spark.read.parquet(path).select(*cols))


DEFAULT_SNAPSHOT_AT = datetime(2026, 10, 20, 0, 0, 0, tzinfo=timezone.utc)


def registry_snapshot(spark: SparkSession, root: str, at: datetime = DEFAULT_SNAPSHOT_AT) -> DataFrame:
    """Both station tables as they stood at instant ``at``."""
    from riverline.operators.preformat import key_station_lines
    from riverline.sources.logs import decode_envelope, distinct_records

    cut = F.lit(at).cast("timestamp")
    gs = read_topic(spark, root, GAUGE_STATIONS).filter(F.col("timestamp") <= cut)
    ls = read_topic(spark, root, LEVEL_STATIONS).filter(F.col("timestamp") <= cut)
    g = changelog_latest(key_station_lines(decode_envelope(distinct_records(gs))), "key").select(
        F.lit(GAUGE).alias("feed"), F.col("key").alias("station"), F.col("line").alias("record"),
        F.col("ingest_ts").alias("updated_ts"),
    )
    lv = changelog_latest(
        level.station_records(ls), "station_id", value_cols=("record",), deleted_when_null="record"
    ).select(
        F.lit(LEVEL).alias("feed"), F.col("station_id").alias("station"), "record",
        F.col("ingest_ts").alias("updated_ts"),
    )
    return g.unionByName(lv)


def station_registry_snapshot_asof(spark: SparkSession, root: str) -> DataFrame:
    return registry_snapshot(spark, root)
