"""Reports over the cleaned points, the staged points and the reject logs.

Aggregates are hash aggregates with map-side combine; per-station sequences
go through ``operators.series``, which splits each station by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverline.functions.times import hour_floor, is_finite, seconds_between, wall_clock
from riverline.operators import series
from riverline.operators.changelog import changelog_latest, version_intervals
from riverline.operators.dedup import suppressors
from riverline.plans import both_feeds, delimited_feed as gauge, json_feed as level
from riverline.settings import DEFAULT, GAUGE, LEVEL, FeedSettings


def _levels(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated points of both feeds as ``feed, station, record_time,
    measurement, ingest_ts``, read from the feeds' points tables."""
    return both_feeds.points_both(spark, root).select(
        "feed", F.col("key").alias("station"), "record_time", "measurement", "ingest_ts"
    )


def _earliest_per_time(levels: DataFrame) -> DataFrame:
    """Per feed, station and record_time the earliest-arriving point."""
    first = F.min(F.struct("ingest_ts", "measurement")).alias("__f")
    return levels.groupBy("feed", "station", "record_time").agg(first).select(
        "feed", "station", "record_time", F.col("__f.measurement").alias("measurement"),
        F.col("__f.ingest_ts").alias("ingest_ts"),
    )


def _level_stats(levels: DataFrame, bucket: str) -> list:
    m = F.col("measurement")
    return [
        F.count(m).alias("n"),
        F.min(m).alias("min_level"),
        F.max(m).alias("max_level"),
        F.avg(m).alias("avg_level"),
    ]


def hourly_level_stats(spark: SparkSession, root: str) -> DataFrame:
    lv = _levels(spark, root).filter(is_finite(F.col("measurement")))
    return lv.groupBy("feed", "station", hour_floor(F.col("record_time")).alias("hour_start")).agg(
        *_level_stats(lv, "hour_start")
    )


def daily_level_stats(spark: SparkSession, root: str) -> DataFrame:
    lv = _levels(spark, root).filter(is_finite(F.col("measurement")))
    return lv.groupBy("feed", "station", F.to_date("record_time").alias("day")).agg(
        *_level_stats(lv, "day"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
    )


def station_reporting_gaps(spark: SparkSession, root: str, max_gap_minutes: float = 60.0) -> DataFrame:
    times = _levels(spark, root).select("feed", "station", "record_time").distinct()
    prev = series.with_previous(times, ["feed", "station"], "record_time", [])
    gap = seconds_between(F.col("prev_record_time"), F.col("record_time")) / 60.0
    return (
        prev.filter(F.col("prev_record_time").isNotNull())
        .select(
            "feed", "station",
            F.col("prev_record_time").alias("gap_start"),
            F.col("record_time").alias("gap_end"),
            gap.alias("gap_minutes"),
        )
        .filter(F.col("gap_minutes") > max_gap_minutes)
    )


def _latency(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    staged = both_feeds.staged_both(spark, root, settings)
    now = wall_clock(F.col("ingest_ts"), settings.local_zone)
    return staged.select(
        "feed", F.col("key").alias("station"), seconds_between(F.col("record_time"), now).alias("latency_s")
    )


def ingestion_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per station: count, range, mean and nearest-rank median / 95th
    percentile of arrival latency."""
    from riverline.operators.quantiles import nearest_rank

    lat = _latency(spark, root)
    base = lat.groupBy("feed", "station").agg(
        F.count("latency_s").alias("n"),
        F.min("latency_s").alias("min_s"),
        F.max("latency_s").alias("max_s"),
        F.avg("latency_s").alias("mean_s"),
    )
    q = nearest_rank(lat, ["feed", "station"], "latency_s", {"p50_s": 0.5, "p95_s": 0.95})
    return base.join(q, ["feed", "station"], "left").select(
        "feed", "station", "n", "min_s", "max_s", "mean_s", "p50_s", "p95_s"
    )


def cross_feed_level_diff(spark: SparkSession, root: str) -> DataFrame:
    first = _earliest_per_time(_levels(spark, root))
    g = first.filter(F.col("feed") == GAUGE).select(
        "station", "record_time", F.col("measurement").alias("gauge_measurement")
    )
    lv = first.filter(F.col("feed") == LEVEL).select(
        "station", "record_time", F.col("measurement").alias("level_measurement")
    )
    return g.join(lv, ["station", "record_time"]).withColumn(
        "diff", F.col("gauge_measurement") - F.col("level_measurement")
    )


def level_rate_of_change(spark: SparkSession, root: str) -> DataFrame:
    first = _earliest_per_time(_levels(spark, root)).select("feed", "station", "record_time", "measurement")
    prev = series.with_previous(first, ["feed", "station"], "record_time", ["measurement"])
    hours = seconds_between(F.col("prev_record_time"), F.col("record_time")) / 3600.0
    return prev.select(
        "feed", "station", "record_time", "measurement", "prev_record_time", "prev_measurement",
        ((F.col("measurement") - F.col("prev_measurement")) / hours).alias("rate_per_hour"),
    ).withColumnRenamed("prev_record_time", "prev_time")


def latest_level_per_station(spark: SparkSession, root: str) -> DataFrame:
    return series.latest_level(_levels(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    rej = both_feeds.rejects_both(spark, root)
    return rej.groupBy("feed", "reject_reason").agg(
        F.count(F.lit(1)).alias("n_rejects"),
        F.countDistinct("station").alias("n_stations"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def top_rejecting_stations(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    """The ``top_n`` stations with the most rejects per feed (a top-k report)."""
    counts = (
        both_feeds.rejects_both(spark, root)
        .filter(F.col("station").isNotNull())
        .groupBy("feed", "station")
        .agg(F.count(F.lit(1)).alias("n_rejects"))
    )
    w = Window.partitionBy("feed").orderBy(F.col("n_rejects").desc(), F.col("station").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def reject_rate_by_station_day(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    g = gauge.checked_table(spark, root, settings).filter(F.col("key").isNotNull()).select(
        F.lit(GAUGE).alias("feed"), F.col("key").alias("station"), "ingest_ts", "reject_reason"
    )
    lv = level.checked_table(spark, root, settings).filter(F.col("pos").isNotNull()).select(
        F.lit(LEVEL).alias("feed"), F.col("station_id").alias("station"), "ingest_ts", "reject_reason"
    )
    units = g.unionByName(lv).withColumn("day", F.to_date(wall_clock(F.col("ingest_ts"), settings.local_zone)))
    return (
        units.groupBy("feed", "station", "day")
        .agg(
            F.count(F.lit(1)).alias("n_units"),
            F.count("reject_reason").alias("n_rejected"),
        )
        .withColumn("reject_rate", F.col("n_rejected") / F.col("n_units"))
    )


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Measurement-line keys that never have a station line."""
    lines = gauge.keyed_lines(spark, root)
    station_keys = gauge.keyed_station_lines(spark, root).select("key").distinct()
    return (
        lines.join(station_keys, "key", "left_anti")
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
    )


def stations_without_readings(spark: SparkSession, root: str) -> DataFrame:
    g_latest = gauge.latest_stations(spark, root)
    g_keys = gauge.keyed_lines(spark, root).select("key").distinct()
    g = g_latest.join(g_keys, "key", "left_anti").select(
        F.lit(GAUGE).alias("feed"), F.col("key").alias("station"), "updated_ts"
    )
    l_latest = level.latest_station_records(spark, root)
    l_ids = level.exploded(spark, root).select("station_id").distinct()
    lv = l_latest.join(l_ids, "station_id", "left_anti").select(
        F.lit(LEVEL).alias("feed"), F.col("station_id").alias("station"), "updated_ts"
    )
    return g.unionByName(lv)


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and station, how many staged readings dedup keeps and drops."""
    from riverline.session import materialize

    both = materialize(both_feeds.staged_both(spark, root).select(*both_feeds.SHARED_COLUMNS), "duplicates-staged")
    staged = both.withColumnRenamed("key", "station")
    kept = both_feeds.dedup_shared(both).groupBy("feed", F.col("key").alias("station")).agg(F.count(F.lit(1)).alias("n_kept"))
    s = staged.groupBy("feed", "station").agg(
        F.count(F.lit(1)).alias("n_staged"),
        F.count_distinct(F.col("name"), F.col("record_time")).alias("n_identities"),
    )
    return (
        s.join(kept, ["feed", "station"], "left")
        .withColumn("n_kept", F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint"))
        .withColumn("n_dropped", F.col("n_staged") - F.col("n_kept"))
        .select("feed", "station", "n_staged", "n_kept", "n_dropped", "n_identities")
    )


def correction_report(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Dropped redeliveries whose measurement differs from the kept reading
    that suppressed them (NaN equals NaN)."""
    from riverline.session import materialize

    staged = gauge.staged_table(spark, root, settings)
    kept = materialize(gauge.dedup_points(staged, settings), "gauge-kept")
    dropped = staged.join(kept.select("partition", "offset"), ["partition", "offset"], "left_anti")
    cols = ["partition", "offset", "name", "record_time", "measurement", "ingest_ts"]
    pairs = suppressors(
        dropped.select(*cols), kept.select(*cols), gauge.IDENTITY, "ingest_ts", gauge.ARRIVAL,
        settings.dedup_before_h, settings.dedup_after_h,
    )
    return pairs.filter(~F.col("measurement").eqNullSafe(F.col("kept_measurement"))).select(
        "partition", "offset", "name", "record_time",
        F.col("measurement").alias("dropped_measurement"),
        "kept_measurement",
        F.col("ingest_ts").alias("dropped_ingest_ts"),
        "kept_ingest_ts",
    )


def rolling_mean_level_24h(spark: SparkSession, root: str) -> DataFrame:
    first = _earliest_per_time(_levels(spark, root))
    m = F.col("measurement")
    out = series.trailing_mean(
        first, ["feed", "station"], "record_time", F.when(is_finite(m), m), 24, "mean_24h", "n_24h"
    )
    return out.select("feed", "station", "record_time", "mean_24h", "n_24h")


def future_readings(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    staged = both_feeds.staged_both(spark, root, settings)
    now = wall_clock(F.col("ingest_ts"), settings.local_zone)
    return staged.filter(F.col("record_time") > now).select(
        "feed", "partition", "offset", "pos", "key", "record_time",
        (seconds_between(now, F.col("record_time")) / 60.0).alias("lead_minutes"),
    )


def alert_level_exceedance(spark: SparkSession, root: str) -> DataFrame:
    """Delimited-feed readings at or above their station's alert levels."""
    pts = gauge.delimited_feed_points(spark, root)
    m = F.col("measurement")

    def at_or_above(level_col: str):
        lv = F.col(level_col).cast("double")
        return lv.isNotNull() & (m >= lv)

    alert = (
        F.when(at_or_above("level3"), 3).when(at_or_above("level2"), 2).when(at_or_above("level1"), 1)
    )
    return (
        pts.filter(~F.isnan(m))
        .withColumn("alert_level", alert.cast("int"))
        .filter(F.col("alert_level").isNotNull())
        .select("key", "name", "record_time", "ingest_ts", "measurement", "alert_level")
    )


def exceedance_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive delimited readings at or above alert level 1."""
    pts = gauge.delimited_feed_points(spark, root)
    first = pts.groupBy("name", "record_time").agg(
        F.min(F.struct("ingest_ts", "measurement", "level1")).alias("__f")
    )
    first = first.select(
        "name", "record_time",
        F.col("__f.measurement").alias("measurement"),
        F.col("__f.level1").cast("double").alias("level1"),
    ).filter(F.col("name").isNotNull())
    m = F.col("measurement")
    above = F.coalesce(F.col("level1").isNotNull() & ~F.isnan(m) & (m >= F.col("level1")), F.lit(False))
    flagged = first.withColumn("above", above)
    prev = series.with_previous(flagged, ["name"], "record_time", ["above"])
    starts = prev.withColumn(
        "__start", F.when(F.col("above") & ~F.coalesce(F.col("prev_above"), F.lit(False)), F.col("record_time"))
    )
    runs = series.running_max_before(starts, ["name"], "record_time", F.col("__start"), "episode")
    return (
        runs.filter(F.col("above"))
        .groupBy("name", F.col("episode").alias("start_time"))
        .agg(
            F.max("record_time").alias("end_time"),
            F.count(F.lit(1)).alias("n_points"),
            F.max("measurement").alias("peak"),
        )
    )


HISTORY_COLUMNS = [
    "key", "valid_from", "valid_to", "line", "valid",
    "mnw", "mhw", "average", "level1", "level2", "level3", "lon", "lat",
]


def station_version_history(spark: SparkSession, root: str) -> DataFrame:
    return _version_history(spark, root).select(*HISTORY_COLUMNS)


def _version_history(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Validity history of every delimited-feed station version; a repeat of
    the previous line of its key is merged into that version."""
    from riverline.operators.delimited import locate_stations, parse_station_attributes, THRESHOLDS

    lines = gauge.keyed_station_lines(spark, root, settings)
    w = Window.partitionBy("key").orderBy("ingest_ts", "partition", "offset")
    changes = lines.withColumn("__prev_line", F.lag("line").over(w)).filter(
        F.col("__prev_line").isNull() | (F.col("__prev_line") != F.col("line"))
    )
    versions = version_intervals(changes, "key")
    attrs = locate_stations(parse_station_attributes(versions), settings.utm_zone)
    return attrs.select(
        "key", "partition", "offset", "valid_from", "valid_to", "line", "valid", *THRESHOLDS, "lon", "lat", "easting", "northing",
    )


def station_moves(spark: SparkSession, root: str) -> DataFrame:
    hist = _version_history(spark, root)
    w = Window.partitionBy("key").orderBy("valid_from", "partition", "offset")
    prev = hist.withColumn("__pe", F.lag("easting").over(w)).withColumn("__pn", F.lag("northing").over(w))
    both = (
        F.col("easting").isNotNull() & F.col("northing").isNotNull()
        & F.col("__pe").isNotNull() & F.col("__pn").isNotNull()
    )
    moved = (F.col("easting") != F.col("__pe")) | (F.col("northing") != F.col("__pn"))
    return prev.filter(both & moved).select(
        "key",
        F.col("valid_from").alias("changed_at"),
        (F.col("easting").cast("double") - F.col("__pe").cast("double")).alias("d_easting"),
        (F.col("northing").cast("double") - F.col("__pn").cast("double")).alias("d_northing"),
    )


def station_freshness_alerts(spark: SparkSession, root: str, stale_minutes: float = 120, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Per feed and station, the age of the newest kept reading against the
    latest arrival of all, and whether it is over ``stale_minutes``."""
    levels = _levels(spark, root)
    newest = levels.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
    now = wall_clock(F.timestamp_micros(F.lit(newest).cast("long")), settings.local_zone)
    last = levels.groupBy("feed", "station").agg(F.max("record_time").alias("last_time"))
    aged = last.withColumn("age_minutes", F.timestamp_diff("MICROSECOND", F.col("last_time"), now) / 60e6)
    return aged.withColumn("stale", F.col("age_minutes") > stale_minutes)
