"""The delimited feed: measurement lines and station lines to unique, located points.

Stages, in order:

1. decode and key every distinct measurement record, parsing its fields
   (projection first, so only the parsed columns reach the shuffle that
   removes repeated records);
2. decode, key, parse and reproject every distinct station version once,
   and give it the arrival interval in which it is in force;
3. as-of join readings to versions (left join, so misses can be reported);
4. name the first failing check of each record (``reject_reason``);
5. valid rows are the staged points; remove redeliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.operators.changelog import changelog_latest, version_intervals
from riverline.operators.dedup import dedup_first_arrival, dedup_time_window
from riverline.operators.delimited import (
    MIN_READING_FIELDS,
    THRESHOLDS,
    clock,
    locate_stations,
    stale,
)
from riverline.operators.delimited import parse_station_attributes as parse_station_attributes_op
from riverline.operators.joins import join_asof, join_latest
from riverline.operators.preformat import (
    envelope_ok,
    key_measurement_lines,
    key_station_lines,
    line_key,
    measurement_line,
)
from riverline.functions.text import field, parse_decimal, split_fields
from riverline.functions.times import parse_local_seconds
from riverline.settings import DEFAULT, FeedSettings
from riverline.sources.logs import (
    GAUGE_LINES,
    GAUGE_STATIONS,
    arrived_by,
    decode_envelope,
    distinct_records,
    read_topic,
)

POINT_COLUMNS = [
    "key", "name", "record_time", "measurement",
    *THRESHOLDS,
    "lon", "lat", "ingest_ts",
]
POINT_SCHEMA = (
    "name STRING, record_time TIMESTAMP_NTZ, measurement DOUBLE, mnw FLOAT, mhw FLOAT, "
    "average FLOAT, level1 FLOAT, level2 FLOAT, level3 FLOAT, lon DOUBLE, lat DOUBLE, ingest_ts TIMESTAMP"
)
POINT_TABLE = f"key STRING, {POINT_SCHEMA}"
STAGED_COLUMNS = POINT_COLUMNS + ["partition", "offset"]
IDENTITY = ["name", "record_time"]
ARRIVAL = ["ingest_ts", "partition", "offset"]

REASONS = [
    "bad_envelope", "no_station", "no_measurement", "bad_time",
    "stale", "bad_measurement", "bad_station",
]


def parsed_lines(lines_raw: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Every distinct measurement record, parsed: ``partition, offset,
    envelope_ok, key, name, n_fields, record_time, measurement, ingest_ts``.
    ``key`` and the parsed fields are null when the envelope is bad.

    Built as successive projections so that each line is decoded, cut and
    split once (expressions inside conditional branches are not shared)."""
    rec = decode_envelope(lines_raw)
    ok = envelope_ok(F.col("value"), settings.frame_chars)
    cut = rec.select(
        "topic", "partition", "offset", "ingest_ts",
        ok.alias("envelope_ok"),
        F.when(ok, measurement_line(F.col("value"), settings.frame_chars)).alias("__line"),
    )
    split = cut.select(
        "*", line_key(F.col("__line")).alias("key"), split_fields(F.col("__line")).alias("__fields")
    ).drop("__line")
    fields = F.col("__fields")
    parsed = split.select(
        "topic",
        "partition",
        "offset",
        "envelope_ok",
        "key",
        field(fields, 0).alias("name"),
        F.size(fields).alias("n_fields"),
        parse_local_seconds(field(fields, 1)).alias("record_time"),
        parse_decimal(field(fields, 3), "double").alias("measurement"),
        "ingest_ts",
    )
    return distinct_records(parsed).drop("topic")


def station_versions(stations_raw: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Every distinct station version: parsed, reprojected once per version,
    with ``valid_from`` / ``valid_to``.  Columns are prefixed ``station_``."""
    keyed = key_station_lines(decode_envelope(distinct_records(stations_raw)), settings.frame_chars)
    return versions_from_lines(keyed, settings)


def versions_from_lines(keyed: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    """``station_versions`` from keyed station lines."""
    attrs = locate_stations(parse_station_attributes_op(keyed), settings.utm_zone)
    versions = version_intervals(attrs, "key")
    renamed = versions.select(
        *[F.col(c).alias(c if c in ("valid_from", "valid_to") else f"station_{c}") for c in versions.columns]
    )
    return renamed


def check_readings(readings: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Name the first failing check of each joined reading (null when valid)."""
    is_stale = stale(F.col("record_time"), clock(settings.now), settings.local_zone, settings.max_age_hours)
    reason = (
        F.when(~F.col("envelope_ok"), "bad_envelope")
        .when(F.col("station_key").isNull(), "no_station")
        .when(F.col("n_fields") < MIN_READING_FIELDS, "no_measurement")
        .when(F.col("record_time").isNull(), "bad_time")
        .when(is_stale, "stale")
        .when(F.col("measurement").isNull(), "bad_measurement")
        .when(~F.col("station_valid"), "bad_station")
    )
    return readings.withColumn("reject_reason", reason)


def checked_readings(
    lines_raw: DataFrame,
    stations_raw: DataFrame | None,
    settings: FeedSettings = DEFAULT,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Every distinct measurement record with its station version, point
    columns and ``reject_reason``.  ``versions`` (from ``station_versions``)
    replaces ``stations_raw`` when given."""
    if versions is None:
        versions = station_versions(stations_raw, settings)
    joined = join_asof(
        parsed_lines(lines_raw, settings),
        versions,
        "key",
        "station_key",
        "ingest_ts",
        how="left",
    )
    checked = check_readings(joined, settings)
    return checked.select(
        "partition",
        "offset",
        "key",
        "name",
        "n_fields",
        "record_time",
        "measurement",
        *[F.col(f"station_{c}").alias(c) for c in THRESHOLDS],
        F.col("station_lon").alias("lon"),
        F.col("station_lat").alias("lat"),
        "ingest_ts",
        "station_partition",
        "station_offset",
        "station_line",
        "reject_reason",
    )


def staged_points(checked: DataFrame) -> DataFrame:
    """Valid readings: one row per record, copies included."""
    return checked.filter(F.col("reject_reason").isNull()).select(*STAGED_COLUMNS)


def reject_log(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "key", "reject_reason"
    )


def dedup_points(staged: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Redeliveries removed by the time-window rule; identity is (name, record_time)."""
    return dedup_time_window(
        staged,
        IDENTITY,
        "ingest_ts",
        ARRIVAL,
        settings.dedup_before_h,
        settings.dedup_after_h,
    )


def first_arrivals(staged: DataFrame) -> DataFrame:
    return dedup_first_arrival(staged, IDENTITY, ARRIVAL)


# ---------------------------------------------------------------------------
# Jobs over a folder of topic tables.


def _inputs(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    return tuple(arrived_by(read_topic(spark, root, t), settings.now) for t in (GAUGE_LINES, GAUGE_STATIONS))


def checked_table(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    """``checked_readings`` written once to the work folder and read back."""
    from riverline.session import materialize

    lines, stations = _inputs(spark, root, settings)
    return materialize(checked_readings(lines, stations, settings), "gauge-checked")


def staged_table(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    return staged_points(checked_table(spark, root, settings))


def keyed_lines(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    lines, _ = _inputs(spark, root)
    return key_measurement_lines(decode_envelope(distinct_records(lines)), settings.frame_chars)


def keyed_station_lines(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    _, stations = _inputs(spark, root)
    return key_station_lines(decode_envelope(distinct_records(stations)), settings.frame_chars)


def latest_stations(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Current station line per key: ``key, line, updated_ts``."""
    return changelog_latest(keyed_station_lines(spark, root, settings), "key").select(
        "key", "line", F.col("ingest_ts").alias("updated_ts")
    )


def join_latest_lines(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    latest = latest_stations(spark, root, settings).select(
        F.col("key").alias("station_key"), F.col("line").alias("station_line")
    )
    return join_latest(keyed_lines(spark, root, settings), latest, "key", "station_key").select(
        "partition", "offset", "key", "station_line"
    )


def join_asof_lines(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    _, stations_raw = _inputs(spark, root)
    versions = version_intervals(keyed_station_lines(spark, root, settings), "key").select(
        F.col("key").alias("station_key"),
        F.col("partition").alias("station_partition"),
        F.col("offset").alias("station_offset"),
        F.col("line").alias("station_line"),
        "valid_from",
        "valid_to",
    )
    return join_asof(keyed_lines(spark, root, settings), versions, "key", "station_key").select(
        "partition", "offset", "key", "station_partition", "station_offset", "station_line"
    )


# ---------------------------------------------------------------------------
# Queries: each takes a session and the folder holding the topic tables.


def scan_keyed_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct measurement records with text key and value (invalid UTF-8 repaired)."""
    from riverline.sources.logs import scan_keyed_records as scan

    lines, _ = _inputs(spark, root)
    return scan(lines)


def preformat_delimited_lines(spark: SparkSession, root: str) -> DataFrame:
    """Keyed measurement and station lines, each written to its own table
    partitioned by key; returns both tables as read back."""
    from riverline.session import work_path
    from riverline.sources.sinks import check_written, read_keyed, write_keyed
    from riverline.operators.preformat import KEYED_COLUMNS

    out = []
    for kind, df in (("reading", keyed_lines(spark, root)), ("station", keyed_station_lines(spark, root))):
        path = work_path(spark, f"preformatted-{kind}")
        write_keyed(df, path)
        out.append(read_keyed(spark, path, KEYED_COLUMNS).withColumn("kind", F.lit(kind)))
    return out[0].unionByName(out[1]).select("kind", *KEYED_COLUMNS)


def parse_delimited_readings(spark: SparkSession, root: str) -> DataFrame:
    from riverline.operators.delimited import parse_delimited_readings as parse

    return parse(keyed_lines(spark, root))


def filter_missing_measurement(spark: SparkSession, root: str) -> DataFrame:
    from riverline.operators.delimited import filter_missing_measurement as keep

    return keep(keyed_lines(spark, root))


def filter_fresh(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    from riverline.operators.delimited import filter_fresh as keep

    return keep(parse_delimited_readings(spark, root), settings.local_zone, settings.max_age_hours)


def parse_station_attributes(spark: SparkSession, root: str) -> DataFrame:
    attrs = parse_station_attributes_df(keyed_station_lines(spark, root))
    return attrs.select(
        "partition", "offset", "key", *THRESHOLDS, "easting", "northing", "valid", "ingest_ts"
    )


def parse_station_attributes_df(lines: DataFrame) -> DataFrame:
    return parse_station_attributes_op(lines)


def reproject_utm_to_wgs84(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    attrs = parse_station_attributes(spark, root).filter(
        F.col("easting").isNotNull() & F.col("northing").isNotNull()
    )
    return locate_stations(attrs, settings.utm_zone).select(
        "partition", "offset", "key", "easting", "northing", "lon", "lat"
    )


def changelog_latest_gauge_stations(spark: SparkSession, root: str) -> DataFrame:
    return latest_stations(spark, root)


def station_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every station line into a persistent station table by key (the
    last line in arrival order wins).  The merge is run twice over the same
    input to show that re-running changes nothing."""
    from riverline.session import work_path
    from riverline.sources.tables import merge_snapshot

    incoming = keyed_station_lines(spark, root).select(
        "key", "line", F.col("ingest_ts").alias("updated_ts"), "partition", "offset"
    )
    path = work_path(spark, "gauge-station-table")
    table = None
    for _ in range(2):
        table = merge_snapshot(spark, path, incoming, upsert_latest_lines)
    return table.select("key", "line", "updated_ts")


def upsert_latest_lines(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge station lines into a table of the latest line per key."""
    rows = incoming if current is None else current.unionByName(incoming)
    return changelog_latest(rows, "key", ("updated_ts", "partition", "offset"), ("line",))


def join_station_latest(spark: SparkSession, root: str) -> DataFrame:
    return join_latest_lines(spark, root)


def join_station_asof(spark: SparkSession, root: str) -> DataFrame:
    return join_asof_lines(spark, root)


def stage_delimited_points(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings before dedup, written to a table keyed by station name."""
    from riverline.session import work_path
    from riverline.sources.sinks import read_keyed, write_keyed

    path = work_path(spark, "gauge-staged")
    write_keyed(staged_table(spark, root), path)
    return read_keyed(spark, path, STAGED_COLUMNS)


def reject_log_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Every measurement record that cannot become a point, with its first
    failing check; written to a side table."""
    from riverline.session import materialize

    return materialize(reject_log(checked_table(spark, root)), "gauge-rejects")


def drop_invalid_points(spark: SparkSession, root: str) -> DataFrame:
    return staged_table(spark, root)


def dedup_first_arrival_points(spark: SparkSession, root: str) -> DataFrame:
    return first_arrivals(staged_table(spark, root))


def dedup_time_window_points(spark: SparkSession, root: str) -> DataFrame:
    return dedup_points(staged_table(spark, root))


def run_feed(spark: SparkSession, root: str, out_dir: str, settings: FeedSettings = DEFAULT) -> dict[str, str]:
    """The whole batch job: validate every line, write rejects to
    ``out_dir/rejects``, dedup, write points keyed by station name to
    ``out_dir/points``.  Returns the table paths."""
    from riverline.sources.sinks import write_keyed

    checked = checked_table(spark, root, settings)
    paths = {"rejects": f"{out_dir}/rejects", "points": f"{out_dir}/points"}
    reject_log(checked).write.mode("overwrite").parquet(paths["rejects"])
    write_keyed(dedup_points(staged_points(checked), settings).select(*POINT_COLUMNS), paths["points"])
    return paths


def delimited_feed_points(spark: SparkSession, root: str) -> DataFrame:
    """Fresh, located, duplicate-free readings of the delimited feed."""
    from riverline.session import work_path
    from riverline.sources.sinks import read_keyed

    paths = run_feed(spark, root, work_path(spark, "gauge-feed"))
    return read_keyed(spark, paths["points"], POINT_COLUMNS, POINT_TABLE)


def sink_keyed_records(spark: SparkSession, root: str) -> DataFrame:
    """Keyed measurement lines written to a table partitioned by key, read back."""
    from riverline.session import work_path
    from riverline.sources.sinks import check_written, read_keyed, write_keyed
    from riverline.operators.preformat import KEYED_COLUMNS

    path = work_path(spark, "gauge-keyed-lines")
    lines = keyed_lines(spark, root).select(*KEYED_COLUMNS)
    write_keyed(lines, path)
    return check_written(lines, read_keyed(spark, path, KEYED_COLUMNS))


def sink_typed_points(spark: SparkSession, root: str) -> DataFrame:
    """Points encoded as key plus JSON text, written keyed, read back and decoded."""
    from riverline.session import work_path
    from riverline.sources.sinks import check_written, decode_json, encode_json, read_keyed, write_keyed

    path = work_path(spark, "gauge-typed-points")
    points = delimited_feed_points(spark, root)
    write_keyed(encode_json(points), path)
    return check_written(points, decode_json(read_keyed(spark, path, ["key", "value"]), POINT_SCHEMA).select(*POINT_COLUMNS))
