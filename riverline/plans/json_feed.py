"""The JSON feed: measurement batches and JSON station records to unique points.

Stages, in order:

1. every distinct batch record is decoded; batches that cannot be split are
   rejected whole (``bad_envelope``), the rest are cut into elements;
2. every element is parsed on its own (time, value);
3. every distinct station record becomes a version with the arrival
   interval in which it is in force; a null record deletes the station;
4. elements are as-of joined (left join) to the version in force at their
   batch's arrival and overlaid with their own time and value;
5. the first failing check names ``reject_reason``; valid points are keyed by
   upper-cased station name and redeliveries are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.functions import jsonf
from riverline.operators.changelog import changelog_latest, version_intervals
from riverline.operators.dedup import dedup_time_window
from riverline.operators.delimited import clock, stale
from riverline.operators.joins import join_asof
from riverline.operators.json_feed import (
    batch_ok,
    explode_json_batches,
    parse_json_readings,
    station_record_fields,
)
from riverline.settings import DEFAULT, FeedSettings
from riverline.sources.logs import (
    LEVEL_BATCHES,
    LEVEL_STATIONS,
    arrived_by,
    decode_envelope,
    distinct_records,
    read_topic,
)

RECORD_COLUMNS = ["name", "uuid", "number", "agency", "km", "lon", "lat", "water"]
POINT_COLUMNS = [
    "key", "name", "record_time", "measurement", "station_id",
    "uuid", "number", "agency", "km", "lon", "lat", "water", "ingest_ts",
]
POINT_SCHEMA = (
    "name STRING, record_time TIMESTAMP_NTZ, measurement DOUBLE, station_id STRING, uuid STRING, number STRING, "
    "agency STRING, km DOUBLE, lon DOUBLE, lat DOUBLE, water STRING, ingest_ts TIMESTAMP"
)
POINT_TABLE = f"key STRING, {POINT_SCHEMA}"
STAGED_COLUMNS = POINT_COLUMNS + ["partition", "offset", "pos"]
OVERLAY_COLUMNS = [
    "partition", "offset", "pos", "station_id", *RECORD_COLUMNS, "record_time", "measurement",
]
IDENTITY = ["name", "record_time"]
ARRIVAL = ["ingest_ts", "partition", "offset", "pos"]

REASONS = [
    "bad_envelope", "no_station", "bad_json", "bad_time",
    "stale", "bad_measurement", "bad_station",
]


def batch_records(batches_raw: DataFrame) -> DataFrame:
    """Distinct decoded batch records."""
    return decode_envelope(distinct_records(batches_raw))


def bad_batches(records: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Batches rejected whole: ``partition, offset, pos (null), station_id
    (null), ingest_ts, reject_reason``."""
    return records.filter(~batch_ok(F.col("key"), F.col("value"), settings.frame_chars)).select(
        "partition",
        "offset",
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("station_id"),
        "ingest_ts",
        F.lit("bad_envelope").alias("reject_reason"),
    )


def elements(records: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    return parse_json_readings(explode_json_batches(records, settings.frame_chars))


def station_records(stations_raw: DataFrame) -> DataFrame:
    """Distinct station records: ``station_id, record, ingest_ts, partition,
    offset``; records with a null key are skipped, a null record is a deletion."""
    return (
        decode_envelope(distinct_records(stations_raw))
        .filter(F.col("key").isNotNull())
        .select(
            F.col("key").alias("station_id"),
            F.col("value").alias("record"),
            "ingest_ts",
            "partition",
            "offset",
        )
    )


def station_versions(stations_raw: DataFrame) -> DataFrame:
    """Station versions with typed fields, ``deleted`` and validity interval.
    Columns other than the fields are prefixed ``station_``."""
    return versions_from_records(station_records(stations_raw))


def versions_from_records(recs: DataFrame) -> DataFrame:
    """``station_versions`` from ``station_records`` rows."""
    typed = recs.withColumn("__v", jsonf.parse(F.col("record"))).select(
        "station_id",
        "ingest_ts",
        "partition",
        "offset",
        F.col("record").isNull().alias("deleted"),
        *station_record_fields(F.col("__v")),
    )
    v = version_intervals(typed, "station_id")
    return v.select(
        F.col("station_id").alias("station_key"),
        F.col("partition").alias("station_partition"),
        F.col("offset").alias("station_offset"),
        F.col("deleted").alias("station_deleted"),
        *RECORD_COLUMNS,
        "valid_from",
        "valid_to",
    )


def check_elements(joined: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    is_stale = stale(F.col("record_time"), clock(settings.now), settings.local_zone, settings.max_age_hours)
    reason = (
        F.when(F.col("station_key").isNull() | F.col("station_deleted"), "no_station")
        .when(~F.col("json_ok"), "bad_json")
        .when(F.col("record_time").isNull(), "bad_time")
        .when(is_stale, "stale")
        .when(F.col("measurement").isNull(), "bad_measurement")
        .when(F.col("name").isNull(), "bad_station")
    )
    return joined.withColumn("reject_reason", reason)


def checked_elements(
    batches_raw: DataFrame,
    stations_raw: DataFrame | None,
    settings: FeedSettings = DEFAULT,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Every element of every distinct batch, with its station record and
    ``reject_reason``, plus one row per batch rejected whole (``pos`` null).
    ``versions`` (from ``station_versions``) replaces ``stations_raw`` when given."""
    if versions is None:
        versions = station_versions(stations_raw)
    records = batch_records(batches_raw)
    joined = join_asof(
        elements(records, settings),
        versions,
        "station_id",
        "station_key",
        "ingest_ts",
        how="left",
    )
    checked = check_elements(joined, settings).select(
        "partition",
        "offset",
        "pos",
        "station_id",
        F.upper("name").alias("key"),
        *RECORD_COLUMNS,
        "record_time",
        "measurement",
        "json_ok",
        "element",
        "ingest_ts",
        F.col("station_key").isNotNull().alias("has_record"),
        F.coalesce(F.col("station_deleted"), F.lit(False)).alias("record_deleted"),
        "reject_reason",
    )
    return checked.unionByName(bad_batches(records, settings), allowMissingColumns=True)


def staged_points(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reject_reason").isNull()).select(*STAGED_COLUMNS)


def reject_log(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "pos", "station_id", "reject_reason"
    )


def overlay(checked: DataFrame) -> DataFrame:
    """Elements joined to a present station record, overlaid with their own
    time and value."""
    return checked.filter(F.col("pos").isNotNull() & F.col("has_record") & ~F.col("record_deleted")).select(
        *OVERLAY_COLUMNS
    )


def dedup_points(staged: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    return dedup_time_window(
        staged, IDENTITY, "ingest_ts", ARRIVAL, settings.dedup_before_h, settings.dedup_after_h
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of topic tables.


def _inputs(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    return tuple(arrived_by(read_topic(spark, root, t), settings.now) for t in (LEVEL_BATCHES, LEVEL_STATIONS))


def checked_table(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    from riverline.session import materialize

    batches, stations = _inputs(spark, root, settings)
    return materialize(checked_elements(batches, stations, settings), "level-checked")


def staged_table(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    return staged_points(checked_table(spark, root, settings))


def exploded(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    batches, _ = _inputs(spark, root)
    return explode_json_batches(batch_records(batches), settings.frame_chars)


def latest_station_records(spark: SparkSession, root: str) -> DataFrame:
    """Current record per station id (deleted ids absent):
    ``station_id, record, updated_ts``."""
    _, stations = _inputs(spark, root)
    return changelog_latest(
        station_records(stations), "station_id", value_cols=("record",), deleted_when_null="record"
    ).select("station_id", "record", F.col("ingest_ts").alias("updated_ts"))


# ---------------------------------------------------------------------------
# Queries: each takes a session and the folder holding the topic tables.


def explode_json_batches_query(spark: SparkSession, root: str) -> DataFrame:
    return exploded(spark, root)


def parse_json_readings_query(spark: SparkSession, root: str) -> DataFrame:
    return parse_json_readings(exploded(spark, root)).select(
        "partition", "offset", "pos", "station_id", "json_ok", "record_time", "measurement", "ingest_ts"
    )


def join_overlay_station(spark: SparkSession, root: str) -> DataFrame:
    """Elements with the station record in force at their batch's arrival,
    overlaid with their own time and value."""
    return overlay(checked_table(spark, root))


def stage_json_points(spark: SparkSession, root: str) -> DataFrame:
    """Valid elements before dedup, written to a table keyed by station name."""
    from riverline.session import work_path
    from riverline.sources.sinks import read_keyed, write_keyed

    path = work_path(spark, "level-staged")
    write_keyed(staged_table(spark, root), path)
    return read_keyed(spark, path, STAGED_COLUMNS)


def rekey_by_name_query(spark: SparkSession, root: str) -> DataFrame:
    from riverline.operators.json_feed import rekey_by_name

    staged = staged_table(spark, root)
    return rekey_by_name(staged.drop("key")).select(*STAGED_COLUMNS)


def reject_log_json(spark: SparkSession, root: str) -> DataFrame:
    """Every element (or whole batch) that cannot become a point, with its
    first failing check; written to a side table."""
    from riverline.session import materialize

    return materialize(reject_log(checked_table(spark, root)), "level-rejects")


def run_feed(spark: SparkSession, root: str, out_dir: str, settings: FeedSettings = DEFAULT) -> dict[str, str]:
    """The whole batch job: rejects to ``out_dir/rejects``, deduplicated
    points keyed by station name to ``out_dir/points``."""
    from riverline.sources.sinks import write_keyed

    checked = checked_table(spark, root, settings)
    paths = {"rejects": f"{out_dir}/rejects", "points": f"{out_dir}/points"}
    reject_log(checked).write.mode("overwrite").parquet(paths["rejects"])
    write_keyed(dedup_points(staged_points(checked), settings).select(*POINT_COLUMNS), paths["points"])
    return paths


def json_feed_points(spark: SparkSession, root: str) -> DataFrame:
    """Fresh, duplicate-free readings of the JSON feed keyed by station name."""
    from riverline.session import work_path
    from riverline.sources.sinks import read_keyed

    paths = run_feed(spark, root, work_path(spark, "level-feed"))
    return read_keyed(spark, paths["points"], POINT_COLUMNS, POINT_TABLE)


def changelog_latest_level_stations(spark: SparkSession, root: str) -> DataFrame:
    return latest_station_records(spark, root)


def upsert_station_records(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge station records into a table of present stations: the last
    record per id wins and a null record deletes the id.  The table keeps
    deletions as rows (``record`` null) so that a later merge of older input
    cannot resurrect an id."""
    rows = incoming if current is None else current.unionByName(incoming)
    return changelog_latest(rows, "station_id", ("updated_ts", "partition", "offset"), ("record",))


def level_station_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every station record into a persistent table by id, deleting on
    a null record; the result lists the present stations with typed fields."""
    from riverline.session import work_path
    from riverline.sources.tables import merge_snapshot

    _, stations = _inputs(spark, root)
    incoming = station_records(stations).select(
        "station_id", "record", F.col("ingest_ts").alias("updated_ts"), "partition", "offset"
    )
    path = work_path(spark, "level-station-table")
    table = None
    for _ in range(2):
        table = merge_snapshot(spark, path, incoming, upsert_station_records)
    present = table.filter(F.col("record").isNotNull()).withColumn("__v", jsonf.parse(F.col("record")))
    fields = dict(zip(STATION_FIELD_NAMES, station_record_fields(F.col("__v"))))
    return present.select("station_id", fields["name"], fields["lon"], fields["lat"], "updated_ts")


STATION_FIELD_NAMES = ["name", "uuid", "number", "agency", "km", "lon", "lat", "water"]


def dst_ambiguous_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of one station and local time written with different UTC
    offsets, which collide once the offset is discarded."""
    from riverline.functions.times import iso_offset_text

    checked = checked_table(spark, root)
    valid = checked.filter(F.col("reject_reason").isNull()).withColumn(
        "offset_text",
        iso_offset_text(jsonf.string_field(jsonf.parse(F.col("element")), "$.timestamp")),
    )
    return (
        valid.groupBy("station_id", "record_time")
        .agg(
            F.countDistinct("offset_text").alias("n_offsets"),
            F.count(F.lit(1)).alias("n_readings"),
            F.min("measurement").alias("min_measurement"),
            F.max("measurement").alias("max_measurement"),
        )
        .filter(F.col("n_offsets") >= 2)
    )


def json_batch_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, how many elements survive validation and why the rest fail."""
    checked = checked_table(spark, root).filter(F.col("pos").isNotNull())
    counts = [
        F.sum(F.when(F.col("reject_reason") == r, 1).otherwise(0)).cast("bigint").alias(f"n_{r}")
        for r in REASONS[1:]
    ]
    return checked.groupBy("partition", "offset").agg(
        F.first("station_id").alias("station_id"),
        F.count(F.lit(1)).alias("n_elements"),
        F.sum(F.when(F.col("reject_reason").isNull(), 1).otherwise(0)).cast("bigint").alias("n_valid"),
        *counts,
    )


# Reference SQL (DuckDB) for ``changelog_latest_level_stations``: the last
# record per station id in arrival order; a null record deletes the id.
LATEST_STATION_RECORDS_SQL = """
WITH rec AS (
    SELECT DISTINCT topic, partition, "offset", decode(key) AS station_id,
           decode(value) AS record, timestamp
    FROM level_stations
    WHERE key IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM rec
)
SELECT station_id, record, timestamp AS updated_ts FROM ranked WHERE rn = 1 AND record IS NOT NULL
"""
