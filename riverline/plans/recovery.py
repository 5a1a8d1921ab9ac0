"""Readings that were lost for want of a usable station record, recovered once one has come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.functions import jsonf
from riverline.operators.delimited import MIN_READING_FIELDS, THRESHOLDS, clock, locate_stations, parse_station_attributes, stale
from riverline.operators.joins import join_next
from riverline.operators.json_feed import station_record_fields
from riverline.plans import delimited_feed as gauge
from riverline.plans import json_feed as level
from riverline.session import materialize, work_path
from riverline.settings import DEFAULT, GAUGE, LEVEL, FeedSettings
from riverline.sources.sinks import read_keyed, write_keyed

STATION_MISSING = ["no_station", "bad_station"]
STATION_ORDER = {"ingest_ts": "station_ts", "partition": "station_partition", "offset": "station_offset"}
RECOVERED_COLUMNS = ["feed", "key", "name", "record_time", "measurement", "lon", "lat", "reject_reason", "ingest_ts", "station_ts"]


def _sound_but_for_station(checked: DataFrame, settings: FeedSettings) -> DataFrame:
    """Rejected readings that nothing but their station record stood in the way of."""
    old = stale(F.col("record_time"), clock(settings.now), settings.local_zone, settings.max_age_hours)
    return checked.where(F.col("reject_reason").isin(STATION_MISSING) & F.col("record_time").isNotNull() & F.col("measurement").isNotNull() & ~old)


def recoverable_gauge(checked: DataFrame, station_lines: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Lost readings of the delimited feed with the first valid station line after them."""
    lost = _sound_but_for_station(checked, settings).where(F.col("n_fields") >= MIN_READING_FIELDS).select(
        "key", "name", "record_time", "measurement", "reject_reason", "ingest_ts", "partition", "offset", F.lit(None).cast("int").alias("pos")
    )
    usable = locate_stations(parse_station_attributes(station_lines).where("valid"), settings.utm_zone)
    stations = usable.select(F.col("key").alias("station_key"), *[F.col(c).alias(name) for c, name in STATION_ORDER.items()], *THRESHOLDS, "lon", "lat")
    return join_next(lost, stations, "key", "station_key")


def recoverable_level(checked: DataFrame, station_records: DataFrame, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Lost readings of the JSON feed with the first named station record after them."""
    lost = _sound_but_for_station(checked, settings).where("json_ok").select(
        "station_id", "record_time", "measurement", "reject_reason", "ingest_ts", "partition", "offset", "pos"
    )
    fields = station_records.withColumn("v", jsonf.parse(F.col("record"))).select("*", *station_record_fields(F.col("v")))
    stations = fields.where("name is not null").select(
        F.col("station_id").alias("station_key"), F.upper("name").alias("key"), *[F.col(c).alias(name) for c, name in STATION_ORDER.items()], *level.RECORD_COLUMNS
    )
    return join_next(lost, stations, "station_id", "station_key")


def first_unknown(recoverable: DataFrame, points: DataFrame) -> DataFrame:
    """The earliest reading of each name and time that ``points`` does not have yet."""
    arrival = F.struct("ingest_ts", "partition", "offset", "pos", F.struct(*recoverable.columns).alias("row"))
    earliest = recoverable.groupBy("name", "record_time").agg(F.min(arrival).alias("first")).select("first.row.*")
    return earliest.join(points.select("name", "record_time"), ["name", "record_time"], "left_anti")


def append_recovered(recoverable: DataFrame, path: str, columns: list[str], schema: str) -> DataFrame:
    """Append the readings still missing in the points table at ``path`` and return them.
    What was appended before is in the table, so no reading is ever added twice."""
    spark = recoverable.sparkSession
    new = materialize(first_unknown(recoverable, read_keyed(spark, path, columns, schema)), "recovered")
    write_keyed(new.select(*columns), path, mode="append")
    return new


def recover_missed_readings(spark: SparkSession, root: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Run both feeds, then add the readings to their points tables that only wanted a
    station record which came later.  Adding is tried twice to show that nothing repeats."""
    out = []
    for feed, plan in ((GAUGE, gauge), (LEVEL, level)):
        checked = plan.checked_table(spark, root, settings)
        path = work_path(spark, f"{feed}-points")
        write_keyed(plan.dedup_points(plan.staged_points(checked), settings).select(*plan.POINT_COLUMNS), path)
        if feed == GAUGE:
            found = recoverable_gauge(checked, gauge.keyed_station_lines(spark, root, settings), settings)
        else:
            found = recoverable_level(checked, level.station_records(level._inputs(spark, root, settings)[1]), settings)
        new = append_recovered(found, path, plan.POINT_COLUMNS, plan.POINT_TABLE)
        if not append_recovered(found, path, plan.POINT_COLUMNS, plan.POINT_TABLE).isEmpty():
            raise RuntimeError("readings were recovered twice")
        out.append(new.withColumn("feed", F.lit(feed)).select(*RECOVERED_COLUMNS))
    return out[0].unionByName(out[1])
