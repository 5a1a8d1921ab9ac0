"""An archive of all readings of both feeds with two times: when a level was measured,
and from when to when the archive took it for true.

Feeds correct readings, and corrections arrive late and out of order.  The archive keeps
every reading, also those that repeat the value before: one that arrives late may come
between two equal ones, and both then count.  Revisions are numbered anew in the days
that new readings fall on; other days are neither read nor written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverline.operators.delimited import parse_delimited_readings
from riverline.operators.json_feed import parse_json_readings
from riverline.plans import delimited_feed, json_feed
from riverline.session import materialize, work_path
from riverline.settings import GAUGE, LEVEL
from riverline.sources.day_tables import read_days, write_days

READING = ["feed", "station", "record_time"]
ARRIVAL = ["known_from", "partition", "offset", "pos"]
ARCHIVE_SCHEMA = (
    "feed STRING, station STRING, record_time TIMESTAMP_NTZ, measurement DOUBLE, known_from TIMESTAMP, "
    "partition INT, offset BIGINT, pos INT, revision INT, known_to TIMESTAMP, day DATE"
)
REVISION_COLUMNS = ["feed", "station", "record_time", "revision", "measurement", "known_from", "known_to"]


def readable(spark: SparkSession, root: str) -> DataFrame:
    """Every reading of both feeds with a time and a level, fresh or not, station known or not."""
    gauge = parse_delimited_readings(delimited_feed.keyed_lines(spark, root)).withColumn("pos", F.lit(None).cast("int"))
    level = parse_json_readings(json_feed.exploded(spark, root))

    def shared(readings: DataFrame, feed: str, station: str) -> DataFrame:
        return readings.where("record_time is not null and measurement is not null").select(
            F.lit(feed).alias("feed"), F.col(station).alias("station"), "record_time", "measurement", F.col("ingest_ts").alias("known_from"), "partition", "offset", "pos"
        )

    return shared(gauge, GAUGE, "key").unionByName(shared(level, LEVEL, "station_id"))


def revised(readings: DataFrame) -> DataFrame:
    """The readings with ``revision`` and ``known_to``, both null where a reading repeats the value before it."""
    arrived = Window.partitionBy(*READING).orderBy(*ARRIVAL)
    latest_first = Window.partitionBy(*READING).orderBy(*[F.desc(c) for c in ARRIVAL])
    changed = readings.withColumn("new", ~F.lag("measurement").over(arrived).eqNullSafe(F.col("measurement")))
    number = F.count_if("new").over(arrived.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    next_change = F.min(F.when(F.col("new"), F.col("known_from"))).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    return changed.select(*readings.columns, F.when(F.col("new"), number).alias("revision"), F.when(F.col("new"), next_change).alias("known_to"))


def merge(spark: SparkSession, path: str, incoming: DataFrame) -> int:
    """Add readings to the archive at ``path``, each once however often it comes; returns
    how many were new.  Without new ones nothing is written."""
    incoming = materialize(incoming.withColumn("day", F.to_date("record_time")), "archive-incoming")
    days = [str(r[0]) for r in incoming.select("day").distinct().collect()]
    known = read_days(spark, path, ARCHIVE_SCHEMA, days).drop("revision", "known_to")
    record = [F.col(f"i.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ("day", "feed", "partition", "offset", "pos")]
    new = materialize(incoming.alias("i").join(known.alias("k"), record, "left_anti").dropDuplicates(["feed", "partition", "offset", "pos"]), "archive-new")
    added = new.count()
    if added:
        touched = new.select("day").distinct()
        write_days(spark, path, revised(known.join(touched, "day", "left_semi").select(*new.columns).unionByName(new)))
    return added


def revisions(spark: SparkSession, path: str) -> DataFrame:
    """The history of every reading; rows with null ``known_to`` hold its current value."""
    return read_days(spark, path, ARCHIVE_SCHEMA).where("revision is not null").select(*REVISION_COLUMNS)


def reading_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive of all readings in ``root``; they are merged twice to show that this changes nothing."""
    path = work_path(spark, "reading-archive")
    readings = materialize(readable(spark, root), "readable")
    merge(spark, path, readings)
    if merge(spark, path, readings):
        raise RuntimeError("the same readings were archived twice")
    return revisions(spark, path)
