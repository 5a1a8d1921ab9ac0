"""Parsing and checks of the delimited feed.

Measurement line:  ``name;yyyy-MM-dd HH:mm:ss;<unused>;measurement[;...]``
Station line:      ``name;number;mnw;mhw;average;level1;level2;level3;water;easting;northing``

Fields are split on ``;`` with trailing empty fields removed first; no
quoting.  Thresholds are optional (empty is unset); coordinates are UTM
metres and are rounded to FLOAT, as the feed has always stored them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverline.functions.geo import utm_to_wgs84
from riverline.functions.text import field, optional_decimal, parse_decimal, split_fields
from riverline.functions.times import parse_local_seconds, wall_clock

THRESHOLDS = ["mnw", "mhw", "average", "level1", "level2", "level3"]
MIN_READING_FIELDS = 4
MIN_STATION_FIELDS = 11


def parse_delimited_readings(lines: DataFrame) -> DataFrame:
    """Keyed measurement lines to ``partition, offset, key, name, n_fields,
    record_time, measurement, ingest_ts``.

    ``record_time`` is null unless field 1 is exactly ``yyyy-MM-dd HH:mm:ss``
    with a real date and time; ``measurement`` is null unless field 3 is a
    decimal number."""
    fields = split_fields(F.col("line"))
    return lines.select(
        "partition",
        "offset",
        "key",
        field(fields, 0).alias("name"),
        F.size(fields).alias("n_fields"),
        parse_local_seconds(field(fields, 1)).alias("record_time"),
        parse_decimal(field(fields, 3), "double").alias("measurement"),
        "ingest_ts",
    )


def filter_missing_measurement(lines: DataFrame, min_fields: int = MIN_READING_FIELDS) -> DataFrame:
    """Keep lines with at least ``min_fields`` fields, trailing empty ones not counted."""
    return lines.filter(F.size(split_fields(F.col("line"))) >= min_fields)


def clock(now: datetime | None, ingest_ts: str = "ingest_ts") -> Column:
    """The instant that a reading's age counts against: ``now``, or its arrival."""
    return F.col(ingest_ts) if now is None else F.lit(now).cast("timestamp")


def stale(record_time: Column, ingest_ts: Column, zone: str, max_age_hours: int) -> Column:
    """True when a reading is older than ``max_age_hours`` against the wall
    clock (in ``zone``) at its arrival.  Exactly that old, or in the future, is
    fresh."""
    now = wall_clock(ingest_ts, zone)
    return record_time < now - F.make_dt_interval(F.lit(0), F.lit(max_age_hours))


def filter_fresh(
    readings: DataFrame,
    zone: str = "Europe/Berlin",
    max_age_hours: int = 8,
    record_time: str = "record_time",
    ingest_ts: str = "ingest_ts",
    now: datetime | None = None,
) -> DataFrame:
    """Keep readings with a time that is no more than ``max_age_hours`` older
    than the wall clock at arrival, or at the instant ``now`` if given."""
    rt = F.col(record_time)
    return readings.filter(rt.isNotNull() & ~stale(rt, clock(now, ingest_ts), zone, max_age_hours))


def parse_station_attributes(lines: DataFrame) -> DataFrame:
    """Keyed station lines to their thresholds, coordinates and a ``valid`` flag.

    ``valid`` is false when a non-empty threshold does not parse, the line has
    under 11 fields, or a coordinate does not parse; the failing field is
    null.  Other input columns pass through."""
    fields = split_fields(F.col("line"))
    parsed = {}
    oks = []
    for i, name in enumerate(THRESHOLDS, start=2):
        value, ok = optional_decimal(field(fields, i), "float")
        parsed[name] = value
        oks.append(ok)
    easting = parse_decimal(field(fields, 9), "float")
    northing = parse_decimal(field(fields, 10), "float")
    valid = (F.size(fields) >= MIN_STATION_FIELDS) & easting.isNotNull() & northing.isNotNull()
    for ok in oks:
        valid = valid & ok
    return lines.select(
        "*",
        *[c.alias(n) for n, c in parsed.items()],
        easting.alias("easting"),
        northing.alias("northing"),
        valid.alias("valid"),
    )


def locate_stations(stations: DataFrame, zone: int = 32) -> DataFrame:
    """Add ``lon`` and ``lat`` from FLOAT ``easting`` / ``northing``."""
    return utm_to_wgs84(stations, "easting", "northing", zone=zone)
