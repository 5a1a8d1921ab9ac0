"""Reports on how stations write their lines and how the feeds' stations match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.functions import jsonf
from riverline.functions.text import DECIMAL_PATTERN, field, split_fields
from riverline.functions.times import parse_local_seconds
from riverline.operators.changelog import changelog_latest
from riverline.operators.delimited import locate_stations, parse_station_attributes
from riverline.plans import delimited_feed as gauge
from riverline.plans import json_feed as level

EARTH_RADIUS_KM = 6371.0


def field_profile(lines: DataFrame) -> DataFrame:
    """Per key, how keyed measurement lines write their measurement: each line
    counts as one of missing, plain, exponent, not finite, comma, words or other."""
    fields = split_fields(F.col("line"))
    cut = lines.select("key", field(fields, 3).alias("raw"), parse_local_seconds(field(fields, 1)).alias("record_time"))
    cut = cut.withColumn("value", F.coalesce(F.trim("raw"), F.lit("")))
    value = F.col("value")
    one_comma = F.length(value) - F.length(F.replace(value, F.lit(","), F.lit(""))) == 1
    kind = (
        F.when(value == "", "missing")
        .when(value.rlike(DECIMAL_PATTERN) & value.rlike("[NI]"), "not_finite")
        .when(value.rlike(DECIMAL_PATTERN) & value.rlike("[eE]"), "exponent")
        .when(value.rlike(DECIMAL_PATTERN), "plain")
        .when(one_comma & F.translate(value, ",", ".").rlike(DECIMAL_PATTERN), "comma")
        .when(~value.rlike("[0-9]"), "words")
        .otherwise("other")
    )
    kinds = ["missing", "plain", "exponent", "not_finite", "comma", "words", "other"]
    return cut.withColumn("kind", kind).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds],
        F.count_if((value != "") & (F.col("raw") != value)).alias("n_padded"),
        F.count_if(F.col("record_time").isNull()).alias("n_bad_time"),
    )


def gauge_lines_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return field_profile(gauge.keyed_lines(spark, root))


def distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance of two points in degrees; null unless all are numbers."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    half += F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))
    return F.when(~F.isnan(lon1 + lat1 + lon2 + lat2), distance)


def cross_feed_station_match(spark: SparkSession, root: str) -> DataFrame:
    """Current stations of both feeds with the same upper-cased name."""
    lines = changelog_latest(gauge.keyed_station_lines(spark, root), "key")
    g = locate_stations(parse_station_attributes(lines)).select("key", F.col("lon").alias("g_lon"), F.col("lat").alias("g_lat"))
    fields = dict(zip(level.STATION_FIELD_NAMES, level.station_record_fields(F.col("parsed")), strict=True))
    records = level.latest_station_records(spark, root).withColumn("parsed", jsonf.parse(F.col("record")))
    lv = records.select("station_id", *[fields[c] for c in ("name", "lon", "lat")]).withColumn("key", F.upper("name"))
    return g.join(lv, "key").select("key", "station_id", distance_km(*map(F.col, ("g_lon", "g_lat", "lon", "lat"))).alias("distance_km"))
