"""How long changes of the water level take from one station of a river to the next.

Hourly levels of neighbouring stations are correlated at every lag of up to a day either
way.  Levels meet by pair of neighbours and day, never station by station with all others,
and each pair of hours goes straight into the running moments of its lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverline.functions import jsonf
from riverline.functions.times import HOUR_US, is_finite, ntz_micros
from riverline.operators.json_feed import station_record_fields
from riverline.plans import json_feed

MAX_LAG, MIN_HOURS = 24, 24


def neighbours(records: DataFrame) -> DataFrame:
    """Consecutive stations of each water by kilometre, from current station records
    (``station_id``, ``record``): ``water, station_a, station_b, distance_km``."""
    stations = records.select("station_id", jsonf.parse(F.col("record")).alias("v")).select("station_id", *station_record_fields(F.col("v")))
    along = Window.partitionBy("water").orderBy("km", "station_id")
    return stations.where("water is not null and km is not null").select(
        "water", F.col("station_id").alias("station_a"), F.lead("station_id").over(along).alias("station_b"), (F.lead("km").over(along) - F.col("km")).alias("distance_km")
    ).where("station_b is not null")


def hourly_levels(points: DataFrame) -> DataFrame:
    """Mean finite level per ``station_id`` and ``hour`` (whole hours of local time since 1970)."""
    hour = F.floor(ntz_micros(F.col("record_time")) / HOUR_US)
    return points.where(is_finite(F.col("measurement"))).groupBy("station_id", hour.alias("hour")).agg(F.avg("measurement").alias("level"))


def lag_correlations(pairs: DataFrame, hourly: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """For every pair (``station_a``, ``station_b``) and ``lag_hours``, the ``correlation`` of a's
    level with b's so many hours later and ``n_hours``, the hours in which both exist.
    ``correlation`` is null where either side never changes."""
    span = max(24, max_lag)
    a = pairs.select("station_a", "station_b").join(hourly.withColumnsRenamed({"station_id": "station_a", "hour": "hour_a", "level": "level_a"}), "station_a")
    b = pairs.select("station_a", "station_b").join(hourly.withColumnsRenamed({"station_id": "station_b", "hour": "hour_b", "level": "level_b"}), "station_b")
    own = F.floor(F.col("hour_a") / span).alias("day")
    around = F.explode(F.sequence(F.floor((F.col("hour_b") - max_lag) / span), F.floor((F.col("hour_b") + max_lag) / span))).alias("day")
    lag = F.col("hour_b") - F.col("hour_a")
    met = a.select("*", own).join(b.select("*", around), ["station_a", "station_b", "day"]).where(lag.between(-max_lag, max_lag))
    changes = (F.min("level_a") < F.max("level_a")) & (F.min("level_b") < F.max("level_b"))
    return met.groupBy("station_a", "station_b", lag.cast("int").alias("lag_hours")).agg(
        F.when(changes, F.covar_pop("level_a", "level_b") / (F.stddev_pop("level_a") * F.stddev_pop("level_b"))).alias("correlation"), F.count("*").alias("n_hours")
    )


def travel_times(records: DataFrame, points: DataFrame, max_lag: int = MAX_LAG, min_hours: int = MIN_HOURS) -> DataFrame:
    """The lag of greatest correlation for every pair of neighbours that has one from
    ``min_hours`` hours or more.  Equal correlations (to twelve decimals) go to the shorter
    lag, then the negative one."""
    pairs = neighbours(records)
    every = lag_correlations(pairs, hourly_levels(points), max_lag).where(F.col("correlation").isNotNull() & (F.col("n_hours") >= min_hours))
    best = F.min(F.struct((-F.round("correlation", 12)).alias("r"), F.abs("lag_hours").alias("d"), "lag_hours", "correlation", "n_hours"))
    found = every.groupBy("station_a", "station_b").agg(best.alias("best"))
    return pairs.join(found, ["station_a", "station_b"]).select("water", "station_a", "station_b", "distance_km", "best.lag_hours", "best.correlation", "best.n_hours")


def river_travel_times(spark: SparkSession, root: str) -> DataFrame:
    return travel_times(json_feed.latest_station_records(spark, root), json_feed.json_feed_points(spark, root))
