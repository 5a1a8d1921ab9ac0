"""Approximate summaries with bounded memory per group.

Each estimate is a mergeable sketch built map-side and combined in the
shuffle, so its cost per group does not grow with the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.functions.times import is_finite
from riverline.operators.quantiles import approx_quantiles
from riverline.plans import both_feeds, delimited_feed as gauge, reports


def approx_distinct_identities(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per feed and local reading date, the estimated number of distinct
    readings (name, record_time) that arrived valid, before dedup
    (HyperLogLog++ with relative standard deviation ``rsd``)."""
    staged = both_feeds.staged_both(spark, root)
    return staged.groupBy("feed", F.to_date("record_time").alias("day")).agg(
        F.approx_count_distinct(F.struct("name", "record_time"), rsd).alias("approx_identities")
    )


def approx_level_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and station: exact count, and median and 90th percentile water
    level with rank error under 1% of the count."""
    lv = reports._levels(spark, root).filter(is_finite(F.col("measurement")))
    return approx_quantiles(lv, ["feed", "station"], "measurement", {"p50": 0.5, "p90": 0.9}, 0.005)


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: exact count and arrival-latency percentiles with rank error
    under 0.5% of the count."""
    lat = reports._latency(spark, root)
    return approx_quantiles(
        lat, ["feed"], "latency_s", {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}, 0.001
    )


def approx_station_heavy_hitters(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Station keys carrying at least ``share`` of all measurement lines.

    Counting per key is a hash aggregate whose state is one counter per key,
    combined map-side, so the counts reported are exact; the threshold is
    applied against the exact total."""
    from riverline.session import materialize

    counts = materialize(
        gauge.keyed_lines(spark, root).groupBy("key").agg(F.count(F.lit(1)).alias("est_lines")), "key-counts"
    )
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.filter(F.col("est_lines") >= F.lit(share * total)).select("key", "est_lines")
