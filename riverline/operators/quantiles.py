"""Exact and approximate quantiles per group.

``nearest_rank`` is exact and never gathers a group in one task: the values
are sorted globally (range partitioning spreads even a single huge group over
many tasks), every row gets its global position from per-partition counts,
and the value at rank ``ceil(q * n)`` of each group is then picked with an
equi-join on (group, position).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_POS_MASK = (1 << 33) - 1


def nearest_rank(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Per group ``keys``, for each ``name: q`` the smallest ``value`` with at
    least a share ``q`` of the group's non-null values at or below it.

    Returns ``keys`` plus one column per quantile; groups without values are
    absent."""
    keys = list(keys)
    spark = df.sparkSession
    ordered = (
        df.filter(F.col(value).isNotNull())
        .select(*keys, value)
        .orderBy(*keys, value)
        .select(
            *keys,
            value,
            F.spark_partition_id().alias("__pid"),
            (F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK))).alias("__pos"),
        )
        .checkpoint()
    )
    sizes = sorted((r["__pid"], r["count"]) for r in ordered.groupBy("__pid").count().collect())
    bases, run = [], 0
    for pid, cnt in sizes:
        bases.append((pid, run))
        run += cnt
    base_df = spark.createDataFrame(bases or [(0, 0)], "__pid INT, __base BIGINT")
    indexed = ordered.join(F.broadcast(base_df), "__pid").withColumn("__idx", F.col("__base") + F.col("__pos"))
    groups = indexed.groupBy(*keys).agg(F.min("__idx").alias("__start"), F.count(F.lit(1)).alias("__n"))
    targets = None
    for name, q in quantiles.items():
        rank = F.greatest(F.ceil(F.lit(q) * F.col("__n")).cast("bigint"), F.lit(1))
        t = groups.select(*keys, F.lit(name).alias("__q"), (F.col("__start") + rank - 1).alias("__idx"))
        targets = t if targets is None else targets.unionByName(t)
    picked = indexed.join(targets, [*keys, "__idx"]).select(*keys, "__q", value)
    return picked.groupBy(*keys).pivot("__q", list(quantiles)).agg(F.first(value))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float], rank_error: float
) -> DataFrame:
    """Per group, values whose rank is within ``rank_error * n`` of the exact
    nearest rank (Greenwald-Khanna sketches merged map-side), plus exact ``n``."""
    accuracy = max(100, int(math.ceil(2.0 / rank_error)))
    qs = list(quantiles.values())
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.col(value)).alias("n"),
        F.percentile_approx(value, qs, accuracy).alias("__qs"),
    )
    return agg.select(*keys, "n", *[F.col("__qs")[i].alias(name) for i, name in enumerate(quantiles)])
