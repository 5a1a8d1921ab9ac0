"""Spark session settings the jobs expect, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  The session time zone is pinned to UTC so that
# instants convert to wall-clock times exactly; AQE re-plans joins at run time
# (broadcast conversion, skewed-partition splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their intermediate tables and streaming checkpoints below it,
    so they survive the loss of any executor.  When the session names none,
    a folder inside the session's warehouse (the cluster's shared table
    storage) is registered as the checkpoint folder."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        d = f"{warehouse}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one intermediate table of this run."""
    return f"{checkpoint_dir(spark)}/riverline/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Cuts lineage so that a lost executor never recomputes upstream stages, and
    lets one result feed several later steps without running it twice."""
    spark = df.sparkSession
    path = work_path(spark, name)
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)
