"""Persistent tables laid out by day, of which a merge rewrites only some days.

Every merge is a folder that holds the whole content of the days it touched.  A day's
rows are those of the last complete merge that has it, so readers never see half a
merge, a failed one leaves the table as it was, and no file is ever changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverline.sources.tables import _fs

MERGE, DAY = "merge=", "day="


def merges(spark: SparkSession, path: str) -> dict[int, list[str]]:
    """The complete merges by number, with the days of each."""
    fs, root = _fs(spark, path)
    out = {}
    for merge in fs.listStatus(root) if fs.exists(root) else []:
        name = merge.getPath().getName()
        if name.startswith(MERGE) and fs.exists(merge.getPath().suffix("/_SUCCESS")):
            days = [d.getPath().getName() for d in fs.listStatus(merge.getPath())]
            out[int(name[len(MERGE) :])] = [d[len(DAY) :] for d in days if d.startswith(DAY)]
    return out


def read_days(spark: SparkSession, path: str, schema: str, days: list[str] | None = None) -> DataFrame:
    """The table's rows, of the given days only if ``days`` is set.  ``schema`` names all its columns, ``day DATE`` included."""
    newest = {day: merge for merge, of in sorted(merges(spark, path).items()) for day in of}
    wanted = newest if days is None else newest.keys() & set(days)
    if not wanted:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{MERGE}{newest[d]:06d}/{DAY}{d}" for d in sorted(wanted)]
    rows = spark.read.schema(f"{schema}, merge INT").option("basePath", path).parquet(*folders)
    return rows.select(*spark.createDataFrame([], schema).columns)


def write_days(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Make ``rows`` the whole content of the days (column ``day``) that occur in them.
    Rows of one day are gathered into files of a fair size, whatever the number of tasks."""
    number = max(merges(spark, path), default=0) + 1
    # An unfinished merge may have left files under this number.
    rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{path}/{MERGE}{number:06d}")
