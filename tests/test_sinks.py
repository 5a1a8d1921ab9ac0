"""Rows read back from a sink are held against those written (made-up readings)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riverline import session
from riverline.plans import both_feeds, reports
from riverline.sources.sinks import check_written, read_keyed, write_keyed
from tests.conftest import utc


def test_lost_repeated_and_changed_rows_are_noticed(spark, tmp_path):
    rows = spark.createDataFrame([("A", 1.5), ("A", 1.5), ("B", float("nan")), (None, None)], "key string, level double")
    write_keyed(rows, str(tmp_path / "points"))
    back = read_keyed(spark, str(tmp_path / "points"), ["key", "level"])
    assert check_written(rows, back).count() == 4
    for wrong in (back.distinct(), back.union(back.limit(1)), back.withColumn("level", F.round("level"))):
        with pytest.raises(ValueError):
            check_written(rows, wrong)
    assert check_written(rows.limit(0), back.limit(0)).count() == 0


def test_intermediate_tables_are_compact(spark):
    table = session.materialize(spark.range(3), "compact")
    assert table.count() == 3
    assert all(f.endswith(".zstd.parquet") for f in table.inputFiles())


def test_reports_read_the_points_where_they_are(spark, monkeypatch):
    schema = "feed string, key string, name string, record_time timestamp_ntz, measurement double, lon double, lat double, ingest_ts timestamp"
    points = spark.createDataFrame([("gauge", "A", "a", datetime(2026, 10, 12), 1.0, 7.0, 51.0, utc(2026, 10, 12))], schema)
    monkeypatch.setattr(both_feeds, "points_both", lambda *_: points)
    monkeypatch.setattr(session, "materialize", None)
    assert reports.latest_level_per_station(spark, "").count() == 1
    assert both_feeds.export_points_partitioned(spark, "").drop("day").collect() == points.collect()
