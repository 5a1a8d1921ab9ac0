"""Continuous jobs on small logs (station names and readings are made up for the test)."""

from datetime import timedelta

from riverline.operators.series import greatest_so_far
from riverline.plans.delimited_feed import POINT_COLUMNS
from tests.conftest import utc

NOW = utc(2018, 7, 16, 10, 0, 0)


def at(minute):
    return NOW + timedelta(minutes=minute)


def test_progress_of_a_long_log_partition(spark):
    """The greatest value so far carries over from block to block."""
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3]
    df = spark.createDataFrame([("log", p, i, v + p) for p in (0, 1) for i, v in enumerate(values)], "topic string, partition int, offset long, v int")
    for block in (1, 3, 100):
        got = {(r["partition"], r["offset"]): r["most"] for r in greatest_so_far(df, "v", "most", block).collect()}
        assert got == {(p, i): max(values[: i + 1]) + p for p in (0, 1) for i in range(len(values))}
