"""The two-time archive on made-up readings."""

import random
from datetime import date, datetime, timedelta

from riverline.plans import reading_archive as archive
from riverline.sources.day_tables import merges, read_days, write_days
from tests.conftest import utc

SCHEMA = "feed STRING, station STRING, record_time TIMESTAMP_NTZ, measurement DOUBLE, known_from TIMESTAMP, partition INT, offset BIGINT, pos INT"
T0, NOON = utc(2026, 10, 12, 12), datetime(2026, 10, 12, 12)


def reading(offset, level, minute, day=0, station="A", pos=None):
    return ("gauge", station, NOON + timedelta(days=day), level, T0 + timedelta(minutes=minute), 0, offset, pos)


def history(spark, path, station="A", day=0):
    rows = archive.revisions(spark, path).where(f"station = '{station}'").collect()
    at = lambda ts: None if ts is None else int((ts.timestamp() - T0.timestamp()) / 60)
    return [(r["revision"], r["measurement"], at(r["known_from"]), at(r["known_to"])) for r in sorted(rows, key=lambda r: r["revision"]) if r["record_time"] == NOON + timedelta(days=day)]


def test_a_late_reading_splits_a_revision(spark, tmp_path):
    path, nan = str(tmp_path / "archive"), float("nan")
    assert archive.merge(spark, path, spark.createDataFrame([reading(1, 5.0, 0), reading(2, 5.0, 30), reading(3, 7.0, 60), reading(4, nan, 0, day=1), reading(5, nan, 9, day=1)], SCHEMA)) == 5
    assert history(spark, path) == [(1, 5.0, 0, 60), (2, 7.0, 60, None)]
    assert len(history(spark, path, day=1)) == 1
    # It arrived between two equal readings but is merged last: the second of them now counts.
    assert archive.merge(spark, path, spark.createDataFrame([reading(6, 6.0, 10)], SCHEMA)) == 1
    assert history(spark, path) == [(1, 5.0, 0, 10), (2, 6.0, 10, 30), (3, 5.0, 30, 60), (4, 7.0, 60, None)]


def test_only_touched_days_are_rewritten_and_repeats_change_nothing(spark, tmp_path):
    path = str(tmp_path / "archive")
    rows = spark.createDataFrame([reading(1, 5.0, 0), reading(2, 6.0, 1, day=1)], SCHEMA)
    archive.merge(spark, path, rows)
    assert archive.merge(spark, path, rows.unionByName(rows)) == 0 and list(merges(spark, path)) == [1]
    archive.merge(spark, path, spark.createDataFrame([reading(3, 8.0, 2, day=1)] * 2, SCHEMA))
    assert merges(spark, path) == {1: ["2026-10-12", "2026-10-13"], 2: ["2026-10-13"]}
    assert history(spark, path, day=1) == [(1, 6.0, 1, 2), (2, 8.0, 2, None)]


def test_order_of_merges_does_not_matter(spark, tmp_path):
    rng = random.Random(5)
    rows = [reading(i, rng.choice([1.0, 2.0]), rng.randrange(8), day=rng.randrange(2), station=rng.choice("Aa"), pos=rng.choice([None, 1])) for i in range(60)]
    archive.merge(spark, str(tmp_path / "once"), spark.createDataFrame(rows, SCHEMA))
    rng.shuffle(rows)
    for i in range(0, 60, 25):
        archive.merge(spark, str(tmp_path / "parts"), spark.createDataFrame(rows[i : i + 25], SCHEMA))
    once, parts = (sorted(map(tuple, archive.revisions(spark, str(tmp_path / p)).collect()), key=str) for p in ("once", "parts"))
    assert once == parts
    # A plain walk through the readings in order of arrival.
    expected, last = [], {}
    for _, station, time, level, known, _, offset, _ in sorted(rows, key=lambda r: (r[4], r[6])):
        if last.get((station, time)) != level:
            last[station, time] = level
            expected.append((station, time, level))
    assert sorted((r[1], r[2], r[4]) for r in once) == sorted(expected)


def test_an_unfinished_merge_is_not_seen(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, date(2026, 1, 1))], "x INT, day DATE")
    write_days(spark, path, rows)
    (tmp_path / "table" / "merge=000002" / "day=2026-01-01").mkdir(parents=True)
    assert read_days(spark, path, "x INT, day DATE").collect() == rows.collect()
    write_days(spark, path, rows.selectExpr("x + 1 AS x", "day"))
    assert [r["x"] for r in read_days(spark, path, "x INT, day DATE").collect()] == [2]
    assert read_days(spark, path, "x INT, day DATE", ["2026-01-02"]).isEmpty()
