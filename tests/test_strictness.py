"""Strict parsing, exact instants, and expiry of the dedup memory, on hand-made rows."""

from datetime import datetime

from pyspark.sql import functions as F

from riverline.functions import jsonf
from riverline.functions.text import parse_decimal
from riverline.functions.times import parse_local_seconds, wall_clock
from riverline.operators.dedup import dedup_time_window
from riverline.operators.json_feed import parse_json_readings
from riverline.sources.sinks import decode_json, encode_json
from tests.conftest import utc


def test_nothing_may_follow_a_value(spark):
    texts = ['{"a": 1}', '{"a": 1},', '{"a": 1}}x', '{"a": 1}]', '{"a": 1},"b":2']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.where(jsonf.parse(F.col("t")).isNotNull()).select("i").collect()] == [0]
    lines = spark.createDataFrame([("1.5\n", "2026-10-12 00:00:00\n")], "n string, t string")
    assert lines.select(parse_decimal(F.col("n")), parse_local_seconds(F.col("t"))).first()[1] is None


def test_flat_and_nested_values(spark):
    texts = ['{"a":1}', '{"a":{"b":1}}', '{"a":"}', '{"a":"}"}', '{"a":"x}', '"}', "[1]", "{}", "}", "", None, '{"a":1},{"b":2}', ' {"a":1}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert sorted(r[0] for r in df.where(jsonf.parse(F.col("t")).isNotNull()).select("i").collect()) == [0, 1, 3, 6, 7, 12]


def test_a_reading_is_looked_up_once(spark):
    element = '{"timestamp":"2026-10-12T01:02:03+02:00","value":1.5}'
    read = parse_json_readings(spark.createDataFrame([(element,), ('"timestamp"',)], "element string"))
    assert [tuple(r)[1:] for r in read.collect()] == [(True, datetime(2026, 10, 12, 1, 2, 3), 1.5), (False, None, None)]
    plan = read._jdf.queryExecution().analyzed().toString()
    assert plan.count("$.timestamp") == 2  # its type and its text


def test_wall_clock_in_any_session_zone(spark):
    df = spark.createDataFrame([(utc(2026, 10, 25, 0, 59, 59, 123456),)], "t timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(wall_clock(F.col("t"), "Europe/Berlin").cast("string")).first()[0] == "2026-10-25 02:59:59.123456"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_typed_points_keep_microseconds(spark):
    df = spark.createDataFrame([("k", utc(2026, 10, 12, 1, 2, 3, 456789), None)], "key string, ingest_ts timestamp, x double")
    back = decode_json(encode_json(df), "ingest_ts timestamp, x double")
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()


def test_forgotten_points_suppress_nothing(spark):
    hour = 3600 * 10**6
    rows = [("a", i, utc(2026, 10, 12, h), None if late is None else late * hour) for i, (h, late) in enumerate([(0, None), (5, None), (6, 10**6)])]
    df = spark.createDataFrame(rows, "name string, offset int, ingest_ts timestamp, expiry long")
    for most in (0, 100):
        kept = dedup_time_window(df, ["name"], order=["offset"], max_group_rows=most, expiry="expiry")
        assert sorted(r["offset"] for r in kept.collect()) == [0, 2]
