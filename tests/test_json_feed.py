"""The JSON feed on hand-made batches (station ids and readings are made up for the test)."""

from datetime import datetime, timedelta

from riverline.plans import json_feed as level
from tests.conftest import log_rows, utc

NOW = utc(2018, 7, 16, 10, 0, 0)  # local noon, summer time
T = '"timestamp":"2018-07-16T10:00:00+02:00"'
STATION = '{"name": "Alpha", "lon": 7.6, "lat": 51.9}'


def check(spark, value, key="######id-1", stations=None):
    stations = stations or [("id-1", STATION, 0, NOW - timedelta(hours=1))]
    st = log_rows(spark, "level_stations", stations)
    b = log_rows(spark, "level_batches", [(key, value, 0, NOW)])
    return sorted(
        ((r["pos"], r["reject_reason"], r["key"], r["record_time"], r["measurement"]) for r in level.checked_elements(b, st).collect()),
        key=lambda x: (x[0] is not None, x[0]),
    )


def test_prefixed_pretty_batch(spark):
    got = check(spark, "######[ {" + T + ', "value": 312.0} ]')
    assert got == [(0, None, "ALPHA", datetime(2018, 7, 16, 10, 0), 312.0)]


def test_string_value_and_bare_object(spark):
    assert check(spark, "[{" + T + ',"value":"313.5"}]')[0][4] == 313.5
    assert check(spark, "{" + T + ',"value":1}')[0][1] is None


def test_elements_fail_one_at_a_time(spark):
    got = check(spark, "[{bad},{" + T + ',"value":1}]')
    assert [g[1] for g in got] == ["bad_json", None]
    got = check(spark, "[{" + T + ',"value":1},{"timest')
    assert [g[1] for g in got] == [None, "bad_json"]


def test_reasons(spark):
    assert check(spark, "[{" + T + ',"value":null}]')[0][1] == "bad_measurement"
    assert check(spark, "[]") == [(0, "bad_json", "ALPHA", None, None)]
    assert check(spark, '[{"timestamp":"2018-07-16T10:00:00","value":1}]')[0][1] == "bad_time"
    assert check(spark, "[{" + T + ',"value":1}]', key="######ID-1")[0][1] == "no_station"
    assert check(spark, "[{" + T + ',"value":1}]', key="short")[0][1] == "bad_envelope"
    assert check(spark, None)[0][1] == "bad_envelope"


def test_offset_is_discarded(spark):
    got = check(spark, "[{" + T + ',"value":1},{"timestamp":"2018-07-16T10:00:00Z","value":2}]')
    assert got[0][3] == got[1][3] == datetime(2018, 7, 16, 10, 0)
    b = log_rows(spark, "level_batches", [("######id-1", "[{" + T + ',"value":1},{"timestamp":"2018-07-16T10:00:00Z","value":2}]', 0, NOW)])
    st = log_rows(spark, "level_stations", [("id-1", STATION, 0, NOW - timedelta(hours=1))])
    kept = level.dedup_points(level.staged_points(level.checked_elements(b, st))).collect()
    assert [r["measurement"] for r in kept] == [1.0]


def test_deleted_station(spark):
    """Reading r1, version v1, r2, version v2, r3, deletion, r4."""
    t = NOW
    stations = [
        ("id-1", '{"name": "V1"}', 0, t + timedelta(minutes=1)),
        ("id-1", '{"name": "V2"}', 1, t + timedelta(minutes=3)),
        ("id-1", None, 2, t + timedelta(minutes=5)),
    ]
    st = log_rows(spark, "level_stations", stations)
    batches = [("######id-1", "[{" + T + ',"value":%d}]' % i, i, t + timedelta(minutes=2 * i)) for i in range(4)]
    b = log_rows(spark, "level_batches", batches)
    got = {r["offset"]: (r["reject_reason"], r["name"]) for r in level.checked_elements(b, st).collect()}
    assert got == {0: ("no_station", None), 1: (None, "V1"), 2: (None, "V2"), 3: ("no_station", None)}
