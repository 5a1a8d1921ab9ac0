"""The delimited feed on hand-made lines (station names and values are made up for the test)."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riverline.plans import delimited_feed as gauge
from tests.conftest import log_rows, utc

# Local noon on 2018-07-16 in Berlin (summer time) is 10:00 UTC.
NOW = utc(2018, 7, 16, 10, 0, 0)

STATIONS = [
    "######Alpha;x;30;250;70;200;260;320;x;405000;5757000",
    "#######Beta;x;;;;;;;x;350000;5700000.3",
    "######Gamma;x;n/a;250;70;200;260;320;x;405000;5757000",
    "######Delta;x;30;250;70;200;260;320;x;405000;",
    "######von Berg;x;;;;;;;x;350000;5700000",
]

READINGS = [
    ("######Alpha;2018-07-16 10:00:00;x;54.5", None),
    ("######Alpha;2018-07-16 10:00:00;x;99.0", "dup"),
    ("######ALPHA;2018-07-16 10:00:00;x;54.5", None),
    ("######Alpha;2018-07-16 04:00:00;x;50", None),
    ("######Alpha;2018-07-16 03:59:59;x;50", "stale"),
    ("######Alpha;2018-07-16 24:00:00;x;50", None),
    ("######Alpha;2018-07-16 10:15:00;x;", "no_measurement"),
    ("######Alpha;2018-07-16 10:30:00;x;54,5", "bad_measurement"),
    ("######Alpha;16.07.2018 10:45;x;54.5", "bad_time"),
    ("######Beta;2018-07-16 10:00:00;;12;extra", None),
    ("######Gamma;2018-07-16 10:00:00;x;12", "bad_station"),
    ("######Omega;2018-07-16 10:00:00;x;12", "no_station"),
    ("abc", "bad_envelope"),
    ("######von Berg;2018-07-16 10:00:00;x;1", "no_station"),
    (None, "bad_envelope"),
]


@pytest.fixture(scope="module")
def feed(spark):
    stations = log_rows(
        spark, "gauge_stations", [(None, v, i, NOW - timedelta(hours=1)) for i, v in enumerate(STATIONS)]
    )
    lines = log_rows(
        spark, "gauge_lines", [(None, v, i, NOW) for i, (v, _) in enumerate(READINGS)]
    )
    # exact repeat of one record (same topic, partition, offset)
    lines = lines.unionByName(lines.filter(F.col("offset") == 0))
    checked = gauge.checked_readings(lines, stations).cache()
    return checked


def test_reasons(feed):
    got = {r["offset"]: r["reject_reason"] for r in feed.collect()}
    assert len(got) == len(READINGS)
    for i, (_, expected) in enumerate(READINGS):
        if expected == "dup":
            expected = None
        assert got[i] == expected, (i, READINGS[i][0])


def test_keys_and_values(feed):
    rows = {r["offset"]: r for r in feed.collect()}
    assert rows[0]["key"] == "ALPHA" and rows[0]["name"] == "Alpha"
    assert rows[2]["name"] == "ALPHA"
    assert rows[5]["record_time"] == datetime(2018, 7, 17, 0, 0, 0)
    beta = rows[9]
    assert beta["mnw"] is None and beta["level3"] is None and beta["measurement"] == 12.0
    assert rows[0]["mnw"] == 30.0 and rows[0]["level3"] == 320.0
    assert abs(rows[0]["lon"] - 7.61751584) < 1e-6 and abs(rows[0]["lat"] - 51.95557641) < 1e-6
    # Beta's northing 5700000.3 is stored as FLOAT 5700000.5 before reprojection
    assert abs(beta["lon"] - 6.84214167) < 1e-6 and abs(beta["lat"] - 51.43132436) < 1e-6
    assert rows[12]["key"] is None


def test_dedup_keeps_first_arrival(feed):
    kept = gauge.dedup_points(gauge.staged_points(feed)).collect()
    offsets = sorted(r["offset"] for r in kept)
    assert offsets == [0, 2, 3, 5, 9]


def test_station_key_drops_stray_character(spark):
    stations = log_rows(spark, "gauge_stations", [(None, v, i, NOW) for i, v in enumerate(STATIONS)])
    from riverline.operators.preformat import key_station_lines
    from riverline.sources.logs import decode_envelope

    keys = [r["key"] for r in key_station_lines(decode_envelope(stations)).orderBy("offset").collect()]
    assert keys == ["ALPHA", "BETA", "GAMMA", "DELTA", "ON BERG"]


def test_invalid_utf8_frame_is_repaired(spark):
    # a 7-byte frame whose length bytes are not valid UTF-8, then the text
    value = b"\x00\x00\x00\x00\x16\x80\x01Alpha;x;;;;;;;x;405000;5757000"
    stations = log_rows(spark, "gauge_stations", [(None, value, 0, NOW)])
    from riverline.operators.preformat import key_station_lines
    from riverline.sources.logs import decode_envelope

    row = key_station_lines(decode_envelope(stations)).first()
    assert row["key"] == "ALPHA" and row["line"].startswith("Alpha;")


def test_station_versions_follow_arrival(spark):
    """A station change applies only to readings arriving after it."""
    t0 = NOW
    stations = log_rows(
        spark,
        "gauge_stations",
        [
            (None, "######Alpha;x;1;;;;;;x;405000;5757000", 0, t0 + timedelta(minutes=1)),
            (None, "######Alpha;x;2;;;;;;x;405000;5757000", 1, t0 + timedelta(minutes=3)),
        ],
    )
    lines = log_rows(
        spark,
        "gauge_lines",
        [
            (None, "######Alpha;2018-07-16 11:00:00;x;1", 0, t0),
            (None, "######Alpha;2018-07-16 11:01:00;x;1", 1, t0 + timedelta(minutes=2)),
            (None, "######Alpha;2018-07-16 11:02:00;x;1", 2, t0 + timedelta(minutes=3)),
        ],
    )
    got = {r["offset"]: (r["reject_reason"], r["mnw"]) for r in gauge.checked_readings(lines, stations).collect()}
    assert got == {0: ("no_station", None), 1: (None, 1.0), 2: (None, 2.0)}
