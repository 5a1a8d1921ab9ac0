"""Readings recovered by later station records, and freshness at an instant (all records made up for the test)."""

from datetime import datetime, timedelta, timezone

from riverline.plans import both_feeds, recovery
from tests.conftest import log_rows, utc

NOW = utc(2018, 7, 16, 10)  # noon on the stations' clocks


def at(minute):
    return NOW + timedelta(minutes=minute)


def write_topics(spark, root, **topics):
    for name in ("gauge_lines", "gauge_stations", "level_batches", "level_stations"):
        log_rows(spark, name, topics.get(name, [])).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_first_usable_record_after_the_reading(spark, tmp_path):
    line = "######{};2018-07-16 12:{}:00;x;{}".format
    station = "######{};x;;;;;;;x;{};5757000".format
    element = '######[{{"timestamp": "2018-07-16T12:{}:00+02:00", "value": {}}}]'.format
    root = write_topics(
        spark, tmp_path,
        gauge_lines=[
            (None, line("Alpha", "00", 1), 0, at(0)), (None, line("Alpha", "00", 2), 1, at(1)),  # only the first copy counts
            (None, line("Beta", "00", 3), 2, at(0)),  # its record is broken at first
            (None, line("Gamma", "00", 4), 3, at(0)),  # never usable
            (None, line("Alpha", "01", "x"), 4, at(0)), (None, "######Alpha;2018-07-15 12:00:00;x;5", 5, at(0)),  # fail for other reasons too
            (None, line("Alpha", "02", 6), 6, at(3)), (None, line("Alpha", "02", 7), 7, at(20)),  # known by a later copy
        ],
        gauge_stations=[
            (None, station("Beta", "n/a"), 0, at(-5)), (None, station("Gamma", ""), 1, at(5)), (None, station("Beta", "405000"), 2, at(7)),
            (None, station("Alpha", ""), 3, at(4)), (None, station("Alpha", "405000"), 4, at(9)), (None, station("Alpha", "505000"), 5, at(12)),
        ],
        level_batches=[("######u1", element("00", 10), 0, at(0)), ("######u2", element("00", 11), 1, at(0)), ("######u1", element("15", 12), 2, at(10))],
        level_stations=[("u1", '{"name": null}', 0, at(-1)), ("u1", '{"name": "Über", "lon": 8.5, "lat": 50}', 1, at(10)), ("u2", None, 2, at(1))],
    )
    rows = sorted(recovery.recover_missed_readings(spark, root).collect())
    assert [(r["feed"], r["key"], r["name"], r["record_time"].minute, r["measurement"], r["reject_reason"]) for r in rows] == [
        ("gauge", "ALPHA", "Alpha", 0, 1.0, "no_station"), ("gauge", "BETA", "Beta", 0, 3.0, "bad_station"), ("level", "ÜBER", "Über", 0, 10.0, "bad_station"),
    ]
    assert [r["station_ts"].astimezone(timezone.utc) for r in rows] == [at(9), at(7), at(10)]
    assert abs(rows[0]["lon"] - 7.61751584) < 1e-6 and rows[2]["lon"] == 8.5


def test_freshness_at_an_instant(spark, tmp_path):
    """Started at 20:00 local time: 12:00 is just fresh, however long ago it arrived."""
    lines = [(None, f"######Alpha;2018-07-16 {t};x;1", i, at(m)) for i, (t, m) in enumerate([("11:59:59", 0), ("12:00:00", 0), ("18:00:00", 400), ("20:30:00", 481)])]
    root = write_topics(spark, tmp_path, gauge_lines=lines, gauge_stations=[(None, "######Alpha;x;;;;;;;x;405000;5757000", 0, at(-5))])
    rows = both_feeds.fresh_points_at(spark, root, datetime(2018, 7, 16, 18, tzinfo=timezone.utc)).collect()
    assert sorted(r["record_time"].hour for r in rows) == [12, 18] and {r["feed"] for r in rows} == {"gauge"}


