"""Regular series and travel times on made-up levels."""

import math
import random
from datetime import datetime, timedelta

import pytest

from riverline.plans import level_grid, travel_times
from tests.conftest import utc

DAY = datetime(2026, 10, 12)
POINTS = "feed STRING, station STRING, record_time TIMESTAMP_NTZ, measurement DOUBLE, ingest_ts TIMESTAMP"


def at(minutes):
    return DAY + timedelta(minutes=minutes)


def test_short_gaps_are_bridged(spark):
    arrived = utc(2026, 10, 12)
    points = [
        ("level", "A", at(0), 9.0, arrived), ("gauge", "A", at(0), 1.0, utc(2026, 10, 13)), ("gauge", "A", at(0), 2.0, utc(2026, 10, 14)),
        ("level", "A", at(40), 5.0, arrived), ("level", "A", at(40), 4.9, utc(2026, 10, 13)),
        ("gauge", "A", at(100), 11.0, arrived), ("gauge", "A", at(161), 0.0, arrived), ("gauge", "A", at(165), float("nan"), arrived),
        ("gauge", "B", at(1430), 10.0, arrived), ("gauge", "B", at(1450), 30.0, arrived),
    ]
    got = {(r["station"], r["grid_time"]): (round(r["level"], 9), r["source"]) for r in level_grid.regular_series(spark.createDataFrame(points, POINTS)).collect()}
    between = "interpolated"
    assert got == {
        ("A", at(0)): (1.0, "gauge"), ("A", at(15)): (2.5, between), ("A", at(30)): (4.0, between),
        ("A", at(45)): (5.5, between), ("A", at(60)): (7.0, between), ("A", at(75)): (8.5, between), ("A", at(90)): (10.0, between),
        ("B", at(1440)): (20.0, between),
    }


def correlation(x, y):
    n, mx, my = len(x), sum(x) / len(x), sum(y) / len(y)
    sxy = sum((a - mx) * (b - my) for a, b in zip(x, y))
    return sxy / math.sqrt(sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y)) if n else None


def test_correlations_equal_to_all_pairs_of_hours(spark):
    rng = random.Random(2)
    level = {s: {h: rng.random() * 100 for h in range(490_000, 490_130) if rng.random() < 0.8} for s in "ab"}
    hourly = spark.createDataFrame([(s, h, v) for s, of in level.items() for h, v in of.items()], "station_id STRING, hour LONG, level DOUBLE")
    pairs = spark.createDataFrame([("a", "b"), ("a", "missing")], "station_a STRING, station_b STRING")
    got = {r["lag_hours"]: r for r in travel_times.lag_correlations(pairs, hourly).collect()}
    assert set(got) == set(range(-24, 25))
    for lag, r in got.items():
        both = [(level["a"][h], level["b"][h + lag]) for h in level["a"] if h + lag in level["b"]]
        assert r["n_hours"] == len(both) and r["correlation"] == pytest.approx(correlation(*zip(*both)))


def test_travel_time_along_a_river(spark):
    wave = [100 + 50 * math.sin(i * i / 40) for i in range(80)]
    stations = {"up": (1, "Aller", 10.0), "mid": (5, "Aller", 12.5), "still": (0, "Aller", 20.0), "other": (2, "Weser", 1.0), "nowhere": (2, None, 1.0)}
    records = [(s, f'{{"name": "{s}", "km": {km}, "water": {"null" if w is None else chr(34) + w + chr(34)}}}') for s, (_, w, km) in stations.items()]
    points = [(s, at(60 * (h + delay) + 15 * q), 7.0 if s == "still" else v + q) for s, (delay, _, _) in stations.items() for h, v in enumerate(wave) for q in (0, 1)]
    points.append(("up", at(0), float("nan")))
    found = travel_times.travel_times(spark.createDataFrame(records, "station_id STRING, record STRING"), spark.createDataFrame(points, "station_id STRING, record_time TIMESTAMP_NTZ, measurement DOUBLE"))
    (row,) = found.collect()
    assert (row["water"], row["station_a"], row["station_b"], row["distance_km"], row["lag_hours"], row["n_hours"]) == ("Aller", "up", "mid", 2.5, 4, 80)
    assert row["correlation"] == pytest.approx(1)
