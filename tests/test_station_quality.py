"""Profiles of made-up lines, and distances known beforehand."""

import pytest
from pyspark.sql import functions as F

from riverline.plans.station_quality import distance_km, field_profile


def test_each_line_has_one_kind(spark):
    values = {"1.5": "plain", " 2 ": "plain", "1e3": "exponent", "-Infinity": "not_finite", "NaN": "not_finite", "1,5": "comma", "1,5,0": "other", "n/a": "words", "-": "words", "3 cm": "other", "": "missing", " ": "missing"}
    rows = [("A", f"A;2018-07-16 12:00:00;x;{v}") for v in values] + [("A", "A;yesterday")]
    got = field_profile(spark.createDataFrame(rows, "key string, line string")).first().asDict()
    expected = {f"n_{k}": list(values.values()).count(k) for k in set(values.values())}
    expected["n_missing"] += 1
    assert got == expected | {"key": "A", "n_lines": 13, "n_padded": 1, "n_bad_time": 1}


def test_distance(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 90.0, 0.0), (7.0, 51.0, 7.0, 51.0), (None, 0.0, 0.0, 0.0), (float("nan"), 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    got = [r[0] for r in rows.select(distance_km(*map(F.col, "abcd"))).collect()]
    assert got == [pytest.approx(10007.543), 0, None, None]
