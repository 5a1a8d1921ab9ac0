"""Queries against their reference SQL, run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from riverline.plans import json_feed
from riverline.plans.oracles import ORACLE_SQL

TABLES = ["gauge_lines", "gauge_stations", "level_batches", "level_stations", "staged_points"]
QUERIES = {
    "changelog_latest_level_stations": json_feed.changelog_latest_level_stations,
}


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_query_matches_reference_sql(spark, data_dir, name, sf):
    root = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in rel.description]
    expected = sorted(tuple(_norm(v) for v in r) for r in rel.fetchall())
    df = QUERIES[name](spark, root).select(*cols)
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    assert len(got) == len(expected)
    assert got == expected
