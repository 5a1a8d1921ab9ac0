"""The redelivery rule against a direct sequential implementation."""

from datetime import timedelta

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from riverline.operators.dedup import _slim_element, dedup_first_arrival, dedup_time_window
from tests.conftest import utc

T0 = utc(2026, 10, 12)
DDL = "name STRING, rt INT, ingest_ts TIMESTAMP, partition INT, offset BIGINT"


def frame(spark, rows):
    return spark.createDataFrame(rows, DDL)


def brute_force(rows, before_h=24, after_h=24):
    """Walk rows in (partition, offset) order, keeping a row unless a kept row
    of its identity lies within the window."""
    kept, out = {}, []
    for name, rt, ts, part, off in sorted(rows, key=lambda r: (r[3], r[4])):
        if name is None or rt is None:
            out.append(off)
            continue
        mem = kept.setdefault((name, rt), [])
        if any(ts - timedelta(hours=before_h) <= k <= ts + timedelta(hours=after_h) for k in mem):
            continue
        mem.append(ts)
        out.append(off)
    return sorted(out)


def run(df, **kw):
    out = dedup_time_window(df, ["name", "rt"], "ingest_ts", ["partition", "offset"], **kw)
    return sorted(r["offset"] for r in out.collect())


def hours_rows(hours, name="a"):
    return [(name, 1, T0 + timedelta(hours=h), 0, i) for i, h in enumerate(hours)]


def test_window_examples(spark):
    assert run(frame(spark, hours_rows([0, 20, 24, 25, 40, 50]))) == [0, 3, 5]
    assert run(frame(spark, hours_rows([30, 10, 5, 54, 55]))) == [0, 2, 4]


def test_null_identity_passes(spark):
    rows = [(None, 1, T0, 0, 0), (None, 1, T0 + timedelta(hours=1), 0, 1), ("a", None, T0, 0, 2), ("a", None, T0, 0, 3)]
    assert run(frame(spark, rows)) == [0, 1, 2, 3]


def test_distributed_path_equals_fold(spark):
    rows = hours_rows([0, 20, 24, 25, 40, 50, 49, 75, 76, 1, 100]) + hours_rows([3, 2, 30, 60], "b")
    rows = [(n, rt, ts, p, i) for i, (n, rt, ts, p, _) in enumerate(rows)]
    df = frame(spark, rows)
    assert run(df, max_group_rows=1) == run(df) == brute_force(rows)


def test_idempotent_and_spread(spark):
    rows = hours_rows([0, 5, 23, 24, 24.5, 47, 48, 49, 73])
    df = frame(spark, rows)
    once = dedup_time_window(df, ["name", "rt"], "ingest_ts", ["partition", "offset"])
    twice = dedup_time_window(once, ["name", "rt"], "ingest_ts", ["partition", "offset"])
    assert sorted(r["offset"] for r in once.collect()) == sorted(r["offset"] for r in twice.collect())
    ts = sorted(r["ingest_ts"] for r in once.collect())
    assert all(b - a > timedelta(hours=24) for a, b in zip(ts, ts[1:]))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2]), st.integers(0, 120)),
        min_size=1,
        max_size=30,
    )
)
def test_matches_brute_force(spark, items):
    rows = [(n, rt, T0 + timedelta(hours=h), i % 2, i) for i, (n, rt, h) in enumerate(items)]
    df = frame(spark, rows)
    assert run(df) == brute_force(rows)
    assert run(df, max_group_rows=2) == brute_force(rows)


def test_first_arrival(spark):
    rows = hours_rows([5, 1, 3]) + [(None, 1, T0, 0, 7)]
    df = frame(spark, rows).withColumn("partition", F.lit(0))
    out = dedup_first_arrival(df, ["name", "rt"], ["ingest_ts", "partition", "offset"])
    assert sorted(r["offset"] for r in out.collect()) == [1, 7]


def test_no_column_travels_twice(spark):
    rows = [("a", 1, T0, None, 3, "late"), ("a", 1, T0 + timedelta(hours=1), 0, 4, "copy"), ("b", 2, T0, 0, 5, None)]
    df = spark.createDataFrame(rows, f"{DDL}, note STRING")
    sent = df.select(_slim_element(df, ["name", "rt"], "ingest_ts", ["partition", "offset"], None).alias("x")).select("x.*")
    assert [c for c in sent.columns if not c.startswith("__")] == ["ingest_ts", "note"]
    kept = dedup_time_window(df, ["name", "rt"], "ingest_ts", ["partition", "offset"])
    assert kept.columns == df.columns and kept.exceptAll(df.where("offset != 4")).isEmpty() and kept.count() == 2
