"""Removal of redelivered readings.

The rule: walk the rows of one identity in arrival order; a row is dropped
when a row already *kept* for that identity has a timestamp within
``[ts - before, ts + after]`` (bounds included).  Dropped rows are not
remembered, so copies do not extend the window.  A row with a null identity
part always passes.

The rule is sequential, so there is no closed form such as "gap to the
previous row": ``0, 20, 24, 25, 40, 50`` hours keep ``0, 25, 50``.  It is
computed per identity in two ways that give identical results:

* identities with at most ``max_group_rows`` rows: one shuffle by identity,
  then a JVM-side fold (``aggregate``) over the identity's rows sorted by
  arrival; no Python, no join back;
* larger ("hot") identities: rounds of distributed work over only those
  rows.  Each round keeps the first remaining row of every hot identity (a
  ``min`` aggregate with map-side combine) and eliminates the rows after it
  that it suppresses.  Kept rows of one identity are more than the window
  apart, so the number of rounds is bounded by the time span divided by the
  window, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverline.functions.times import HOUR_US
from riverline.session import checkpoint_dir

# Identities with more rows than this take the distributed path.
MAX_GROUP_ROWS = 200_000


def _order_fields(order: Sequence[str]) -> list[Column]:
    """Sort fields for arrival order; nulls sort first."""
    out = []
    for i, c in enumerate(order):
        out.append(F.col(c).isNotNull().alias(f"__n{i}"))
        out.append(F.col(c).alias(f"__o{i}"))
    return out


def _element(df: DataFrame, ts: str, order: Sequence[str], expiry: str | None) -> Column:
    """One row as a struct sorting in arrival order: order fields, the time in
    microseconds, then the row itself."""
    return F.struct(
        *_order_fields(order),
        F.unix_micros(F.col(ts)).alias("__t"),
        (F.col(expiry) if expiry else F.lit(None).cast("long")).alias("__expiry"),
        F.struct(*[F.col(c) for c in df.columns]).alias("row"),
    )


def _slim_element(df: DataFrame, ids: Sequence[str], ts: str, order: Sequence[str], expiry: str | None) -> Column:
    """``_element`` of a row that is grouped by ``ids``: it sorts the same, but no column
    travels twice."""
    return F.struct(
        *_order_fields(order),
        F.unix_micros(F.col(ts)).alias("__t"),
        (F.col(expiry) if expiry else F.lit(None).cast("long")).alias("__expiry"),
        *[F.col(c) for c in df.columns if c not in ids and c not in order],
    )


def _any_null(ids: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in ids:
        cond = cond | F.col(c).isNull()
    return cond


def _suppresses(kept: Column, x: Column, before_us: int, after_us: int) -> Column:
    """True when kept element ``kept`` lies within the window around ``x`` and
    was not yet forgotten when ``x`` arrived."""
    remembered = x["__expiry"].isNull() | (kept["__t"] >= x["__expiry"])
    return (kept["__t"] >= x["__t"] - before_us) & (kept["__t"] <= x["__t"] + after_us) & remembered


def dedup_first_arrival(df: DataFrame, ids: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row in ``order`` of every identity ``ids``; rows with a
    null identity part pass.

    A hash aggregate of ``min(struct(order, row))``: partial aggregation
    combines map-side, so a hot identity costs no more than a cold one."""
    cols = df.columns
    passing = df.filter(_any_null(ids))
    el = F.struct(*_order_fields(order), F.struct(*[F.col(c) for c in cols]).alias("row"))
    firsts = (
        df.filter(~_any_null(ids))
        .groupBy(*ids)
        .agg(F.min(el).alias("__first"))
        .select(*[F.col("__first.row")[c].alias(c) for c in cols])
    )
    return firsts.unionByName(passing)


def _fold_groups(
    df: DataFrame, ids: Sequence[str], ts: str, order: Sequence[str], before_us: int, after_us: int, expiry: str | None
) -> DataFrame:
    grouped = df.groupBy(*ids).agg(F.array_sort(F.collect_list(_slim_element(df, ids, ts, order, expiry))).alias("__els"))
    kept = F.aggregate(
        F.col("__els"),
        F.filter(F.col("__els"), lambda x: F.lit(False)),
        lambda acc, x: F.when(
            F.exists(acc, lambda k: _suppresses(k, x, before_us, after_us)), acc
        ).otherwise(F.concat(acc, F.array(x))),
    )
    place = {c: f"__k.__o{i}" for i, c in enumerate(order)} | {c: c for c in ids}
    return grouped.select(*ids, F.explode(kept).alias("__k")).select(
        *[F.col(place.get(c, f"__k.{c}")).alias(c) for c in df.columns]
    )


def _rounds(
    df: DataFrame, ids: Sequence[str], ts: str, order: Sequence[str], before_us: int, after_us: int, expiry: str | None
) -> DataFrame:
    """Exact dedup of (hot) identities without gathering any identity in one task."""
    cols = df.columns
    checkpoint_dir(df.sparkSession)
    rows = df.select(*ids, _element(df, ts, order, expiry).alias("__el")).checkpoint()
    picks = []
    while True:
        pick = rows.groupBy(*ids).agg(F.min("__el").alias("__p")).checkpoint()
        if pick.isEmpty():
            break
        picks.append(pick.select(*[F.col("__p.row")[c].alias(c) for c in cols]))
        rows = (
            rows.join(pick, list(ids))
            .filter((F.col("__el") > F.col("__p")) & ~_suppresses(F.col("__p"), F.col("__el"), before_us, after_us))
            .drop("__p")
            .checkpoint()
        )
    out = picks[0]
    for p in picks[1:]:
        out = out.unionByName(p)
    return out


def dedup_time_window(
    df: DataFrame,
    ids: Sequence[str],
    ts: str = "ingest_ts",
    order: Sequence[str] = ("ingest_ts", "partition", "offset"),
    before_hours: float = 24,
    after_hours: float = 24,
    max_group_rows: int | None = MAX_GROUP_ROWS,
    expiry: str | None = None,
) -> DataFrame:
    """Drop rows whose identity already has a kept row within the window.

    ``expiry`` names a column of microseconds: kept rows from before that time
    are forgotten when the row arrives (null: none are).

    ``ids`` identity columns, ``ts`` the TIMESTAMP the window applies to,
    ``order`` arrival order (unique per row).  ``df`` is read more than once
    when ``max_group_rows`` is set, so pass a materialized table.  With
    ``max_group_rows=None`` every identity is folded in one task (only safe
    when no identity can be large)."""
    before_us = int(before_hours * HOUR_US)
    after_us = int(after_hours * HOUR_US)
    passing = df.filter(_any_null(ids))
    keyed = df.filter(~_any_null(ids))
    if max_group_rows is None:
        return _fold_groups(keyed, ids, ts, order, before_us, after_us, expiry).unionByName(passing)

    hot = keyed.groupBy(*ids).count().filter(F.col("count") > max_group_rows).select(*ids)
    if hot.isEmpty():
        return _fold_groups(keyed, ids, ts, order, before_us, after_us, expiry).unionByName(passing)
    cold_rows = keyed.join(hot, list(ids), "left_anti")
    hot_rows = keyed.join(hot, list(ids), "left_semi")
    cold = _fold_groups(cold_rows, ids, ts, order, before_us, after_us, expiry)
    return cold.unionByName(_rounds(hot_rows, ids, ts, order, before_us, after_us, expiry)).unionByName(passing)


def suppressors(
    dropped: DataFrame,
    kept: DataFrame,
    ids: Sequence[str],
    ts: str = "ingest_ts",
    order: Sequence[str] = ("ingest_ts", "partition", "offset"),
    before_hours: float = 24,
    after_hours: float = 24,
    prefix: str = "kept_",
) -> DataFrame:
    """For every dropped row, the earliest-arriving kept row of its identity
    within the window (the one that suppressed it), as ``prefix``-ed columns.

    Kept rows of one identity are more than a window apart, so each dropped
    row meets at most two candidates."""
    k = kept.select(*[F.col(c).alias(prefix + c) for c in kept.columns])
    d_t = F.unix_micros(F.col(ts))
    k_t = F.unix_micros(F.col(prefix + ts))
    cond = F.lit(True)
    for c in ids:
        cond = cond & (F.col(c) == F.col(prefix + c))
    cond = cond & (k_t >= d_t - int(before_hours * HOUR_US)) & (k_t <= d_t + int(after_hours * HOUR_US))
    pairs = dropped.join(k, cond, "inner")
    key_cols = [c for c in dropped.columns]
    best = F.min(F.struct(*[F.col(prefix + c) for c in order], F.struct(*k.columns).alias("__k")))
    return (
        pairs.groupBy(*key_cols)
        .agg(best.alias("__best"))
        .select(*key_cols, *[F.col("__best.__k")[c].alias(c) for c in k.columns])
    )
