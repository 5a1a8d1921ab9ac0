"""Learned models over the deduplicated water levels.

* ``level_forecast_model``: per station, a linear model forecasting the next
  hour's mean level from the two latest hourly means, fitted from sufficient
  statistics (sums of products aggregated map-side, so no station's rows are
  ever gathered), evaluated on held-out later hours against persistence.
* ``station_level_clusters``: k-means (Spark ML, iterated to convergence) of
  stations by the shape of their mean daily level profile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.functions.times import hour_floor, is_finite, ntz_micros
from riverline.plans import reports

GROUP = ["feed", "station"]
_TERMS = ["1", "x1", "x2"]


def hourly_means(levels: DataFrame) -> DataFrame:
    """Mean finite level per feed, station and local hour."""
    return (
        levels.filter(is_finite(F.col("measurement")))
        .groupBy(*GROUP, hour_floor(F.col("record_time")).alias("hour"))
        .agg(F.avg("measurement").alias("level"))
    )


def lagged_examples(hourly: DataFrame) -> DataFrame:
    """Rows ``(x1, x2) -> y``: levels at hours h and h-1, target at h+1, built
    with equi-joins on shifted hours (no per-station sort)."""
    h = hourly.select(*GROUP, "hour", F.col("level").alias("x1"))
    prev = hourly.select(*GROUP, F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("hour"), F.col("level").alias("x2"))
    nxt = hourly.select(*GROUP, F.timestamp_add("HOUR", F.lit(-1), F.col("hour")).alias("hour"), F.col("level").alias("y"))
    return h.join(prev, [*GROUP, "hour"]).join(nxt, [*GROUP, "hour"])


def _sums(examples: DataFrame) -> DataFrame:
    cols = {"1": F.lit(1.0), "x1": F.col("x1"), "x2": F.col("x2")}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(_TERMS):
        for b in _TERMS[i:]:
            aggs.append(F.sum(cols[a] * cols[b]).alias(f"s_{a}_{b}"))
        aggs.append(F.sum(cols[a] * F.col("y")).alias(f"t_{a}"))
    return examples.groupBy(*GROUP).agg(*aggs)


MODEL_SCHEMA = "feed STRING, station STRING, n_train BIGINT, b0 DOUBLE, b1 DOUBLE, b2 DOUBLE"


def fit_forecast(examples: DataFrame) -> DataFrame:
    """Per-station coefficients ``y ~ b0 + b1*x1 + b2*x2``.

    The normal equations of each station (one row of sums) are solved with
    numpy in a grouped pandas function; a tiny ridge keeps them solvable."""
    terms = list(_TERMS)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            m = np.zeros((3, 3))
            t = np.zeros(3)
            for i, a in enumerate(terms):
                for j, b in enumerate(terms):
                    m[i, j] = r[f"s_{a}_{b}" if i <= j else f"s_{b}_{a}"]
                t[i] = r[f"t_{a}"]
            coef = np.linalg.solve(m + 1e-9 * max(1.0, np.trace(m)) * np.eye(3), t)
            out.append((r["feed"], r["station"], int(r["n"]), float(coef[0]), float(coef[1]), float(coef[2])))
        return pd.DataFrame(out, columns=["feed", "station", "n_train", "b0", "b1", "b2"])

    return _sums(examples).groupBy(*GROUP).applyInPandas(solve, MODEL_SCHEMA)


def level_forecast_model(spark: SparkSession, root: str, train_share: float = 0.8) -> DataFrame:
    """Fit on the earlier ``train_share`` of hours and report held-out error
    of the model and of the persistence forecast (next hour = this hour)."""
    from riverline.session import materialize

    examples = materialize(lagged_examples(hourly_means(reports._levels(spark, root))), "forecast-examples")
    t = ntz_micros(F.col("hour"))
    cut = examples.agg(F.percentile_approx(t, train_share, 10000)).first()[0]
    if cut is None:
        cut = 0
    train = examples.filter(t < F.lit(cut))
    test = examples.filter(t >= F.lit(cut))
    model = fit_forecast(train)
    scored = test.join(model, GROUP).select(
        *GROUP,
        ((F.col("b0") + F.col("b1") * F.col("x1") + F.col("b2") * F.col("x2")) - F.col("y")).alias("err"),
        (F.col("x1") - F.col("y")).alias("err_persist"),
    )
    err = scored.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse_test"),
        F.sqrt(F.avg(F.col("err_persist") * F.col("err_persist"))).alias("rmse_persistence"),
    )
    return model.join(err, GROUP, "left").select(
        *GROUP, "n_train", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        "b0", "b1", "b2", "rmse_test", "rmse_persistence",
    )


def daily_profiles(levels: DataFrame) -> DataFrame:
    """Per station a 24-value profile: mean level per hour of day, centred
    and scaled by the station's own mean and spread (hours without data 0)."""
    finite = levels.filter(is_finite(F.col("measurement")))
    stats = finite.groupBy(*GROUP).agg(
        F.avg("measurement").alias("mu"), F.stddev_pop("measurement").alias("sd")
    )
    by_hour = finite.groupBy(*GROUP, F.hour("record_time").alias("h")).agg(F.avg("measurement").alias("v"))
    wide = by_hour.groupBy(*GROUP).pivot("h", list(range(24))).agg(F.first("v"))
    z = wide.join(stats, GROUP)
    sd = F.when(F.col("sd") > 0, F.col("sd")).otherwise(F.lit(1.0))
    return z.select(
        *GROUP,
        *[F.coalesce((F.col(str(h)) - F.col("mu")) / sd, F.lit(0.0)).alias(f"h{h:02d}") for h in range(24)],
    )


def station_level_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stations by daily profile shape with k-means run until the
    centres move less than the tolerance."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from riverline.session import materialize

    profiles = materialize(daily_profiles(reports._levels(spark, root)), "profiles")
    n = profiles.count()
    feats = VectorAssembler(inputCols=[f"h{h:02d}" for h in range(24)], outputCol="features").transform(profiles)
    km = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=200, tol=1e-9, featuresCol="features")
    model = km.fit(feats)
    from pyspark.ml.functions import vector_to_array

    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    out = model.transform(feats).withColumn("__v", vector_to_array("features"))
    centre = F.element_at(centres, F.col("prediction") + 1)
    sq = F.aggregate(
        F.zip_with(F.col("__v"), centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    return out.select(
        *GROUP,
        F.col("prediction").cast("int").alias("cluster"),
        F.sqrt(sq).alias("distance"),
        F.lit(model.summary.numIter).cast("int").alias("n_iterations"),
    )
