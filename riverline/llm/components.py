"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverline.llm.text_arrays import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every end of the
    links (``a``, ``b``).  In each round a node takes the least label among its
    neighbours and then that label's own label, so long chains shrink fast."""
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels["id"] == near["a"]).select("id", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        roots = labels.select(F.col("id").alias("root"), F.col("component").alias("above"))
        jumped = saved(step.join(roots, step["new"] == roots["root"]).select("id", "old", F.least("new", "above").alias("component")))
        labels = jumped.select("id", "component")
        if not jumped.where("old != component").take(1):
            return labels
