"""Mixing document sources to target weights.

Sources are cut into many small blocks of whole documents.  A source's target
fixes how many of its blocks the mix takes; a tree of multivariate
hypergeometric draws splits these quotas exactly among the output shards, as a
full shuffle would.  Every shard then gets its own blocks of each source's
permutation and is shuffled on its own."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverline.llm.text_arrays import Words, add_columns

BLOCKS = 1 << 14


@dataclass(frozen=True)
class Recipe:
    """``weights`` go to the sources by code point, a null source last, again and
    again; the mix holds ``share`` times all words, and ``most`` times those of a
    source at most.  A shard gets about ``shard_words`` words; there are ``BLOCKS`` shards at most."""

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    most: float = 2.0
    shard_words: int = 2_000_000
    seed: int = 11


def with_sizes(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``size``: the number of words between white space, 0 for null."""
    return add_columns(docs, keep, [T.StructField("size", T.LongType())], lambda texts: [pa.array(Words(texts).count)])


def targets(sizes: np.ndarray, recipe: Recipe) -> np.ndarray:
    """The words to take of each source; what one can't give is shared out among the others by weight."""
    weights = np.resize(np.asarray(recipe.weights, float), len(sizes))
    most, out, open_ = recipe.most * sizes, np.zeros(len(sizes)), sizes > 0
    left = recipe.share * sizes.sum()
    while open_.any():
        out[open_] = left * weights[open_] / weights[open_].sum()
        full = open_ & (out > most)
        if not full.any():
            break
        out[full] = most[full]
        left -= most[full].sum()
        open_ &= ~full
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) in each shard (row), drawn without replacement by halving the shards."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    half = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(half, left, rng), split_quotas(quotas - half, shards - left, rng)])


def _fitting(sizes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks to take so that they hold ``words`` together: in order, each that still
    fits, and of the smallest one left over the words (second result) that are then missing."""
    taken, part = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        if size <= words:
            taken[i], words = 1, words - size
    if words and not taken.all():
        part[np.where(taken == 0, sizes, np.iinfo(np.int64).max).argmin()] = words
    return taken, part


def _block(count) -> F.Column:
    return F.pmod(F.xxhash64("doc_id", "size"), count)


def plan(sized: DataFrame, recipe: Recipe) -> DataFrame:
    """The draws of every block: ``source``, ``blocks`` (of the source), ``block``,
    ``source_size``, ``target``, ``copies`` of all its documents, ``part`` (words to take
    once more, null if none) and ``shards`` (one for each copy, the part last).

    The driver sees a row per source and one per block; there are about
    ``BLOCKS`` blocks and one more per source, however many documents."""
    spark = sized.sparkSession
    totals = sorted(sized.groupBy("source").agg(F.sum("size").alias("n")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    schema = "source string, blocks long, block long, source_size long, target double, copies long, part long, shards array<int>"
    sizes = np.array([r["n"] for r in totals], float)
    target = targets(sizes, recipe)
    counts = np.maximum(np.ceil(BLOCKS * sizes / max(sizes.sum(), 1)), 1).astype(int)
    known = spark.createDataFrame([(r["source"], int(c)) for r, c in zip(totals, counts, strict=True)], "of string, blocks long")
    found = sized.join(known, sized["source"].eqNullSafe(known["of"])).groupBy("source", _block(F.col("blocks")).alias("block")).agg(F.sum("size").alias("n")).collect()
    held: dict[str | None, dict[int, int]] = {}
    for r in found:
        held.setdefault(r["source"], {})[r["block"]] = r["n"]

    rng, draws = np.random.default_rng(recipe.seed), []
    for r, goal in zip(totals, target, strict=True):
        blocks = np.array(sorted(held.get(r["source"], {}).items()), np.int64).reshape(-1, 2)
        blocks = blocks[rng.permutation(len(blocks))]
        copies, rest = divmod(round(goal), r["n"]) if r["n"] else (0, 0)
        more, part = _fitting(blocks[:, 1], rest)
        draws.append((blocks, copies + more, part))
    per_source = np.array([int((whole + (part > 0)).sum()) for _, whole, part in draws], np.int64)
    shards = int(min(max(target.sum() / recipe.shard_words, 1), BLOCKS))
    shares = split_quotas(per_source, shards, rng) if len(draws) else np.zeros((1, 0), int)
    rows = []
    for k, (r, goal, (blocks, whole, part)) in enumerate(zip(totals, target, draws, strict=True)):
        dealt = rng.permutation(np.repeat(np.arange(len(shares)), shares[:, k]))
        at = 0
        for (block, _), w, p in zip(blocks.tolist(), whole.tolist(), part.tolist(), strict=True):
            n = w + (p > 0)
            rows.append((r["source"], int(counts[k]), block, r["n"], float(goal), w, p or None, dealt[at : at + n].tolist()))
            at += n
    return spark.createDataFrame(rows, schema)


def draw(sized: DataFrame, planned: DataFrame) -> DataFrame:
    """Every row of ``sized`` (``doc_id``, ``source``, ``size``, any others) with
    the plan's ``source_size``, ``target``, ``copies`` and ``shards``, ``rest``
    (its size if it is taken once more, else 0) and ``taken`` (words in all).

    Of a block that is taken in part, the shortest documents come first until its words
    are used up; the last one is taken if at least half of it fits.
    Documents are never cut.  Rows without source form a source of their own.  Runs
    with the same seed agree."""
    known = planned.groupBy(F.col("source").alias("of")).agg(F.max("blocks").alias("blocks"))
    own = sized.join(F.broadcast(known), sized["source"].eqNullSafe(known["of"])).withColumn("block", _block(F.col("blocks"))).drop("of", "blocks")
    draws = planned.select(F.col("source").alias("of"), F.col("block").alias("of_block"), "source_size", "target", "copies", "part", "shards")
    # The plan has about BLOCKS rows, whatever the size of the corpus.
    joined = own.join(F.broadcast(draws), own["source"].eqNullSafe(draws["of"]) & (own["block"] == draws["of_block"])).drop("of", "of_block")
    order = Window.partitionBy("source", "block").orderBy("size", F.xxhash64("doc_id", F.lit("order")), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(order), F.lit(0))
    cut = joined.where("part is not null").withColumn("rest", F.when((before < F.col("part")) & (2 * (F.col("part") - before) >= F.col("size")), F.col("size")).otherwise(0))
    rows = joined.where("part is null").withColumn("rest", F.lit(0).cast("long")).unionByName(cut)
    return rows.withColumn("taken", F.col("size") * F.col("copies") + F.col("rest")).drop("part", "block")


def mix(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """The mix itself: the columns of ``docs`` once for each copy taken, with
    ``mix_shard`` and ``mix_copy``, each shard in one partition and shuffled.
    Columns of these names in ``docs``, as in a mix of a mix, are replaced."""
    names = [c for c in docs.columns if c not in ("mix_shard", "mix_copy")]
    packed = with_sizes(docs.select(F.struct(*names).alias("row"), "doc_id", "text", F.col("source").cast("string").alias("source")), ["row", "doc_id", "source"])
    planned = plan(packed.select("doc_id", "source", "size"), recipe)
    copies = draw(packed, planned).select("row", "copies", "rest", F.posexplode("shards").alias("mix_copy", "mix_shard")).where("mix_copy < copies or rest > 0")
    out = copies.select("row.*", "mix_shard", "mix_copy")
    shards = (planned.agg(F.max(F.array_max("shards"))).first()[0] or 0) + 1
    return out.repartitionById(shards, "mix_shard").sortWithinPartitions(F.xxhash64("doc_id", "mix_copy", F.lit(recipe.seed)))
