"""Quality filter by a learned, readable list of rules.

Rules are conjunctions of thresholds on statistics of a text, learned by
sequential covering: grow a rule on two thirds of the labelled texts until it
hits only bad ones, prune it on the rest, take out what it covers, and go on.
The list becomes one Spark CASE expression; statistics are Spark SQL throughout."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverline.llm.text_arrays import about
from riverline.llm.text_columns import SPACES, let, pieces, places, window_hashes

WINDOW = 5
RATIOS = ["n_words", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "marks"]


def _repeated(words: Column) -> Column:
    """The number of words inside windows of five that occur twice or more."""

    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(s: Column) -> Column:
            def same(k: Column, j: int) -> Column:
                return F.coalesce(F.get(s, k + j)["h"] == F.get(s, k)["h"], F.lit(False))

            twice = F.filter(places(F.size(s)), lambda k: same(k, 1) | F.when(k > 0, same(k, -1)).otherwise(False))
            return F.array_sort(F.transform(twice, lambda k: F.get(s, k)["i"]))

        def length(at: Column) -> Column:
            return F.aggregate(places(F.size(at)), F.lit(0), lambda n, k: n + F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - F.get(at, k), F.lit(WINDOW))))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(let(by_hash, again), length))

    return let(window_hashes(words, WINDOW), covered)


def _signs(text: Column, signs: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{signs}]+", ""))


def statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_capitals`` and ``n_marks``, all 0 for null and empty texts."""
    text = docs.select(*keep, F.coalesce(docs["text"], F.lit("")).alias("_text"))
    text = text.withColumn("_words", pieces(F.col("_text"), r"\x20\x09-\x0D"))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(F.trim(x, F.lit(SPACES))) > 0)
    return text.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _signs(F.col("_text"), "#*$%&|<>").cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated(F.col("_words")).cast("long").alias("n_repeat_words"),
        _signs(F.col("_text"), "A-Z").cast("long").alias("n_capitals"),
        _signs(F.col("_text"), "!?").cast("long").alias("n_marks"),
    )


def ratios() -> list[Column]:
    """What the rules look at, by the names in ``RATIOS``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    columns = [F.col("n_words").cast("double"), F.col("word_chars") / words, F.col("n_symbols") / chars, F.col("n_dup_lines") / words, F.col("n_repeat_words") / words, F.col("n_capitals") / chars, F.col("n_marks") / chars]
    return [c.alias(name) for c, name in zip(columns, RATIOS, strict=True)]


@dataclass(frozen=True)
class Rule:
    """Texts to drop: all of (statistic, at least or at most, threshold) hold."""

    tests: tuple[tuple[str, bool, float], ...]
    precision: float

    def covers(self, x: np.ndarray) -> np.ndarray:
        hit = np.ones(len(x), bool)
        for name, above, limit in self.tests:
            value = x[:, RATIOS.index(name)]
            hit &= value >= limit if above else value <= limit
        return hit

    def expression(self) -> Column:
        held = dict(zip(RATIOS, ratios(), strict=True))
        out = F.lit(True)
        for name, above, limit in self.tests:
            out = out & (held[name] >= limit if above else held[name] <= limit)
        return out


def _grow(x: np.ndarray, bad: np.ndarray, most: int = 3) -> list[tuple[str, bool, float]]:
    """Add the test with the best information gain until only bad texts are hit."""
    tests, left = [], np.ones(len(x), bool)
    while len(tests) < most and bad[left].any() and not bad[left].all():
        p, n = bad[left].sum(), left.sum()
        best = (0.0, None)
        for k, name in enumerate(RATIOS):
            value = x[left, k]
            for limit in np.unique(np.quantile(value, np.linspace(0, 1, 65))):
                for above in (True, False):
                    hit = value >= limit if above else value <= limit
                    q = bad[left][hit].sum()
                    if q and hit.sum() < n:
                        gain = q * (np.log2(q / hit.sum()) - np.log2(p / n))
                        if gain > best[0]:
                            best = (gain, (name, above, float(limit)))
        if best[1] is None:
            break
        tests.append(best[1])
        left &= Rule((best[1],), 0).covers(x)
    return tests


def learn(x: np.ndarray, bad: np.ndarray, least: float = 0.8, most_rules: int = 12, seed: int = 3) -> list[Rule]:
    """The ordered rules; each is right in at least ``least`` of the texts it
    meets in the pruning part, and in four bad texts or more."""
    rng, rules = np.random.default_rng(seed), []
    grow = rng.random(len(x)) < 2 / 3
    open_ = np.ones(len(x), bool)

    def worth(tests: tuple) -> tuple[float, float, int]:
        hit = Rule(tests, 0).covers(x) & open_ & ~grow
        p, n = int(bad[hit].sum()), int(hit.sum())
        return (2 * p - n) / max(n, 1), p / max(n, 1), p

    while len(rules) < most_rules and (bad & open_ & grow).any():
        tests = tuple(_grow(x[open_ & grow], bad[open_ & grow]))
        if not tests:
            break
        tests = max((tests[:i] for i in range(len(tests), 0, -1)), key=lambda t: worth(t)[0])
        _, precision, hits = worth(tests)
        if precision < least or hits < 4:
            break
        rules.append(Rule(tests, precision))
        open_ &= ~rules[-1].covers(x)
    return rules


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> list[Rule]:
    """Rules from about ``max_rows`` labelled documents (``labels.quality``, 0 for
    bad, 1 for good), chosen by ``doc_id``.  No labels, no rules."""
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = statistics(docs.select("doc_id", "text").join(F.broadcast(about(marked, "doc_id", max_rows)), "doc_id"), ["doc_id", "quality"]).select("doc_id", "quality", *ratios()).collect()
    rows.sort()
    return learn(np.array([r[2:] for r in rows], float).reshape(-1, len(RATIOS)), np.array([r[1] == 0 for r in rows], bool))


def verdict(rules: list[Rule]) -> Column:
    """Whether to keep a text, over the columns of ``statistics``: false at the first rule that holds."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(rule.expression(), F.lit(False))
    return out.otherwise(F.lit(True))
