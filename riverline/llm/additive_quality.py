"""Quality of texts by a generalised additive model with pairwise interactions.

Each statistic of a text looks up a number in its own table, some pairs of
statistics look up one more in a shared table, and the sum is the log odds of a
good text.  The tables are learned by cyclic boosting: one shallow tree at a time
for each statistic in turn, so that none can take the credit of another."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverline.llm.text_arrays import ALNUM, Words, about, add_columns, blocks, chained, few_rows

BINS, COARSE = 64, 8  # values of a statistic told apart alone, and in a pair
STATISTICS = [
    "words", "word_length", "capitals", "digits", "symbols", "bars", "stops", "calls", "beyond_ascii", "other_signs",
    "words_per_line", "distinct_words", "same_as_next", "repeated_runs", "repeated_lines", "top_word",
]
_SIGNS = {
    "capitals": bytes(range(65, 91)), "digits": b"0123456789", "symbols": b"#*$%&<>", "bars": b"|", "stops": b".,;:",
    "calls": b"!?", "beyond_ascii": bytes(range(128, 256)), "other_signs": b"\"'()+-/=@[\\]^_`{}~",
}
_NOT_LINE_END = np.arange(256) != 10


def _repeats(words_of: np.ndarray, h: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How many values of each text occur in it already, and how often its most frequent one does."""
    order = np.lexsort((h, words_of))
    text, value = words_of[order], h[order]
    starts = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (text[1:] != text[:-1])])) if len(value) else np.zeros(0, np.int64)
    times, most = np.diff(np.append(starts, len(value))), np.zeros(n)
    np.maximum.at(most, text[starts], times)
    return np.bincount(words_of, minlength=n) - np.bincount(text[starts], minlength=n), most


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for every text; all 0 for one that is null or empty."""
    words, n = Words(texts), len(texts)
    of, h, count = words.text_of(), words.hashes(), words.count
    length = np.diff(words.offsets)
    total = np.maximum(count, 1)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[words.offsets])

    signs = {name: per_text(np.isin(np.arange(256), list(of_kind))[words.data]) for name, of_kind in _SIGNS.items()}
    letters = np.bincount(of, words.end - words.start, n)
    lines = Words(texts, _NOT_LINE_END)
    dup_lines = _repeats(lines.text_of(), lines.hashes(), n)[0]
    plain = Words(texts, ALNUM)
    plain_h, plain_of, plain_n = plain.hashes(), plain.text_of(), np.maximum(plain.count, 1)
    same = np.bincount(plain_of[1:][(plain_h[1:] == plain_h[:-1]) & (plain_of[1:] == plain_of[:-1])], minlength=n) if len(plain_h) else np.zeros(n)
    repeated, top = _repeats(plain_of, plain_h, n)
    runs = chained(h, 3)
    whole = of[2:] == of[: len(runs)] if len(runs) else np.zeros(0, bool)
    columns = {
        "words": np.log1p(count), "word_length": letters / total, **{name: x / np.maximum(length, 1) for name, x in signs.items()},
        "words_per_line": np.log1p(count / np.maximum(lines.count, 1)), "distinct_words": 1 - repeated / plain_n, "same_as_next": same / plain_n,
        "repeated_runs": _repeats(of[: len(runs)][whole], runs[whole], n)[0] / total, "repeated_lines": dup_lines / np.maximum(lines.count, 1), "top_word": top / plain_n,
    }
    out = np.stack([columns[name] for name in STATISTICS], 1)
    out[length == 0] = 0
    return out


@dataclass
class AdditiveModel:
    """``edges`` part each statistic's values into bins, ``coarse`` gives each bin's
    place in a pair's table.  All scores are sums of looked-up values and ``base``."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros((len(STATISTICS), BINS)))
    coarse: np.ndarray = field(default_factory=lambda: np.zeros((len(STATISTICS), BINS), np.int64))
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)])

    def logits(self, x: np.ndarray) -> np.ndarray:
        at, out = self.bins(x), np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            out += table[at[k]]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            out += table[self.coarse[i, at[i]], self.coarse[j, at[j]]]
        return out


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g**2 / (h + 1.0)


def _step(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over one axis of bins: the Newton step of each bin, from the sums ``g`` and ``h`` of its rows."""
    total_g, total_h = g.sum(), h.sum()
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(total_g - left_g, total_h - left_h) - _gain(total_g, total_h)
        k = int(gain.argmax())
        if gain[k] > 1e-6:
            return np.concatenate([_step(g[: k + 1], h[: k + 1], depth - 1), _step(g[k + 1 :], h[k + 1 :], depth - 1)])
    return np.full(len(g), total_g / (total_h + 1.0))


def _pair_step(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a table into four quarters: its gain, and the Newton step of each cell."""
    corner = [np.cumsum(np.cumsum(a, 0), 1) for a in (g, h)]
    rows, columns, whole = [a[:-1, -1:] for a in corner], [a[-1:, :-1] for a in corner], [a[-1, -1] for a in corner]
    inner = [a[:-1, :-1] for a in corner]
    quarters = [inner, [r - a for r, a in zip(rows, inner, strict=True)], [c - a for c, a in zip(columns, inner, strict=True)]]
    quarters.append([w - r - c + a for w, r, c, a in zip(whole, rows, columns, inner, strict=True)])
    gain = sum(_gain(*q) for q in quarters)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    value = [float(q[0][i, j] / (q[1][i, j] + 1.0)) for q in quarters]
    step = np.empty_like(g)
    step[: i + 1, : j + 1], step[: i + 1, j + 1 :], step[i + 1 :, : j + 1], step[i + 1 :, j + 1 :] = value
    return float(gain[i, j] - _gain(*whole)), step


def fit(x: np.ndarray, good: np.ndarray, rounds: int = 150, rate: float = 0.1, n_pairs: int = 6) -> AdditiveModel:
    """Boost the tables of single statistics first, then those of the pairs that explain most of what is left."""
    model = AdditiveModel([np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) if len(x) else np.zeros(0) for c in x.T])
    share = (good.sum() + 0.5) / (len(good) + 1)
    model.base = float(np.log(share / (1 - share)))
    if len(np.unique(good)) < 2:
        return model
    at, score = model.bins(x), np.full(len(x), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return good - p, p * (1 - p)

    for _ in range(rounds):
        for k in range(len(STATISTICS)):
            g, h = (np.bincount(at[k], a, BINS) for a in slopes())
            step = rate * _step(g, h)
            model.tables[k] += step
            score += step[at[k]]
    for k in range(len(STATISTICS)):
        before = np.cumsum(np.bincount(at[k], minlength=BINS)) - np.bincount(at[k], minlength=BINS)
        model.coarse[k] = np.minimum(before * COARSE // len(x), COARSE - 1)
    small = np.take_along_axis(model.coarse, at, 1)

    def grid(i: int, j: int) -> list[np.ndarray]:
        return [np.bincount(small[i] * COARSE + small[j], a, COARSE**2).reshape(COARSE, COARSE) for a in slopes()]

    every = [(i, j) for i in range(len(STATISTICS)) for j in range(i)]
    model.pairs = sorted(every, key=lambda p: -_pair_step(*grid(*p))[0])[:n_pairs]
    model.pair_tables = [np.zeros((COARSE, COARSE)) for _ in model.pairs]
    for _ in range(rounds // 3):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            step = rate * _pair_step(*grid(i, j))[1]
            table += step
            score += step[small[i], small[j]]
    return model


def train(docs: DataFrame, labels: DataFrame, use: Column, max_rows: int = 20_000) -> AdditiveModel:
    """Learn ``labels.quality`` (1 good, 0 bad; other rows are passed over) where
    ``use`` holds for ``docs``, from the statistics of about ``max_rows`` labelled
    documents, chosen by ``doc_id``.  Of several labels the worst counts.  With no
    labels every text scores 0.5; with one kind only, all texts score alike."""
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    texts = docs.where(use).select("doc_id", "text")
    chosen = about(marked.join(texts.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id", max_rows)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, 2):
                x = statistics(part.column(2))
                rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns[:2], rows], ["doc_id", "good", "x"])

    few_rows(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    # At most about max_rows ids are chosen.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", "text").mapInArrow(measure, f"doc_id {kind}, good int, x array<double>").collect()
    rows.sort()
    return fit(np.array([r["x"] for r in rows], float).reshape(-1, len(STATISTICS)), np.array([r["good"] for r in rows], float))


def score(docs: DataFrame, model: AdditiveModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with ``score``, the chance that the text
    is good.  A null or empty text is scored by its statistics, which are all 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        return [1 / (1 + np.exp(-np.clip(shared.value.logits(statistics(texts)), -50, 50)))]

    return add_columns(docs, keep, [T.StructField("score", T.DoubleType())], compute)
