"""Toxicity of texts: a small convolutional network over hashed words.

A word's vector is the sum of two hashed embeddings, so that hardly any two
words share both.  Filters over one, two and three words slide along the text,
the strongest response of each counts, and a linear layer weighs them.  The
score is then shifted so that 0.5 is the best threshold for the text's language,
which is itself told from the text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverline.llm.language import LanguageModel, word_scores
from riverline.llm.text_arrays import ALNUM, Words, about, add_columns, blocks

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 15, 8, 6, (1, 2, 3)


def buckets(h: np.ndarray) -> np.ndarray:
    """The two embedding rows of each word."""
    first = (h % np.uint64(BUCKETS)).astype(np.int64)
    return np.stack([first, ((h >> np.uint64(32)) % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS], 1)


@dataclass
class Network:
    """Embeddings, filters by width (width, size, filters), their biases, the last layer, and thresholds by language."""

    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    last: np.ndarray
    languages: LanguageModel
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def responses(self, rows: np.ndarray, first: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter in each text, 0 where the text
        is shorter than the filter, and (if asked for) the word where it begins."""
        texts, n = np.repeat(np.arange(len(first) - 1), np.diff(first)), len(rows)
        top = np.full((len(first) - 1, len(WIDTHS) * FILTERS), -np.inf, np.float32)
        at = np.zeros(top.shape, np.int64)
        full = np.flatnonzero(np.diff(first))
        left = first[texts + 1] - np.arange(n)
        for k, (width, kernel) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            here = np.zeros((n, FILTERS), np.float32)
            for j in range(width):
                table = self.words @ kernel[j]
                here[: n - j] += table[rows[j:, 0]] + table[rows[j:, 1]]
            here[left < width] = -np.inf
            if len(full):
                top[full, columns] = np.maximum.reduceat(here, first[full])
            if places:
                for f in range(FILTERS):
                    hit = np.flatnonzero(here[:, f] == top[texts, k * FILTERS + f])[::-1]
                    at[texts[hit], k * FILTERS + f] = hit
        return np.where(np.isfinite(top), np.maximum(top + self.bias, 0), 0), at

    def logits(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.responses(rows, first)[0] @ self.last[:-1] + self.last[-1]

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, rounds: int, rng: np.random.Generator) -> None:
        """Adaptive gradient descent on the log loss, 64 texts at a time; both labels weigh the same."""
        weight = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-6), 0.5 / max(1 - toxic.mean(), 1e-6))
        seen = {k: np.full_like(v, 1e-6) for k, v in enumerate([self.words, *self.filters, self.bias, self.last])}

        def move(k: int, what: np.ndarray, slope: np.ndarray, rows=slice(None)) -> None:
            seen[k][rows] += slope**2
            what[rows] -= 0.05 * slope / np.sqrt(seen[k][rows])

        for _ in range(rounds):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), 64):
                batch = order[i : i + 64]
                rows = np.concatenate([texts[j] for j in batch])
                first = np.concatenate([[0], np.cumsum([len(texts[j]) for j in batch])])
                top, at = self.responses(rows, first, places=True)
                p = 1 / (1 + np.exp(-(top @ self.last[:-1] + self.last[-1])))
                wrong = (weight[batch] * (p - toxic[batch]) / len(batch)).astype(np.float32)
                back = wrong[:, None] * self.last[:-1] * (top > 0)
                move(len(WIDTHS) + 2, self.last, np.append(wrong @ top, wrong.sum()).astype(np.float32) + 1e-4 * self.last)
                move(len(WIDTHS) + 1, self.bias, back.sum(0))
                touched, slopes = [], []
                for k, (width, kernel) in enumerate(zip(WIDTHS, self.filters, strict=True)):
                    slope = np.zeros_like(kernel)
                    for f in range(FILTERS):
                        g = back[:, k * FILTERS + f]
                        on = np.flatnonzero(g)
                        for j in range(width):
                            word = rows[at[on, k * FILTERS + f] + j]
                            slope[j, :, f] = g[on] @ (self.words[word[:, 0]] + self.words[word[:, 1]])
                            touched.append(word.ravel())
                            slopes.append(np.repeat(g[on][:, None] * kernel[j, :, f], 2, 0))
                    move(k + 1, kernel, slope)
                where, place = np.unique(np.concatenate(touched), return_inverse=True)
                total = np.zeros((len(where), SIZE), np.float32)
                np.add.at(total, place, np.concatenate(slopes))
                move(0, self.words, total, where)


def _language(words: Words, model: LanguageModel) -> np.ndarray:
    """The language of each text as a whole; the number of languages if there is none."""
    total = np.concatenate([np.zeros((1, len(model.languages)), np.int64), np.cumsum(word_scores(words, model), 0)])
    sums = total[words.first[1:]] - total[words.first[:-1]]
    return np.where((words.count > 0) & (sums.shape[1] > 0), sums.argmax(1) if sums.shape[1] else 0, len(model.languages))


def _best_threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the best F1, halfway between the scores it parts."""
    order = np.argsort(-logits, kind="stable")
    hits, ranked = np.cumsum(toxic[order]), logits[order]
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + toxic.sum())
    k = int(f1.argmax())
    return float((ranked[k] + ranked[min(k + 1, len(ranked) - 1)]) / 2)


def train(docs: DataFrame, labels: DataFrame, use: Column, languages: LanguageModel, max_rows: int = 3_000, rounds: int = 8, seed: int = 5) -> Network:
    """Learn ``labels.toxic`` (0 or 1; other rows are passed over) where ``use``
    holds for ``docs``, from about ``max_rows`` documents of each label, chosen
    by ``doc_id``.  A fifth of them sets the thresholds; a language with under 20
    toxic ones there takes the common threshold.  Without both labels every text scores 0."""
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    allowed = marked.join(docs.where(use).select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = about(allowed.where("toxic = 1"), "doc_id", max_rows).unionByName(about(allowed.where("toxic = 0"), "doc_id", max_rows))

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, 2):
                words = Words(part.column(2), ALNUM)
                h = words.hashes()
                each = [h[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(each, pa.binary()), pa.array(_language(words, languages))], ["doc_id", "toxic", "words", "language"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.where(use).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").mapInArrow(hashes, f"doc_id {kind}, toxic int, words binary, language long").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["words"]))
    rng, wide = np.random.default_rng(seed), len(WIDTHS) * FILTERS
    net = Network(
        rng.normal(0, 0.1, (2 * BUCKETS, SIZE)).astype(np.float32), [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(wide, np.float32), np.append(rng.normal(0, 0.3, wide), 0).astype(np.float32), languages,
    )
    toxic = np.array([r["toxic"] for r in rows])
    if len(set(toxic)) < 2:
        net.last[:], net.thresholds = 0, np.full(len(languages.languages) + 1, 50.0)
        return net
    texts, spoken = [buckets(np.frombuffer(r["words"], np.uint64)) for r in rows], np.array([r["language"] for r in rows])
    held = np.arange(len(rows)) % 5 == 4
    net.fit([t for t, h in zip(texts, held, strict=True) if not h], toxic[~held], rounds, rng)
    if len(set(toxic[held])) < 2:
        held[:] = True
    places = np.flatnonzero(held)
    logits = np.array([net.logits(texts[i], np.array([0, len(texts[i])]))[0] for i in places])
    common = _best_threshold(logits, toxic[places])
    net.thresholds = np.full(len(languages.languages) + 1, common)
    for k in range(len(languages.languages)):
        own = spoken[places] == k
        if toxic[places][own].sum() >= 20 and (toxic[places][own] == 0).any():
            net.thresholds[k] = _best_threshold(logits[own], toxic[places][own])
    return net


def score(docs: DataFrame, net: Network, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with ``score``, from 0 to 1: from 0.5 on
    the text counts as toxic.  A null or empty text is scored like any other, by
    the last layer's constant alone."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def compute(texts: pa.Array) -> list:
        net, words = shared.value, Words(texts, ALNUM)
        shifted = net.logits(buckets(words.hashes()), words.first) - net.thresholds[_language(words, net.languages)]
        return [1 / (1 + np.exp(-np.clip(shifted, -50, 50).astype(float)))]

    return add_columns(docs, keep, [T.StructField("score", T.DoubleType())], compute)
