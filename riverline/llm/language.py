"""Language identification by word, with spans for texts of several languages.

A language is known by the frequencies of its byte trigrams inside words.
Every word scores under each language whose script it is written in; a Viterbi
pass over the words, paying a penalty for each change of language, labels the
spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverline.llm.text_arrays import ALNUM, LOWER, Words, about_each, add_columns, blocks

UNKNOWN = "und"
BUCKETS = 1 << 16
SCALE = 64
EXCLUDED = -(1 << 20)

# First bytes of UTF-8 characters by script: Latin, Greek, Cyrillic, Hebrew and
# Armenian, Arabic, South Asian, Chinese and Japanese, Korean.
SCRIPTS = [(0xC3, 0xCB), (0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7), (0xD8, 0xDF), (0xE0, 0xE1), (0xE3, 0xE9), (0xEA, 0xED)]
SCRIPT_BIT = np.zeros(256, np.uint8)
for _i, (_low, _high) in enumerate(SCRIPTS):
    SCRIPT_BIT[_low : _high + 1] = 1 << _i
SCRIPT_BIT[97:123] = SCRIPT_BIT[65:91] = 1


@dataclass
class LanguageModel:
    """Learned languages, their trigram scores (bucket, language) and their scripts as bits."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _trigrams(words: Words) -> np.ndarray:
    """The bucket of the three bytes round each byte; all separators are alike."""
    plain = np.where(ALNUM[words.data], LOWER[words.data], 32).astype(np.uint32)
    padded = np.concatenate([[np.uint32(32)], plain, [np.uint32(32)]]).astype(np.uint32)
    three = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
    return ((three * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


def _scripts(words: Words) -> np.ndarray:
    """The scripts of each word, as bits."""
    if not len(words.start):
        return np.zeros(0, np.uint8)
    bits = np.append(SCRIPT_BIT[words.data], np.uint8(0))
    return np.bitwise_or.reduceat(bits, np.stack([words.start, words.end], 1).ravel())[::2]


def train(docs: DataFrame, use: Column, max_rows: int = 20_000) -> LanguageModel:
    """Learn the values of ``lang`` from ``text``, in rows where ``use`` holds
    and neither is null.  About ``max_rows`` rows of each language serve, chosen by ``doc_id``."""
    rows = docs.where(use & docs["lang"].isNotNull() & docs["text"].isNotNull()).select("doc_id", "lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in blocks(batch, 1):
                langs = np.array(part.column(0).to_pylist(), object)
                for lang in set(langs):
                    words = Words(part.column(1).filter(pa.array(langs == lang)), ALNUM)
                    inside = ALNUM[words.data]
                    here = np.bincount(_trigrams(words)[inside], minlength=BUCKETS + 8)
                    bits = _scripts(words)
                    here[BUCKETS:] = [int(((bits >> i) & 1).sum()) for i in range(8)]
                    sums[lang] = sums.get(lang, 0) + here
        for lang, here in sums.items():
            at = np.flatnonzero(here)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(here[at])], ["lang", "at", "n"])

    chosen = about_each(rows, "lang", "doc_id", max_rows).select("lang", "text")
    counted = chosen.mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in counted})
    place = {x: i for i, x in enumerate(languages)}
    table = np.zeros((BUCKETS + 8, len(languages)))
    for r in counted:
        table[r["at"], place[r["lang"]]] = r["n"]
    seen, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    scores = np.round(SCALE * np.log(seen / seen.sum(0))).astype(np.int32)
    common = scripts > 0.01 * scripts.sum(0)
    return LanguageModel(languages, scores, (common * (1 << np.arange(8))[:, None]).sum(0).astype(np.uint8))


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """The score of each word under each language.  Languages never written in
    the word's script are excluded, unless that would exclude all."""
    buckets = _trigrams(words)
    out = np.zeros((len(words.start), len(model.languages)), np.int64)
    for k in range(out.shape[1]):
        total = np.concatenate([[0], np.cumsum(model.scores[:, k][buckets], dtype=np.int64)])
        out[:, k] = total[words.end] - total[words.start]
    bits = _scripts(words)[:, None]
    strange = (bits & ~model.scripts[None, :]) != 0
    out[strange & ~strange.all(1)[:, None]] += EXCLUDED
    return out


def best_path(scores: np.ndarray, first: np.ndarray, penalty: int) -> np.ndarray:
    """The language of every word on the best path through each text, where a
    change of language costs ``penalty``.  All texts advance together, word by word."""
    n = np.diff(first)
    order = np.argsort(-n, kind="stable")
    n, base = n[order], first[:-1][order]
    active = np.searchsorted(-n, -np.arange(int(n.max(initial=0))), side="left")
    value = np.zeros((len(n), scores.shape[1]), np.int64)
    changed = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    for t, a in enumerate(active):
        at, before = base[:a] + t, value[:a]
        top = before.max(1)[:, None] - penalty
        source[at] = before.argmax(1)
        changed[at] = before < top
        value[:a] = np.maximum(before, top) + scores[at]
    state, labels = value.argmax(1), np.zeros(len(scores), np.int16)
    for t in range(len(active) - 1, -1, -1):
        a = active[t]
        at, now = base[:a] + t, state[:a]
        labels[at] = now
        state[:a] = np.where(changed[at, now], source[at], now)
    return labels


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], penalty: float = 12.0, text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists start, end (characters, end exclusive) and language of each
    stretch; ``lang_pred`` is the language of most bytes in words and ``score``
    their share.  A null, empty or letterless text is ``und`` with score 0, no
    spans; so is every text if the model learned no language.  Ties go to the
    language first in order."""
    names = np.array([*model.languages, UNKNOWN], object)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def compute(texts: pa.Array) -> list:
        words = Words(texts, ALNUM)
        rows, langs = len(texts), len(model.languages)
        lower = LOWER[words.data]
        letters = np.concatenate([[0], np.cumsum((lower >= 97) & (lower <= 122))])
        known = np.diff(letters[words.offsets]) > 0
        for i in np.flatnonzero(~known & (words.count > 0)):
            known[i] = any(map(str.isalpha, texts[int(i)].as_py()))
        if not langs or not len(words.start):
            return [[UNKNOWN] * rows, np.zeros(rows), pa.array([[]] * rows, spans_type)]
        labels = best_path(word_scores(words, model), words.first, int(penalty * SCALE))
        text_of = words.text_of()
        weight = np.bincount(text_of * langs + labels, words.end - words.start, rows * langs).reshape(rows, langs)
        share = weight.max(1) / np.maximum(weight.sum(1), 1)
        begins = np.ones(len(labels), bool)
        begins[1:] = (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])
        begins &= known[text_of]
        at = np.flatnonzero(begins)
        ends = np.flatnonzero(np.append(begins[1:] | (text_of[1:] != text_of[:-1]), True) & known[text_of])
        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        zero = chars[words.offsets[:-1]][text_of[at]]
        spans = pa.StructArray.from_arrays(
            [pa.array(chars[words.start[at]] - zero), pa.array(chars[words.end[ends]] - zero), pa.array(names[labels[at]], pa.string())], fields=list(spans_type.value_type)
        )
        cuts = np.searchsorted(text_of[at], np.arange(rows + 1)).astype(np.int32)
        return [names[np.where(known, weight.argmax(1), langs)], np.where(known, share, 0.0), pa.ListArray.from_arrays(pa.array(cuts), spans, type=spans_type)]

    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("lang", T.StringType())]))),
    ]
    return add_columns(docs, keep, fields, compute, text)

