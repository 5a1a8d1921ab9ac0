"""Phrases against a plain version, on made-up texts."""

import collections
import re

import numpy as np
import pytest

from riverline.llm import collocations
from riverline.llm.collocations import Summary

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plainly(rows, threshold, longest, most, absorbed=50):
    count, words = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            count.update((lang, tuple(w[i : i + k])) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    found = {p: a for p, a in count.items() if len(p[1]) > 1 and a >= threshold}
    gone = {(lang, p[i : i + s]) for (lang, p), a in found.items() for s in range(2, len(p)) for i in range(len(p) - s + 1) if 100 * a >= absorbed * count[lang, p[i : i + s]]}
    ranked = collections.defaultdict(list)
    for lang, p in found.keys() - gone:
        a = count[lang, p]
        score, _, left, right = min((1000000 * a * a // (count[lang, p[:k]] * count[lang, p[k:]]), k, count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p)))
        ranked[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for lang, of in ranked.items() for i, (s, a, p, left, right) in enumerate(sorted(of)[:most])}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    words = np.array(["Old", "stone", "bridge", "über", "river", "the", "of", "x y", "🙂", "a\"b"])
    made = [(("en", "de", None, "und")[i % 4], "".join(w + s for w, s in zip(rng.choice(words, 60), rng.choice([" ", "  ", "\t", ". ", ",", "\n"], 60, p=[0.5, 0.1, 0.1, 0.1, 0.1, 0.1]), strict=True))) for i in range(80)]
    return made + [("en", None), ("en", ""), ("fr", " .,\n"), ("de", "old stone " * 20000), ("en", "the old stone bridge. " * 15)] * 2


@pytest.mark.parametrize(("threshold", "longest", "most"), [(10, 3, 2000), (5, 4, 7), (3, 2, 50)])
def test_equal_to_plain_counting(spark, rows, monkeypatch, threshold, longest, most):
    monkeypatch.setattr(collocations, "PART_MASS", 20_000)  # several parts
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = [tuple(r) for r in collocations.collocations(docs, threshold, longest, most).select(COLUMNS).collect()]
    assert len(got) == len(set(got)) and set(got) == plainly(rows, threshold, longest, most)


def test_nothing_to_count(spark):
    docs = spark.createDataFrame([(None, None, 1), ("en", " ", 2)], "lang string, text string, n long")
    assert collocations.collocations(docs).isEmpty() and collocations.collocations(docs.limit(0)).isEmpty()


def test_summaries_keep_every_frequent_key():
    """However the counts are dealt out, no key met ten times is lost."""
    rng = np.random.default_rng(2)
    keys = np.concatenate([rng.integers(0, 40, 3000), rng.integers(40, 60_000, 60_000)]).astype(np.uint64)
    rng.shuffle(keys)
    parts = []
    for piece in np.array_split(keys, 7):
        parts.append(Summary(len(keys) // 10 + 1))
        for x in np.array_split(piece, 5):
            parts[-1].merge(*np.unique(x, return_counts=True))
    whole = parts[0]
    for other in parts[1:]:
        whole.merge(other.keys, other.counts, other.lost)
    value, count = np.unique(keys, return_counts=True)
    assert whole.lost > 0 and len(whole.keys) <= whole.capacity
    assert set(value[count >= 10]) <= set(whole.possible(10))
