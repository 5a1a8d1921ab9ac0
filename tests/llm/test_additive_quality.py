"""The additive model of text quality, on made-up texts and numbers."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riverline.llm import additive_quality as quality

WORDS = "the river rises and falls with rain in upper valley while boats wait at old stone bridge for calm water".split()


def made_up(i, bad):
    rng = np.random.default_rng(i)
    words = [str(w) for w in rng.choice(WORDS, 40 + i % 50)]
    if bad:
        words = [[w + "$$$" for w in words], [w.upper() + "!!" for w in words], words[:1] * len(words), " | ".join(words).split(" ")][i % 4]
    return " ".join(words).capitalize() + "." if not bad else " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, made_up(i, i % 5 == 0), 7) for i in range(900)] + [(900, None, 7), (901, "", 7), (902, "é" * 50_000 + " x" * 100_000, 7), (None, "no id", 7), (3, made_up(3, False), 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(900)] + [(3, 1), (None, 0), (5, None), (7, 9)], "doc_id long, quality int")


def test_statistics_of_single_texts():
    texts = ["A b\na b\n\nA b", None, "", "one two three one two three", "é!?|#"]
    got = {name: column for name, column in zip(quality.STATISTICS, quality.statistics(pa.array(texts)).T, strict=True)}
    assert got["words"].tolist() == pytest.approx(np.log1p([6, 0, 0, 6, 1]).tolist())
    assert got["repeated_lines"].tolist() == pytest.approx([2 / 3, 0, 0, 0, 0])
    assert got["distinct_words"].tolist() == pytest.approx([1 / 3, 0, 0, 0.5, 1])
    assert got["repeated_runs"].tolist() == pytest.approx([2 / 6, 0, 0, 1 / 6, 0])
    assert got["capitals"][0] == pytest.approx(2 / 12) and got["calls"][4] == pytest.approx(2 / 6) and got["top_word"][3] == pytest.approx(2 / 6)


def test_held_out_texts(docs, labels):
    model = quality.train(docs, labels, F.col("doc_id") % 3 != 0)
    scored = quality.score(docs, model, ["doc_id", "quality"]).collect()
    assert len(scored) == 905 and all(0 <= r["score"] <= 1 for r in scored)
    held = [(r["score"] >= 0.5, r["doc_id"] % 5 != 0) for r in scored if r["doc_id"] is not None and r["doc_id"] < 900 and r["doc_id"] % 3 == 0]
    assert np.mean([a == b for a, b in held]) > 0.97
    again = quality.train(docs.repartition(5), labels, F.col("doc_id") % 3 != 0)
    assert np.array_equal(model.tables, again.tables)


def test_few_labels(docs, labels):
    assert {r["score"] for r in quality.score(docs, quality.train(docs, labels.limit(0), F.lit(True)), ["doc_id"]).collect()} == {0.5}
    alike = quality.score(docs, quality.train(docs, labels.where("quality = 1"), F.lit(True)), ["doc_id"]).collect()
    assert len({r["score"] for r in alike}) == 1 and alike[0]["score"] > 0.99
    assert quality.score(docs.limit(0), quality.train(docs.limit(0), labels, F.lit(True)), ["doc_id"]).isEmpty()


def test_pairs_explain_what_single_tables_cannot():
    rng = np.random.default_rng(4)
    x = rng.random((4000, len(quality.STATISTICS)))
    good = ((x[:, 2] > 0.5) ^ (x[:, 5] > 0.5)).astype(float)
    model = quality.fit(x[:3000], good[:3000])
    assert (5, 2) in model.pairs
    assert np.mean((model.logits(x[3000:]) > 0) == (good[3000:] == 1)) > 0.9


def test_scores_are_sums_of_table_entries():
    rng = np.random.default_rng(5)
    x = rng.random((300, len(quality.STATISTICS)))
    model = quality.fit(x, (x[:, 0] + x[:, 1] > 1).astype(float), rounds=10)
    row = x[7]
    place = [sum(row[k] >= e for e in edges) for k, edges in enumerate(model.edges)]
    plain = model.base + sum(model.tables[k][b] for k, b in enumerate(place))
    plain += sum(t[model.coarse[i][place[i]]][model.coarse[j][place[j]]] for (i, j), t in zip(model.pairs, model.pair_tables, strict=True))
    assert model.logits(x)[7] == pytest.approx(plain)
