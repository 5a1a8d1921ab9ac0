"""Column names that operators use themselves, many languages, and whole texts in the mix (all texts made up)."""

import random

import pytest
from pyspark.sql import functions as F

from riverline.llm import language, mixing, quality_rules, toxicity

WORDS = "river rises falls rain upper valley boats wait old stone bridge calm water".split()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, "\n".join(" ".join(rng.choices(WORDS, k=6)) for _ in range(1 + i % 9)), "en", ("a", "b", None)[i % 3], 1, 1, 5, 6) for i in range(120)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int, toxic int, mix_shard int, mix_copy int").repartition(3)


def test_clashing_column_names(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(120)], "doc_id long, quality int, toxic int")
    assert isinstance(quality_rules.train(docs, labels), list)
    net = toxicity.train(docs, labels, F.lit(True), language.train(docs, F.lit(True)), rounds=1)
    assert toxicity.score(docs, net, ["doc_id", "toxic"]).count() == 120


def test_texts_in_the_mix_are_whole(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    once = mixing.mix(docs, mixing.Recipe(shard_words=500))
    rows = once.collect()
    assert rows and all(r["text"] == texts[r["doc_id"]] for r in rows)
    assert sorted(once.columns) == sorted(docs.columns)
    words = sum(len(t.split()) for t in texts.values())
    assert len({r["mix_shard"] for r in rows}) == 1.5 * words // 500
    assert abs(sum(len(r["text"].split()) for r in rows) - 1.5 * words) <= 3 * 27
    assert mixing.mix(once).count() > 0


def test_two_hundred_languages(spark):
    rng = random.Random(2)
    made = {f"l{k:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for k in range(200)}
    rows = [(k * 4 + i, " ".join(rng.choices(words, k=20)), lang) for k, (lang, words) in enumerate(made.items()) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    found = language.identify(docs, language.train(docs, F.col("doc_id") % 4 != 0), ["doc_id", "lang"]).where("doc_id % 4 = 0")
    assert found.where("lang = lang_pred").count() >= 195
