"""Near copies in families that make large groups, on made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from riverline.llm import jaccard_join


def family(rng, base, k, edits):
    """Copies of a text with a few words changed in each."""
    out = []
    for _ in range(k):
        words = list(base)
        for i in rng.sample(range(len(words)), edits):
            words[i] = f"x{rng.randrange(10**9)}"
        out.append(" ".join(words))
    return out


def two_families(k, seed=1):
    """Two families that share half of their words, too little to link them."""
    rng = random.Random(seed)
    one = [f"w{rng.randrange(10**9)}" for _ in range(300)]
    other = one[:150] + [f"w{rng.randrange(10**9)}" for _ in range(150)]
    return family(rng, one, k, 2) + family(rng, other, k, 2)


def plainly(texts, size, least, whole):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and component[i] != component[j] and whole * len(a & sets[j]) >= least * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return [(len(s), c) for s, c in zip(sets, component, strict=True)]


@pytest.mark.parametrize(("small", "size", "least"), [(512, 5, 80), (3, 5, 80), (3, 3, 90)])
def test_equal_to_all_pairs(spark, monkeypatch, small, size, least):
    monkeypatch.setattr(jaccard_join, "SMALL", small)
    rng = random.Random(7)
    base = [f"v{rng.randrange(10**9)}" for _ in range(120)]
    # Edited more and more, so that some copies are linked only by way of others.
    texts = two_families(12) + [t for edits in (1, 3, 5, 8) for t in family(rng, base, 8, edits)] + ["", "a", "a b", "a B", " ".join(base[:100]), " ".join(base)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_copies(docs, size, least, 100).collect()}
    lowered = [t.replace("B", "b") for t in texts]
    assert [got[i] for i in range(len(texts))] == plainly(lowered, size, least, 100)


def test_only_look_alikes_are_compared(spark, monkeypatch):
    """Texts of different families are not compared, however many families there are."""
    rng, compared, compare = random.Random(3), [], jaccard_join._compare

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_compare", counted)
    texts = [t for _ in range(300) for t in family(rng, [f"w{rng.randrange(10**9)}" for _ in range(rng.randrange(100, 400))], 2, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = jaccard_join.near_copies(docs, 5, 80, 100)
    assert found.where("component_id = doc_id - doc_id % 2").count() == 600
    assert sum(compared) == 300


def test_a_text_has_one_count_of_its_own_ngrams(spark):
    """However many tasks the n-grams meet in."""
    rows = [(i, [j << 48 for j in range(i * 40, i * 40 + 41)]) for i in range(50)]
    keyed = spark.createDataFrame(rows, "doc_id long, keys array<long>").repartition(3)
    for parts in (32, 128):
        own = jaccard_join._meet(keyed, parts, shared=False).collect()
        assert sorted(map(tuple, own)) == [(i, 40 if i in (0, 49) else 39) for i in range(50)]


def test_a_large_group_is_compared_once(spark, monkeypatch):
    """Members that have much in common are not compared with one pivot after the other."""
    rng, compared, compare = random.Random(5), [], jaccard_join._compare

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_compare", counted)
    monkeypatch.setattr(jaccard_join, "SMALL", 20)
    base = [f"w{rng.randrange(10**9)}" for _ in range(200)]
    texts = [t for edits in (2, 3, 7) for t in family(rng, base, 60, edits)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_copies(docs, 3, 90, 100).collect()}
    assert [got[i] for i in range(len(texts))] == plainly(texts, 3, 90, 100)
    assert len(compared) == 2


def test_texts_stay_where_they_are(spark):
    """However many ids are looked for, only the bits that know them travel."""
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    found = jaccard_join._among(docs, docs.where("doc_id % 2 = 0").select("doc_id"))
    assert found.where("doc_id % 2 = 0").count() == 150_000
    assert found.where("doc_id % 2 = 1").count() < 20_000
    assert "hashpartitioning(doc_id" not in found._jdf.queryExecution().executedPlan().toString()
