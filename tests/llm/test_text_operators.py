"""The text operators against plain versions, on small made-up documents."""

import collections
import math
import os
import re
import zlib

import pytest

import corpus_pipeline
from riverline.llm import decontamination, jaccard_join, language, language_model, licenses, mixing, quality_rules, secret_scan, token_counts, toxicity
from riverline.llm.text_arrays import fold

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COMMON = "the river rises and falls with rain in the upper valley while boats wait at the old stone bridge for calm water".split()
GERMAN = "der fluss steigt und die schiffe warten an der alten brücke auf ruhiges wasser im tal nach dem langen regen".split()


def sentence(words, seed, n):
    return " ".join(words[(seed * 7 + i * i * (seed % 5 + 1)) % len(words)] for i in range(n))


# Made-up texts and secrets: near copies, repeats, odd spaces, nulls and a very long text.
TEXTS = (
    [sentence(COMMON, i, 30 + i) for i in range(20)]
    + [sentence(GERMAN, i, 30 + i) for i in range(20)]
    + [" ".join(f"w{i}" for i in range(200)), " ".join(f"w{i}" for i in range(200)) + " end", " ".join(f"w{i}" if i != 90 else "x" for i in range(200))]
    + ['api_key = "abcdef0123456789abcdef0123" here', "AKIA" + "Q" * 16 + " and token:ab", "é password='Zz9+/_.=-' ü"]
    + ["All rights reserved. Licensed under CC BY-NC 4.0.", "you may not use this file except in compliance with the License", "same line\nsame line\n \n\nother #$|"]
    + [None, "", " \n\t", "a", "A b", "12 34 ...", "🙂 ؟", "a b c d e " * 3000]
)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de" if 20 <= i < 40 else "en", None if i % 9 == 8 else f"s{i % 4}", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, score int")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_languages_of_held_out_and_mixed_texts(spark, docs, empty):
    model = language.train(docs, fold(docs["doc_id"]) != 0)
    found = by_id(language.identify(docs, model, ["doc_id"]))
    assert all(found[i]["lang_pred"] == ("de" if i >= 20 else "en") for i in range(40))
    letterless = {i for i, t in enumerate(TEXTS) if not any(map(str.isalpha, t or ""))}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == letterless
    both = f"{sentence(COMMON, 1, 25)} {sentence(GERMAN, 2, 25)}"
    spans = language.identify(spark.createDataFrame([(1, both)], "doc_id long, text string"), model, ["doc_id"]).first()["spans"]
    assert [s["lang"] for s in spans] == ["en", "de"]
    assert abs(spans[1]["start"] - len(sentence(COMMON, 1, 25))) < 20
    assert by_id(language.identify(docs, language.train(empty, fold(empty["doc_id"]) != 0), ["doc_id"]))[0]["lang_pred"] == "und"


def test_rare_languages_are_learned_from_a_sample(spark):
    texts = [(i, sentence(GERMAN if i < 2 else COMMON, i, 30), "de" if i < 2 else "en") for i in range(1000)]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.train(table, table["doc_id"] >= 0, max_rows=20)
    assert [r["lang_pred"] for r in language.identify(table, model, ["doc_id"]).orderBy("doc_id").take(3)] == ["de", "de", "en"]


def test_secrets_by_pattern_and_redaction(docs, empty):
    found = by_id(secret_scan.scan(docs, secret_scan.train(docs), ["doc_id"]))
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(TEXTS):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        want = [(secret_scan.KINDS[k], a, b) for a, k, b in sorted(spans)]
        assert [tuple(s) for s in found[i]["secrets"] if s["kind"] != "model"] == want
    assert found[43]["redacted"] == '[secret]" here'
    assert found[0]["redacted"] is None
    assert secret_scan.scan(empty, secret_scan.train(empty), ["doc_id"]).count() == 0


def test_chain_decoding_finds_the_best_path():
    import itertools

    import numpy as np

    rng = np.random.default_rng(1)
    model = secret_scan.ChainModel(rng.normal(size=(secret_scan.FEATURES, 3)), rng.normal(size=(3, 3)))
    model.moves[0, 2] = -1e4
    features = rng.integers(0, secret_scan.FEATURES, (6, 3))
    tags = secret_scan.decode(model, features, np.array([False, True, True, True, False, True]))
    scores = model.weights[features].sum(1)
    for low, high in ((0, 4), (4, 6)):
        ways = [w for w in itertools.product(range(3), repeat=high - low) if w[0] != 2]
        best = max(ways, key=lambda w: sum(scores[low + i, t] for i, t in enumerate(w)) + sum(model.moves[a, b] for a, b in zip(w, w[1:], strict=False)))
        assert tuple(tags[low:high]) == best


@pytest.mark.parametrize("part_bytes", [1 << 20, 40])
def test_benchmark_words_in_documents(spark, docs, part_bytes):
    items = [(1, " ".join(f"W{i}" for i in range(50, 80))), (2, "old stone"), (None, "a B"), (3, None), (4, "..."), (5, "a b")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(decontamination.contamination(decontamination.find_matches(docs, benchmark, ["doc_id"], part_bytes=part_bytes)))
    for i, text in enumerate(TEXTS):
        words, hit, named = plain(text), set(), set()
        for item, other in items:
            other = plain(other)
            n = min(13, len(other))
            windows = {tuple(other[k : k + n]) for k in range(len(other) - n + 1)} if n else set()
            at = [k for k in range(len(words) - n + 1) if n and tuple(words[k : k + n]) in windows]
            hit |= {k + j for k in at for j in range(n)}
            named |= {"" if item is None else str(item)} if at else set()
        r = found[i]
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == (len(words), len(hit), sorted(named))
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert max(m["words"] for m in found[40]["matches"]) == 30


def shingles(text):
    words = spaced((text or "").translate(LOWER))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def test_near_copies_equal_all_pairs(spark, docs, empty):
    base = [f"v{i}" for i in range(150)]
    # A family of edited copies, some linked only by way of others, beside the common documents.
    family = [" ".join(x if i not in {(k * 13 + j * 29) % 150 for j in range(k % 6)} else f"{k}n{i}" for i, x in enumerate(base)) for k in range(60)]
    texts = dict(enumerate([*TEXTS, *family, TEXTS[0]]))
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets, component = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in range(4):
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(jaccard_join.near_copies(table))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), component[i]) for i in texts}
    assert {r["doc_id"] for r in jaccard_join.first_of_each(table.union(table.limit(5))).collect()} == {i for i in texts if component[i] == i}
    assert jaccard_join.near_copies(empty).count() == 0


def test_training_texts_lose_copies_with_added_words(spark):
    base = [f"v{i}" for i in range(300)]
    # 296 five-word runs; the copies share 296 of 336 (0.88) and 296 of 376 (0.79) with the first text.
    texts = [(k, " ".join(base + [f"{k}n{i}" for i in range(more)])) for k, more in enumerate((0, 40, 80))]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 2}


def test_mix_reaches_its_targets(docs, empty):
    sized = mixing.with_sizes(docs, ["doc_id", "source"])
    rows = mixing.draw(sized, mixing.plan(sized, mixing.Recipe())).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(spaced(t)) for i, t in enumerate(TEXTS)}
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    # Texts are taken whole: what is missing is at most half of one that was left out.
    left_out = {s: [r["size"] for r in rows if r["source"] == s and r["taken"] < 2 * r["size"]] for s in target}
    assert all(abs(taken[s] - t) <= 1 + max([0, *left_out[s]]) / 2 for s, t in target.items())
    assert math.isclose(sum(target.values()), 1.5 * sum(r["size"] for r in rows))
    mixed = mixing.mix(docs).collect()
    assert sum(len(spaced(r["text"])) for r in mixed) == sum(taken.values())
    assert mixing.mix(empty).count() == 0


def test_token_counts_equal_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = tokenizers.Tokenizer.from_file(path).encode
    found = by_id(token_counts.count_tokens(docs, path, ["doc_id"]))
    assert all(found[i]["n_tokens"] == len(encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS))
    own = token_counts.Transducer(open(path, encoding="utf-8").read())
    for text in ("<|endoftext|>I'll<|startoftext|>", "ΑΣ ΣΑΣ ½x² İ", "é\x1c _a__1", "日本語 한국어", "q" * 500):
        assert own.count(text) == len(encode(text, add_special_tokens=False).ids)


def test_word_scores_equal_plain_counts(docs):
    tokens = {i: [*spaced((t or "").translate(LOWER)), None] for i, t in enumerate(TEXTS)}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = collections.Counter(w for i, t in tokens.items() if i not in held for w in t)
    n, distinct = sum(counts.values()), len(counts)
    found = by_id(language_model.score(docs, fold(docs["doc_id"]) != 1))
    for i, t in tokens.items():
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(w in counts for w in t), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (distinct + 1))) for w in t), rel_tol=1e-9)
    assert sum(r["score"] for r in found.values()) > sum(r["base_score"] for r in found.values())


def test_model_scores_equal_plain_counts_of_all_runs(spark):
    # Made-up texts: 30,000 words that are each rare, and a run of three that occurs twice among them.
    texts = [" ".join(f"{k}n{i}" for i in range(3000)) for k in range(10)] + ["a calm river", "see a calm river", "a calm sea", None, "river"]
    tokens = [[*spaced(t), None] for t in texts]
    counts = collections.Counter(tuple(t[i : i + n]) for t in tokens[:12] for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total = sum(n for g, n in counts.items() if len(g) == 1)
    distinct = sum(len(g) == 1 for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (distinct + 1))
        return (counts[gram] + language_model.PRIOR * chance(gram[1:])) / (counts[gram[:-1]] + language_model.PRIOR)

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = by_id(language_model.score(table, table["doc_id"] < 12))
    for k, t in enumerate(tokens):
        assert math.isclose(found[k]["score"], sum(math.log10(chance(tuple(t[max(0, i - 2) : i + 1]))) for i in range(len(t))), rel_tol=1e-9)


def test_model_scores_do_not_depend_on_the_split(spark):
    # Made-up texts: "river" is twice as frequent in the first one as in both together.
    texts = [(k, " ".join(["river"] * (2 - k) + [f"{k}n{i}" for i in range(n)])) for k, n in enumerate((9_900, 19_000))]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartitionByRange(2, "doc_id")
    apart, together = (by_id(language_model.score(t, t["doc_id"] >= 0)) for t in (table, table.coalesce(1)))
    assert all(math.isclose(apart[k]["score"], together[k]["score"], rel_tol=1e-12) for k in (0, 1))


def test_license_phrases_and_notices(docs, empty):
    found = by_id(licenses.scan(docs))
    assert (found[46]["places"], found[46]["phrase_labels"]) == ([5, 0], ["cc-by", "reserved"])
    assert [s["label"] for s in found[47]["spans"]] == ["apache-2.0"]
    assert (found[0]["spans"], found[0]["score"]) == ([], 0)
    assert {i: r["n_words"] for i, r in found.items()} == {i: len(plain(t)) for i, t in enumerate(TEXTS)}
    assert licenses.scan(empty).count() == 0


def test_text_statistics_equal_plain_ones(docs):
    for i, r in by_id(quality_rules.statistics(docs, ["doc_id"])).items():
        text, words = TEXTS[i] or "", spaced(TEXTS[i])
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if spaced(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(r)[1:6] == want


def test_rules_recover_a_threshold():
    import numpy as np

    x = np.random.default_rng(0).random((3000, len(quality_rules.RATIOS)))
    bad = (x[:, 2] > 0.7) & (x[:, 4] > 0.5)
    rules = quality_rules.learn(x, bad)
    dropped = np.any([r.covers(x) for r in rules], 0)
    assert (dropped == bad).mean() > 0.97


def test_toxic_words_are_learned(spark, docs):
    # Made-up insults stand for toxic texts.
    rows = [(i, sentence(COMMON, i, 40) + (" you blockhead " if i % 3 == 0 else " ") + sentence(COMMON, i + 5, 20), "en") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    use = fold(table["doc_id"]) != 0
    net = toxicity.train(table, labels, use, language.train(table, use))
    held = {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    found = by_id(toxicity.score(table, net, ["doc_id"]))
    assert sum((found[i]["score"] >= 0.5) == (i % 3 == 0) for i in held) > 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(docs, net, ["doc_id"]).collect())

