"""The operators over whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.llm import additive_quality, collocations, decontamination, jaccard_join, language, language_model, licenses, mixing, quality_rules, secret_scan, token_counts, toxicity
from riverline.llm.text_arrays import fold


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read(spark, root, "documents")
    model = language.train(docs, fold(docs["doc_id"]) != 0)
    found = language.identify(docs, model, ["doc_id"])
    return found.select("doc_id", (fold(found["doc_id"]) == 0).alias("held_out"), "lang_pred", "score", F.size("spans").cast("long").alias("n_spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read(spark, root, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs), ["doc_id"]).drop("redacted")

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    fixed = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select("doc_id", *counts, F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, word for word, and in which items."""
    found = decontamination.find_matches(read(spark, root, "documents"), read(spark, root, "benchmark"), ["doc_id"])
    items = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256")
    return decontamination.contamination(found).select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items, "contaminated")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the weighted mix takes of every document."""
    sized = mixing.with_sizes(read(spark, root, "documents"), ["doc_id", "source"])
    drawn = mixing.draw(sized, mixing.plan(sized, mixing.Recipe()))
    return drawn.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The token count of every document and whether it is over a context of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts.count_tokens(read(spark, root, "documents"), vocabulary, ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document under a model of four fifths of them."""
    docs = read(spark, root, "documents")
    return language_model.score(docs, fold(docs["doc_id"]) != 1).withColumn("held_out", ~F.col("trained")).drop("trained")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four fifths of them."""
    docs = read(spark, root, "documents")
    use = fold(docs["doc_id"]) != 0
    net = toxicity.train(docs, read(spark, root, "labels"), use, language.train(docs, use))
    scored = toxicity.score(docs, net, ["doc_id"])
    return scored.select("doc_id", (fold(scored["doc_id"]) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license phrases and notices of every document."""
    found = licenses.scan(read(spark, root, "documents"))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    every = F.concat("phrase_labels", F.transform("spans", lambda s: s["label"]))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        listed(F.col("phrase_labels")).alias("base_labels"), listed(every).alias("labels"), "score",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and whether fixed limits and the learned rules keep it."""
    docs = read(spark, root, "documents")
    rules = quality_rules.train(docs, read(spark, root, "labels"))
    found = quality_rules.statistics(docs, ["doc_id"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*columns, failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document: 90 % of three-word runs in common, directly or by way of others."""
    return jaccard_join.near_copies(read(spark, root, "documents"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations.collocations(read(spark, root, "documents"))


def document_goodness(spark: SparkSession, root: str) -> DataFrame:
    """The chance of every document to be a good one, learned from labels of four fifths of them."""
    docs = read(spark, root, "documents")
    model = additive_quality.train(docs, read(spark, root, "labels"), fold(docs["doc_id"]) != 0)
    scored = additive_quality.score(docs, model, ["doc_id"])
    return scored.select("doc_id", (fold(scored["doc_id"]) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
