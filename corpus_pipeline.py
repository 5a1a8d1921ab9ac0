"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes
what a stage returns as Parquet and reads it again for the next one.  All stages
but the last return the columns of their input, whatever these are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.llm import decontamination, jaccard_join, language, mixing, secret_scan
from riverline.llm.text_arrays import fold
from riverline.session import materialize


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows as one column, so that no name can clash."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a known language; those without text or letters go."""
    model = language.train(docs, fold(docs["doc_id"]) != 0)
    return language.identify(_packed(docs), model, ["row"], text="row.text").where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.
    Texts with four fifths of their five-word runs in common are near copies."""
    return jaccard_join.first_of_each(docs, size=5, least=80, whole=100)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with less than a twentieth of their words in passages of the benchmark."""
    found = decontamination.find_matches(_packed(docs), spark.read.parquet(f"{root}/benchmark.parquet"), ["row"], text="row.text")
    return decontamination.contamination(found).where("not contaminated").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with every secret in their texts replaced."""
    found = secret_scan.scan(_packed(docs), secret_scan.train(docs), ["row"], text="row.text")
    text = F.coalesce("redacted", "row.text")
    changed = {"text": text, "n_chars": F.when(F.col("redacted").isNull(), F.col("row.n_chars")).otherwise(F.length("redacted"))} if "n_chars" in docs.columns else {"text": text}
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def weighted_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources mixed by weight, a row for each copy of a document, in shuffled shards."""
    return mixing.mix(docs)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
