"""A training corpus from raw documents, stage by stage.

Keeps documents in a language it knows, one of each group of near copies and none that
repeats much of a benchmark, takes single benchmark passages and personal data out of the
texts, and packs them into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.decontaminate import find_passages, without_passages
from jobpulse.llm.language import held_out, identify
from jobpulse.llm.near_copies import without_near_copies
from jobpulse.llm.packing import pack
from jobpulse.llm.personal_data import redact
from jobpulse.llm.texts import stored, tokenizer_file
from jobpulse.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose language the classifier is sure of."""
    return identify(docs, ~held_out()).filter("accepted").select("document.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest key of each group of near copies."""
    return without_near_copies(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items too, without those passages."""
    return without_passages(find_passages(docs, read_table(spark, base, "benchmark")).filter("not contaminated"))


def free_of_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date."""
    length = F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return redact(docs).withColumn("n_chars", length)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("one_of_near_copies", one_of_near_copies),
    ("free_of_benchmarks", free_of_benchmarks),
    ("free_of_personal_data", free_of_personal_data),
    ("packed", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The last stage's rows. Each stage's result is written to the shared folder and read by the next."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
