"""Scanning texts for licence statements with ordered signature rules.

All of it is DataFrame expressions. A text is first searched for the rules'
keywords; most have none and are done. In the others, the rules whose keyword
occurs are matched, and of overlapping matches one inside another gives way to
the longer, or for the same words to the rule with the higher priority.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.license_rules import rules
from jobpulse.llm.positions import match_places
from jobpulse.sources.tables import read_table

#: Phrases, word by word, that are reported wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Score of a text with such a phrase that no rule confirms.
PHRASE_SCORE = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_CC_BY = r"cc[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+by"


def phrase_places(words: Column, phrase: str) -> Column:
    """Numbers of the words at which the phrase starts."""
    first, *others = phrase.split()

    def starts(i: Column) -> Column:
        found = F.get(words, i) == first
        for k, word in enumerate(others, 1):
            found &= F.coalesce(F.get(words, i + k) == word, F.lit(False))
        return found

    return F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))), starts)


def detections(lowered: Column) -> Column:
    """Labels and the best certainty of the rules' matches that no other match covers."""
    table = F.array(*[F.struct(F.lit(x.keyword).alias("keyword"), F.lit(x.pattern).alias("pattern"), F.lit(x.label).alias("label"), F.lit(x.priority).alias("priority"), F.lit(x.certainty).alias("certainty")) for x in rules()])

    def places(rule: Column) -> Column:
        found = match_places(lowered, rule["pattern"])
        return F.transform(found, lambda x: F.struct(x["start"].alias("start"), (-x["end"]).alias("before"), (-rule["priority"]).alias("rank"), rule["label"].alias("label"), rule["certainty"].alias("certainty")))

    hits = F.array_sort(F.flatten(F.transform(F.filter(table, lambda r: F.contains(lowered, r["keyword"])), places)))
    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    outer = lambda seen, x: F.when(-x["before"] > seen["end"], F.struct((-x["before"]).alias("end"), F.array_union(seen["labels"], F.array(x["label"])).alias("labels"), F.greatest(seen["score"], x["certainty"]).alias("score"))).otherwise(seen)
    return F.aggregate(hits, none, outer)


def may_hold(lowered: Column) -> Column:
    """Whether a rule's keyword or a phrase can be in the text. Plain searches go first, as they are far quicker than patterns."""
    keywords = {x.keyword for x in rules()} | {"reserved", "license"}
    found = F.contains(lowered, F.lit("cc")) & lowered.rlike(_CC_BY)
    for word in sorted(keywords - {"cc"}):
        if not any(other in word for other in keywords - {word, "cc"}):
            found |= F.contains(lowered, F.lit(word))
    return found


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's phrases and licence labels. A NULL text is empty: no words, no labels, score 0."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = may_hold(F.lower("text"))
    words = F.when(known, F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_WORD), F.lit(0)))
    rows = rows.select("key", F.regexp_count("text", F.lit(_WORD)).cast("bigint").alias("n_words"), words.alias("words"), F.when(known, F.lower("text")).alias("lowered"))
    rows = rows.select("key", "n_words", *[F.when(F.col("words").isNotNull(), phrase_places(F.col("words"), x)).alias(x) for x in PHRASES], F.when(F.col("lowered").isNotNull(), detections(F.col("lowered"))).alias("found"))
    places = F.flatten(F.array(*[F.coalesce(F.col(f"`{x}`"), F.array().cast("array<int>")) for x in PHRASES]))
    base = F.filter(F.array(*[F.when(F.size(f"`{x}`") > 0, F.lit(label)) for x, label in PHRASES.items()]), lambda x: x.isNotNull())
    rows = rows.select("key", "n_words", places.alias("places"), base.alias("base"), "found")
    labels = F.array_sort(F.array_union("base", F.coalesce("found.labels", F.array().cast("array<string>"))))
    score = F.greatest(F.coalesce("found.score", F.lit(0.0)), F.when(F.size("base") > 0, PHRASE_SCORE).otherwise(0.0))
    return rows.select(F.col("key").alias(key), "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min("places").cast("bigint").alias("first_word"), F.array_max("places").cast("bigint").alias("last_word"), F.array_join(F.array_sort("base"), ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), score.alias("score"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence statements of every document."""
    return scan(read_table(spark, base, "documents"))
