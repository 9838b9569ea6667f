"""Small tables of made-up texts for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Texts that operators must survive: none, blank, repeated, beyond ASCII, and one very long word and text.
ODD_TEXTS = [None, "", "  \n\t ", "same text here", "same text here", "Ünïcödé 😀   text x", "x" * 50_000, "a b c d e f g " * 5_000, "\n\n.\n"]

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, document string, score double"


def documents(spark: SparkSession, texts: list[str | None], lang: str | None = None) -> DataFrame:
    """Documents numbered from 0, with two extra columns named like ones that operators use themselves."""
    rows = [(i, x, lang, None if i % 3 else "web", len(x or ""), "extra", 0.5) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentences(seed: int, words: str, n: int, length: int = 30) -> list[str]:
    """Texts of words drawn at random."""
    draw, known = random.Random(seed), words.split()
    return [" ".join(draw.choice(known) for _ in range(length)) for _ in range(n)]


def by_key(frame: DataFrame, key: str = "doc_id") -> dict:
    rows = frame.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found
