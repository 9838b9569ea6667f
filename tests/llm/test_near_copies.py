"""Groups of near copies against a comparison of all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from jobpulse.llm.components import connected
from jobpulse.llm.near_copies import marked_bits, most_shared, near_copies, sketch, without_near_copies
from tests.llm.rows import ODD_TEXTS, by_key, documents


def all_pairs(texts, words, percent):
    """The smallest number of each text's group, by comparing every two texts."""
    sets = []
    for text in texts:
        found = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets.append({tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def edited_copies(n: int) -> list[str]:
    """Copies of one text with a few words changed, so that many pairs lie near the limit, and texts that only share a part."""
    draw = random.Random(3)
    base = [str(draw.randrange(40)) for _ in range(60)]
    texts = []
    for _ in range(n):
        own = [str(draw.randrange(900)) for _ in range(draw.randrange(30))] if draw.random() < 0.3 else []
        words = own + base
        for _ in range(draw.choice((0, 1, 2, 2, 3))):
            words[draw.randrange(len(words))] = str(draw.randrange(3000))
        texts.append(" ".join(words))
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = ODD_TEXTS + edited_copies(250) + ["one two", "ONE  two", "one two three"]
    found = by_key(near_copies(documents(spark, texts), words=4, percent=85))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == all_pairs(texts, 4, 85)


def test_sketches_never_rule_out_shared_shingles():
    draw = np.random.default_rng(4)
    for _ in range(300):
        numbers = draw.integers(0, 2**64, draw.integers(1, 600), np.uint64)
        one, other = (np.unique(draw.choice(numbers, draw.integers(1, len(numbers) + 1))) for _ in range(2))
        assert most_shared(sketch(one), sketch(other)) >= len(np.intersect1d(one, other))
    assert most_shared(sketch(np.arange(5000, dtype=np.uint64)), sketch(numbers)) == np.inf


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", None, None, "x y z"])
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_repeated_rows_and_clashing_columns(spark):
    texts = ["a b c d e f", "a b c d e f", "g h i j k l", None]
    docs = documents(spark, texts).withColumns({name: F.lit("extra") for name in ("copy", "row", "fingerprint", "label", "component_id")})
    twice = docs.union(docs)
    kept = without_near_copies(twice)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 3]
    unnamed = without_near_copies(twice.withColumn("doc_id", F.lit(None).cast("bigint"))).collect()
    assert sorted(r.text or "" for r in unnamed) == ["", "", "a b c d e f", "g h i j k l"]


def test_empty_table(spark):
    assert near_copies(documents(spark, []).limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501), (7, 7)], "a bigint, b bigint")
    assert {r.node: r.label for r in connected(links).collect()} == {i: 0 for i in range(1, 101)} | {501: 500}


def test_bitmap_is_as_large_as_its_content_needs(spark):
    bits = marked_bits(spark.range(-50, 50).select(F.col("id").alias("fingerprint")))
    assert len(bits) == 4096 and np.unpackbits(bits).sum() == 100
