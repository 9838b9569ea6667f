"""Learned text quality: accuracy on texts held back, features against a plain count, and odd rows."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from jobpulse.llm import quality_model
from tests.llm.rows import ODD_TEXTS, by_key, documents

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("sta", "vin", "do", "er", "ly", "nt", "osh")]


def made_up_texts(n: int) -> tuple[list[str], list[int]]:
    """Texts of random words; every fourth is spoilt by shouting, symbols or stuttering, and labelled 0."""
    draw, texts, labels = random.Random(2), [], []
    for i in range(n):
        words = [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(draw.randrange(20, 80))]
        if i % 4 == 0:
            spoil = [lambda w: [f"{w.upper()}!!"], lambda w: [f"{w}$$$"], lambda w: [w, w, w]][i // 4 % 3]
            words = [x for w in words for x in spoil(w)]
        texts.append(" ".join(words))
        labels.append(int(i % 4 > 0))
    return texts, labels


def labelled(spark, labels):
    return spark.createDataFrame([(i, x, 0, "extra") for i, x in enumerate(labels)], "doc_id bigint, quality int, toxic int, text string")


def test_held_out_texts_are_told_apart(spark):
    texts, labels = made_up_texts(400)
    # A third keeps its labels back; wrong ones show that they are not learned from.
    known = labelled(spark, [1 - x if i % 3 == 1 else x for i, x in enumerate(labels)])
    found = by_key(quality_model.score_quality(documents(spark, texts), known, F.col("doc_id") % 3 != 1, keep=["doc_id"]))
    right = [(found[i].score >= 0.5) == (labels[i] == 1) for i in range(1, 400, 3)]
    assert np.mean(right) > 0.97


def test_odd_rows(spark):
    texts, labels = made_up_texts(60)
    docs = documents(spark, texts + ODD_TEXTS)
    docs = docs.unionByName(docs.filter("doc_id = 3"))
    known = labelled(spark, [*labels, None, 1, 0, None]).union(labelled(spark, labels))
    rows = quality_model.score_quality(docs, known, F.lit(True), keep=["doc_id", "score"]).toDF("doc_id", "own_score", "score").collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == len(texts) + len(ODD_TEXTS) + 1 and all(0 <= r.score <= 1 and r.own_score == 0.5 for r in rows)
    assert scores[60] == scores[61] == scores[62]  # NULL, empty, blank
    assert scores[63] == scores[64]  # equal texts


def test_nothing_to_learn_from(spark):
    docs, none = documents(spark, ["some text", None]), labelled(spark, [None, None])
    assert {r.score for r in quality_model.score_quality(docs, none, F.lit(True)).collect()} == {0.5}
    assert quality_model.score_quality(docs.limit(0), none, F.lit(True)).collect() == []


def test_features_of_long_texts_equal_a_plain_count(monkeypatch):
    text = " ".join(random.Random(1).choices(["Ab", "ab", "AB!!", "x", "ß", "12"], k=200))

    def counted(at_once):
        monkeypatch.setattr(quality_model, "WORDS_AT_ONCE", at_once)
        return Counter(np.concatenate(list(quality_model.feature_numbers(text))).tolist())

    whole = counted(1 << 16)
    assert whole.total() == 2 * 200 + 199 + 199 + 198
    assert all(counted(n) == whole for n in (1, 2, 3, 7, 199))
