"""Single edits, forms and roots against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobpulse.llm import spelling_variants as variants
from tests.llm.rows import ODD_TEXTS, by_key, documents


def single_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_pairs(texts, shortest=5, fewest=3):
    counts = Counter()
    for text in texts:
        counts.update("".join(c.lower() if c.isascii() else c for c in x) for x in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    near = {w: [o for o in words if abs(len(o) - len(w)) < 2 and single_edit(w, o)] for w in words}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda o: (-words[o], o), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    result = {}
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        result[word] = (form[word], root, words[word], len(near[word]), words.get(form[word]))
    return result


def misspelt_words(n: int) -> list[str]:
    """Texts of words made up of few letters, so that many are single edits of each other, and commoner ones beside rarer."""
    draw = random.Random(11)
    words = ["".join(draw.choice("abÀ") for _ in range(draw.randrange(4, 9))) for _ in range(n)]
    words += ["prefix" + "".join(draw.choice("abcde") for _ in range(5)) for _ in range(n)]
    words += ["x" * 300 + y for y in ("aé", "ae", "a", "bcd")]
    return [" ".join([word] * int(3 * 2 ** draw.expovariate(0.7))) for word in words for _ in range(2)]


@pytest.mark.parametrize("block", [1024, 10], ids=["one-block", "many-blocks"])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(variants, "BLOCK_WORDS", block)
    texts = [*ODD_TEXTS, "Straße STRASSE strasse, straßeā ÷÷÷÷÷ ĀĀĀĀĀ"] * 3 + misspelt_words(250)
    found = by_key(variants.spelling_variants(documents(spark, texts)), "word")
    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in found.items()} == all_pairs(texts)


@pytest.mark.parametrize("tile,cells,rows", [(128, 1 << 20, 10_000), (3, 1 << 20, 64), (7, 300, 5)])
def test_pieces_may_be_cut_anywhere(spark, monkeypatch, tile, cells, rows):
    monkeypatch.setattr(variants, "TILE_ROWS", tile)
    monkeypatch.setattr(variants, "MATRIX_CELLS", cells)
    texts = misspelt_words(60)
    expected = {w: n_near for w, (*_, n_near, _) in all_pairs(texts).items() if n_near}
    entries = variants.halves(variants.common_words(documents(spark, texts)))
    sizes = entries.groupBy("length", "first", "half").agg(F.count("*").alias("words"))
    place = ["length", "first", "half", "low", "high"]
    sorted_rows = variants.pieces(entries, sizes).withColumn("shorter", F.length("word") == F.col("length")).coalesce(1).sortWithinPartitions(*place, "word")
    found = Counter()
    for batch in variants.compare(iter(sorted_rows.toArrow().to_batches(rows))):
        for row in batch.to_pylist():
            found[row["word"]] += row["n_near"]
    assert found == expected


def test_a_long_chain_of_forms(spark):
    texts = [" ".join(["chain" + "b" * i + "a" * (12 - i)] * (3 << i)) for i in range(13)]
    found = by_key(variants.spelling_variants(documents(spark, texts)), "word")
    assert {r.root for r in found.values()} == {"chain" + "b" * 12}


def test_empty_table(spark):
    assert variants.spelling_variants(documents(spark, []).limit(0)).collect() == []
