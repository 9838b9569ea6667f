"""Divergence of sources against sums over all terms and pairs."""

import random
import re
from collections import Counter, defaultdict

import pytest

from jobpulse.llm import source_divergence
from jobpulse.llm.source_divergence import source_divergences
from tests.llm.rows import ODD_TEXTS

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, share double, block string"


def all_sums(rows, fewest, listed):
    """Every result row, from the counts of every term in every source."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = ["".join(c.lower() if c.isascii() else c for c in x) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= fewest]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())
        shares = {}
        for source, found in groups.items():
            total = sum(found[t] for t in kept) + len(kept)
            shares[source] = {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}
        value = lambda p, q: (p - q) * (p - q) // q
        for source in groups.keys() - {None}:
            own = shares[source]
            pairs = [(sum(value(own[t], shares[o][t]) for t in kept), o) for o in groups if o not in (None, source)]
            terms = [(value(own[t], shares[None][t]), t) for t in kept if groups[source][t] and own[t] > shares[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, listed)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                result |= {(lang, source, part, item, n, i) for i, (n, item) in enumerate(ordered, 1)}
    return result


def made_up_rows() -> list[tuple]:
    """Texts made up at random in two languages; one source has a third of them, some have none or only rare words."""
    draw = random.Random(5)
    rows = [(text, None if i % 2 else "en", "odd") for i, text in enumerate(ODD_TEXTS)]
    for i in range(400):
        source = "big" if i % 3 == 0 else f"s{draw.randrange(12)}"
        text = " ".join(f"{draw.choice(['Wort', 'word', 'é', 'ß-x'])}{chr(97 + min(25, int(draw.expovariate(0.2))))}{draw.choice(['', '1', ', '])}" for _ in range(draw.randrange(40)))
        rows.append((text, draw.choice(["en", "de"]), source))
    return [*rows, ("just once here", "xx", "alone"), ("12 34", "yy", "a"), (None, "yy", "b")]


@pytest.mark.parametrize("sources,rows_of_cell,cells", [(32, 1 << 16, 1 << 20), (3, 20, 30)], ids=["one-cell", "many-cells"])
def test_equals_sums_over_all_terms(spark, monkeypatch, sources, rows_of_cell, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(source_divergence, "CELL_ROWS", rows_of_cell)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *row, "extra", 0.5, "extra") for i, row in enumerate(rows)], SCHEMA).repartition(5)
    found = source_divergences(docs, listed=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    collected = [tuple(r) for r in found.collect()]
    assert len(collected) == len(set(collected))
    assert set(collected) == all_sums(rows, 3, 7)


def test_counts_beyond_sixty_four_bits_times_the_parts(spark):
    big = 5 * 10**12
    found = spark.range(1).select(source_divergence.share(source_divergence.F.lit(big), source_divergence.F.lit(3 * big))).first()[0]
    assert found == 1 + 10**9 * (big + 1) // (3 * big)


def test_empty_table(spark):
    assert source_divergences(spark.createDataFrame([], SCHEMA)).collect() == []
