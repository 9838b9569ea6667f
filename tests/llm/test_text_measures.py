"""Language, quality, token counts, benchmark passages and licences against plain computations on small texts."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobpulse.config import run_folder
from jobpulse.llm.decontaminate import find_passages, without_passages
from jobpulse.llm.language import held_out, identify
from jobpulse.llm.license_rules import rules
from jobpulse.llm.licenses import scan
from jobpulse.llm.positions import match_places
from jobpulse.llm.texts import tokenizer_file
from jobpulse.llm.token_counts import count_tokens
from jobpulse.llm.word_tokens import load_tokenizer
from tests.llm.rows import ODD_TEXTS, by_key, documents, sentences

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def test_language_of_held_out_documents(spark):
    first = documents(spark, sentences(1, "the and of with house water under green", 90), "aa")
    second = documents(spark, sentences(2, "der und von mit haus wasser unter grün", 90), "bb")
    docs = first.unionByName(second.withColumn("doc_id", second.doc_id + 1000))
    found = identify(docs.withColumn("held", held_out()), ~held_out()).select("document.*", "lang_pred", "accepted").filter("held").collect()
    assert len(found) > 40
    assert sum(r.lang == r.lang_pred and r.accepted for r in found) >= 0.95 * len(found)


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, [None, "", "12 34 !", *sentences(1, "the and of with", 20)], "aa")
    found = by_key(identify(docs, ~held_out(), keep=["doc_id"]))
    assert [(found[i].lang_pred, found[i].score, found[i].accepted) for i in range(3)] == [("und", 0.0, False)] * 3
    unlabelled = identify(documents(spark, ["some text"]), ~held_out(), keep=["doc_id"]).collect()
    assert [(r.lang_pred, r.accepted) for r in unlabelled] == [("und", False)]


def quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w in windows if windows.count(w) > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_token_counts_are_the_tokenizers(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [*ODD_TEXTS, "Two  spaces, a\ttab\r\n\r\n and it's 1234 done. ", " lead", "<|endoftext|> inside<|endoftext|>", "a\n b \n\nc　d"]
    found = by_key(count_tokens(documents(spark, texts), path, 100, keep=["doc_id"]))
    tokenizer = load_tokenizer(path)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 100)


def hits(text, items, window):
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        item = plain_words(item)
        size = min(window, len(item))
        runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in runs:
                hit |= set(range(i, i + size))
                names.add(name)
    return len(words), len(hit), len(names)


@pytest.mark.parametrize("part_words", [1_000_000, 60, 7])
def test_benchmark_passages_equal_those_of_every_window(spark, part_words):
    items = [*enumerate(sentences(5, "a b c d", 12, 9)), (20, "b c"), (21, None), (22, "!?"), (23, "d D d, d")]
    texts = ODD_TEXTS[:7] + sentences(6, "a b c d e", 150, 40) + ["x " * 300 + "b c"]
    benchmark = spark.createDataFrame([(str(k), x) for k, x in items], "item_id string, text string")
    found = by_key(find_passages(documents(spark, texts), benchmark, window=5, keep=["doc_id"], part_words=part_words))
    for i, text in enumerate(texts):
        n_words, n_hit, n_items = hits(text, items, 5)
        assert (found[i].n_words, found[i].n_hit, found[i].n_items) == (n_words, n_hit, n_items)
        assert found[i].contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
        assert sum(p.end - p.first for p in found[i].passages) == n_hit


def test_passages_are_cut_out_of_documents_that_stay(spark):
    import corpus_pipeline

    item, around = "one two three four five", "Grün 😀 word, " * 60
    texts = [f"{around}({item.title()}). {around}{item}", around, None, item]
    benchmark = spark.createDataFrame([("i", item)], "item_id string, text string")
    docs = documents(spark, texts)
    clean = by_key(without_passages(find_passages(docs, benchmark)))
    assert [clean[i].text for i in range(4)] == [f"{around}(). {around}", around, None, ""]
    assert clean[0].n_chars == len(clean[0].text) and clean[0].document == "extra"
    folder = run_folder(spark, "benchmark")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    kept = corpus_pipeline.free_of_benchmarks(spark, docs, folder)
    assert kept.schema == docs.schema and {r.doc_id: r.text for r in kept.collect()} == {i: clean[i].text for i in range(3)}


def test_nothing_matches_an_empty_benchmark(spark):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert not any(r.n_hit or r.contaminated for r in find_passages(documents(spark, ODD_TEXTS), benchmark).collect())


def test_licence_phrases_and_rules(spark):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    texts = ODD_TEXTS + ["CC-BY 4.0, all rights reserved. All Rights; Reserved", "GNU General Public License, version 3", "cc by cc by", "Licensed under the Apache License, Version 2.0", "access by all rights"]
    found = by_key(scan(documents(spark, texts)))
    for i, text in enumerate(texts):
        words = [w.decode() for w in plain_words(text)]
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        r, starts = found[i], [k for k, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    assert "gpl-3.0" in found[len(ODD_TEXTS) + 1].labels and found[len(ODD_TEXTS) + 3].labels == "apache-2.0"


@settings(max_examples=600, deadline=None, database=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.sampled_from(rules()).flatmap(lambda rule: st.tuples(st.just(rule), st.from_regex(re.compile(rule.pattern, re.A), fullmatch=True))))
def test_every_match_of_a_licence_rule_holds_its_keyword(example):
    rule, text = example
    assert rule.keyword in text


def test_licences_by_their_short_and_long_names(spark):
    texts = {"Historical Permission Notice and Disclaimer": "hpnd", "under the WTFPL": "wtfpl", "MPL-2.0": "mpl-2.0", "It is GNU GPL code": "gpl", "Licensed under MIT": "mit", "a Creative\nCommons Attribution 4.0 work": "cc-by-4.0"}
    found = by_key(scan(documents(spark, list(texts))))
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())


def test_places_of_many_matches_in_one_text(spark):
    text = "".join(f"é{i} 😀" for i in range(30_000)) + "end"
    rows = spark.createDataFrame([(text,), ("",), ("7",), ("none",)], "text string")
    for row in rows.select("text", match_places(F.col("text"), F.lit("[0-9]+")).alias("places")).collect():
        assert [tuple(x) for x in row.places] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", row.text)]
