"""Counting the tokens of documents without shuffling their words.

Two tiers answer most lookups. The first is a table of the corpus's frequent
words and their token counts, found in one pass that leaves each task with a
bounded summary; it is broadcast, and its size is fixed. The second is a cache
in each Python worker, filled by the tokenizer with the words the first tier
lacks and emptied when full. Both only save work: counts are always those of
the tokenizer itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.texts import map_texts, prepare_workers, tokenizer_file
from jobpulse.llm.word_tokens import WordTokens
from jobpulse.sources.tables import read_table

#: Words in the broadcast table, and words that one task proposes for it.
FREQUENT_WORDS, PROPOSED_WORDS = 32_768, 8_192

#: Words of at most this many characters enter the broadcast table; with it, the table's size is bounded.
WORD_CHARS = 32

#: Unicode's white space. The tokenizer never joins a word with white space after it.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_OTHER_WHITE = re.compile("[\t\x0b-\r\x1c-\x1f" + _WHITE[4:] + "]")

_caches: dict[str, tuple[WordTokens, WordTokens]] = {}


class FrequentSizes(dict):
    """Token counts of frequent words; others are looked up in the worker's cache."""

    def __init__(self, sizes: dict[str, int], cache: WordTokens):
        super().__init__(sizes)
        self.cache = cache

    def __missing__(self, word: str) -> int:
        return self.cache[word]


class TokenCounter:
    """Token counts of texts by a byte-level BPE tokenizer that keeps white space."""

    def __init__(self, path: str, frequent: dict[str, int]):
        if path not in _caches:
            _caches[path] = (WordTokens(path, len), WordTokens(path, len, lead=" "))
        self.bare, cache = _caches[path]
        self.spaced = FrequentSizes(frequent, cache)

    def __call__(self, text: str) -> int:
        lines = text.count("\n")
        if len(text.split()) == text.count(" ") + lines + 1 and not _OTHER_WHITE.search(text):
            # One space or line feed stands between words, and none before or after them.
            count = lines * self.bare["\n"]
            for line in text.split("\n"):
                first, *words = line.split(" ")
                count += self.bare[first] + sum(map(self.spaced.__getitem__, words))
            return count
        return sum(self.spaced[x[1:]] if x[0] == " " and not x[1:2].isspace() and len(x) > 1 else self.bare[x] for x in _PIECES.findall(text))


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The corpus's most frequent words, from a bounded summary of every task's documents."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for x in batch.column(0).to_pylist():
                seen.update((x or "").split())
            if len(seen) > 20 * PROPOSED_WORDS:
                seen = Counter(dict(seen.most_common(4 * PROPOSED_WORDS)))
        top = [(w, n) for w, n in seen.most_common(PROPOSED_WORDS) if len(w) <= WORD_CHARS]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    prepare_workers(docs.sparkSession)
    proposed = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(summarize, "word string, n bigint")
    top = proposed.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    return [r.word for r in top.collect()]


def count_tokens(docs: DataFrame, path: str, limit: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Kept columns, n_bytes, n_tokens and over_limit of every document.

    A NULL text counts as empty: no bytes, no tokens. Strings of special tokens
    inside a text are read as the tokenizer reads them by default.
    """
    words = frequent_words(docs, text)
    sizes = WordTokens(path, len, lead=" ")
    table = docs.sparkSession.sparkContext.broadcast({w: sizes[w] for w in words})

    def make():
        counter = TokenCounter(path, table.value)

        def measure(texts: list[str]) -> dict[str, object]:
            n = [counter(x) for x in texts]
            return {"n_bytes": [len(x.encode()) for x in texts], "n_tokens": n, "over_limit": [x > limit for x in n]}

        return measure

    return map_texts(docs, make, "n_bytes bigint, n_tokens bigint, over_limit boolean", text, keep)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024, keep=["doc_id"])
