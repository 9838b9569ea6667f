"""Finding benchmark passages in training documents with a suffix automaton.

The automaton holds every run of words of every benchmark item. Reading a
document's words through it gives, at each word, the longest run ending there
that some item has too. Runs as long as a window, and items shorter than one,
mark their words as hit. Few documents share anything with a benchmark, so one
short run in every stretch of a window's length is looked up first, which no
match can slip past; only documents that pass are read through the automaton.

A benchmark too large for one automaton is read in parts, one after another. What each
part finds is kept by the digest of the text and merged before words are counted.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.texts import map_texts, stored
from jobpulse.sources.tables import read_table

#: Consecutive words that make a match, and the share of hit words (one in so many) that makes a document contaminated.
WINDOW, HIT_ONE_IN = 13, 20

#: Words that one automaton may hold; it is broadcast, at some 300 bytes a word.
PART_WORDS = 1_000_000

#: Words of the run that is looked up first.
_PROBE = 5

#: Bytes to what a word keeps of them: lower-case letters, digits and all beyond ASCII; the rest parts words.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """All runs of words of several items.

    State ``s`` stands for the runs of ``length[link[s]] + 1`` to ``length[s]`` words that
    end at the same places; ``items[s]`` are the items that have them.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, ends = [-1], [0], []
        self.short: dict[int, dict[int, set[str]]] = {}
        self.probes: set[tuple[bytes, ...]] = set()
        items = [(name, words) for name, words in items if words]
        self.least = min((min(window, len(words)) for _, words in items), default=window)
        self.probe = min(_PROBE, self.least)
        for name, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
                ends.append((state, name))
            if len(words) < window:
                self.short.setdefault(state, {}).setdefault(len(words), set()).add(name)
            self.probes.update(zip(*(words[i:] for i in range(self.probe)), strict=False))
        self.items: list[set[str]] = [set() for _ in self.next]
        for state, name in ends:
            while state > 0 and name not in self.items[state]:
                self.items[state].add(name)
                state = self.link[state]

    def _add(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, before: int, word: bytes, state: int) -> int:
        """Give the runs of ``state`` that also end elsewhere a state of their own."""
        twin = self._add(self.length[before] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = twin
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = twin
            before = self.link[before]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, before = self._add(self.length[last] + 1, {}, 0), last
        while before >= 0 and word not in self.next[before]:
            self.next[before][word] = new
            before = self.link[before]
        if before >= 0:
            known = self.next[before][word]
            self.link[new] = known if self.length[known] == self.length[before] + 1 else self._split(before, word, known)
        return new

    def may_match(self, words: list[bytes]) -> bool:
        step = self.least - self.probe + 1
        return not self.probes.isdisjoint(zip(*(words[i::step] for i in range(self.probe)), strict=False))

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit stretches of words (start, end) in order, parted, and the items that hit."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self.may_match(words):
            return spans, found

        def hit(start: int, end: int) -> None:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))

        state = length = 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length >= self.window:
                hit(i - length, i)
                at = state
                while self.length[self.link[at]] >= self.window:
                    at = self.link[at]
                found |= self.items[at]
            if self.short:
                at = state
                while at > 0:
                    for size, names in self.short.get(at, {}).items():
                        if size <= length:
                            hit(i - size, i)
                            found |= names
                    at = self.link[at]
        return spans, found


def benchmark_parts(items: Iterable[tuple[str, list[bytes]]], window: int, most: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in parts of at most so many words. A longer item is cut into pieces that overlap, so that each window is whole in one."""
    most = max(most, window)
    part, size = [], 0
    for name, words in items:
        for start in range(0, max(len(words) - window + 1, 1), most - window + 1):
            piece = words[start:start + most]
            if part and size + len(piece) > most:
                yield part
                part, size = [], 0
            part.append((name, piece))
            size += len(piece)
    yield part


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same stretches in order, with those that touch made one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and found[-1][1] >= start:
            start, end = found[-1][0], max(end, found.pop()[1])
        found.append((start, end))
    return found


_FOUND = {"n_words": "bigint", "n_hit": "bigint", "n_items": "bigint", "items_sha256": "string", "contaminated": "boolean", "passages": "array<struct<first: bigint, end: bigint, from_char: int, to_char: int>>"}
_PART = {"spans": "array<struct<first: bigint, end: bigint>>", "items": "array<string>"}


def ddl(kinds: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in kinds.items())


def columns(kinds: dict[str, str], rows: list[tuple]) -> dict[str, object]:
    return {name: [r[i] for r in rows] for i, name in enumerate(kinds)}


def placed(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Stretches of words with their places in characters."""
    if not spans:
        return []
    raw = text.encode()
    words = [x.span() for x in re.finditer(rb"[^ ]+", raw.translate(_WORD_BYTES))]
    found, at, characters = [], 0, [0]
    for first, end in spans:
        for edge in (words[first][0], words[end - 1][1]):
            characters.append(characters[-1] + len(raw[at:edge].decode()))
            at = edge
        found.append((first, end, *characters[-2:]))
    return found


def described(text: str, words: list[bytes], spans: list[tuple[int, int]], items: Iterable[str]) -> tuple:
    """The values of _FOUND for one text."""
    hit, items = sum(b - a for a, b in spans), sorted(items)
    digest = hashlib.sha256(",".join(items).encode()).hexdigest()
    return len(words), hit, len(items), digest, hit > 0 and HIT_ONE_IN * hit >= len(words), placed(text, spans)


def passages_of_parts(docs: DataFrame, parts: Iterable[list[tuple[str, list[bytes]]]], window: int, text: str) -> DataFrame:
    """Digest, hit stretches and items of every text that has a passage of any part."""
    texts, found = docs.select(F.col(f"`{text}`").cast("string").alias("text")).withColumn("digest", F.sha2("text", 256)), None
    for part in parts:
        automaton = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(part, window))

        def make(automaton=automaton):
            known = automaton.value
            return lambda texts: columns(_PART, [known.matches(plain_words(x)) for x in texts])

        hits = stored(map_texts(texts, make, ddl(_PART), keep=["digest"]).filter(F.size("spans") > 0).dropDuplicates(["digest"]), "part-passages")
        automaton.destroy()
        found = hits if found is None else found.unionByName(hits)
    merged = [F.flatten(F.collect_list("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")]
    return stored(found.groupBy("digest").agg(*merged), "passages")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text", item: str = "item_id", keep: list[str] | None = None, part_words: int = PART_WORDS) -> DataFrame:
    """Kept columns and the benchmark passages of every document.

    n_words, n_hit, n_items, items_sha256, contaminated, and passages: the hit stretches
    as (first word, word after the last) and as (first character, character after the
    last). NULL texts have no words and match nothing, as does any text when the benchmark
    is empty.
    """
    rows = benchmark.filter(F.col("text").isNotNull()).select(F.coalesce(F.col(item).cast("string"), F.lit("")), "text").distinct()
    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    read = sorted(rows.collect()) if characters <= 8 * part_words else rows.toLocalIterator()
    parts = benchmark_parts(((name, plain_words(x)) for name, x in read), window, part_words)
    first, second = next(parts), next(parts, None)
    if second is None:
        automaton = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(first, window))

        def make():
            known = automaton.value

            def find(texts: list[str]) -> dict[str, object]:
                return columns(_FOUND, [described(x, words, *known.matches(words)) for x in texts for words in [plain_words(x)]])

            return find

        return map_texts(docs, make, ddl(_FOUND), text, keep)

    def merge(texts: list[str], hits: list[dict]) -> dict[str, object]:
        spans = [joined((s["first"], s["end"]) for s in x["spans"] or ()) for x in hits]
        return columns(_FOUND, [described(x, plain_words(x), s, h["items"] or ()) for x, s, h in zip(texts, spans, hits, strict=True)])

    hits = passages_of_parts(docs, chain([first, second], parts), window, text)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
    known = rows.withColumn("digest", F.sha2("text", 256)).join(hits, "digest", "left").select("row", "text", F.struct("spans", "items").alias("hits"))
    found = map_texts(known, lambda: merge, ddl(_FOUND), keep=["row"], beside="hits")
    return found.select(*([F.col("row")[c].alias(c) for c in keep] if keep else [F.col("row").alias("document")]), *_FOUND)


def without_passages(found: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents of ``find_passages``, with the passages cut out of their texts and the length following; others are unchanged."""
    body, start = F.col("document")[text], F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(seen: Column, x: Column) -> Column:
        return F.struct(x["to_char"].alias("at"), F.concat(seen["out"], F.substring(body, seen["at"] + 1, x["from_char"] - seen["at"])).alias("out"))

    rest = F.aggregate("passages", start, cut, lambda x: F.concat(x["out"], F.substring(body, x["at"] + 1, F.length(body))))
    rows = found.select("document", F.when(F.size("passages") > 0, rest).alias("rest"))
    kinds = rows.schema["document"].dataType
    new = {text: F.col("rest"), length: F.length("rest")}
    return rows.select(*[(F.when(F.col("rest").isNotNull(), new[f.name].cast(f.dataType)).otherwise(F.col("document")[f.name]) if f.name in new else F.col("document")[f.name]).alias(f.name) for f in kinds])


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's overlap with the benchmark."""
    return find_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), keep=["doc_id"]).drop("passages")
