"""Text quality learned from labelled documents: logistic regression on hashed runs of words.

A text's features are its words and pairs of words, and runs of up to three word forms: a form
keeps what kinds of characters a word is made of, and whether it repeats the word before. So the
model learns both vocabulary and habits such as shouting, stray symbols or stuttering, which
show in words that no labelled text has. Features are hashed into a fixed number of weights, and
fitted by follow-the-regularised-leader updates, which leave the weights of mere chance words at
zero. A text's score is then one sparse dot product: the mean weight of its features.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.texts import map_texts
from jobpulse.sources.tables import read_table

#: Labelled documents of either label that the model is fitted to, at most, and passes over them.
FITTED_ROWS, PASSES = 2000, 3

#: Bits of a feature's number, and the size of a text's features taken together.
FEATURE_BITS, TEXT_WEIGHT = 18, 30.0

#: Of the updates: step size, its damping, and how strongly small and large weights are held back.
STEP, DAMPING, HOLD_SMALL, HOLD_LARGE = 0.5, 1.0, 0.2, 0.01

#: Words whose features are held at a time, and words whose numbers a worker remembers.
WORDS_AT_ONCE, KNOWN_WORDS = 1 << 16, 1 << 17

_FORM = str.maketrans({**{chr(c): "a" for c in range(0x61, 0x7B)}, **{chr(c): "A" for c in range(0x41, 0x5B)}, **{str(d): "0" for d in range(10)}})
_REPEATED = re.compile(r"(.)\1+", re.DOTALL)
_REPEATS_LAST = np.uint64(0x5BD1E995)


def form(word: str) -> str:
    """The kinds of the word's characters, each run of one kind as two of it."""
    kinds = word.translate(_FORM)
    if not word.isascii():
        kinds = "".join(c if c.isascii() else "a" if c.islower() else "A" if c.isupper() else "x" if c.isalpha() else c for c in kinds)
    return _REPEATED.sub(r"\1\1", kinds)


class WordNumbers(dict):
    """A number for each word: the upper half stands for it in lower case, the lower half for its form."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        text = word.decode()
        half = lambda x: int.from_bytes(blake2b(x.encode(), digest_size=4).digest(), "little")
        self[word] = number = half(text.lower()) << 32 | half(form(text))
        return number


_numbers = WordNumbers()


def feature_numbers(text: str) -> Iterator[np.ndarray]:
    """Numbers of all features of the text, with repeats, in parts of bounded size."""
    words = text.encode().split()
    before = np.empty(0, np.uint64)
    for start in range(0, len(words), WORDS_AT_ONCE):
        part = words[start:start + WORDS_AT_ONCE]
        both = np.concatenate([before, np.fromiter(map(_numbers.__getitem__, part), np.uint64, len(part))])
        seen, before = len(before), both[-3:]  # runs reach back two words, whose forms depend on one more
        word, kind = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        kind[1:][both[1:] == both[:-1]] = _REPEATS_LAST
        runs = [word[seen:], kind[seen:]]
        for values, longest in ((word, 2), (kind, 3)):
            run = values
            for size in range(2, longest + 1):
                run = run[:-1] * np.uint64(0x9E3779B97F4A7C15) + values[size - 1:]
                runs.append(run[max(0, seen - size + 1):] + np.uint64(size))
        for i, run in enumerate(runs):
            yield (((run + np.uint64(i)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@dataclass
class QualityModel:
    """A weight for every feature number, and one that all texts share."""

    weights: np.ndarray
    bias: float = 0.0

    def score(self, text: str) -> float:
        """The chance that the text is a good one; a text without words has that of all texts."""
        total = n = 0
        for part in feature_numbers(text):
            total += float(self.weights[part].sum(dtype=np.float64))
            n += len(part)
        return float(1 / (1 + np.exp(-(self.bias + TEXT_WEIGHT * total / max(n, 1)))))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> QualityModel:
    """Fit to (feature numbers, their shares of the text, label) of each text. Without examples, every score is a half."""
    size = (1 << FEATURE_BITS) + 1  # the last weight is the bias
    pull, squares = np.zeros(size), np.zeros(size)

    def weights(places: np.ndarray | slice) -> np.ndarray:
        z = pull[places]
        held = np.sign(z) * np.maximum(np.abs(z) - HOLD_SMALL, 0)
        return -held / ((DAMPING + np.sqrt(squares[places])) / STEP + HOLD_LARGE)

    order = np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            places, shares, label = examples[i]
            places, values = np.append(places, size - 1), np.append(shares * TEXT_WEIGHT, 1.0)
            now = weights(places)
            slope = (1 / (1 + np.exp(-now @ values)) - label) * values
            grown = squares[places] + slope ** 2
            pull[places] += slope - (np.sqrt(grown) - np.sqrt(squares[places])) / STEP * now
            squares[places] = grown
    fitted = weights(slice(None))
    return QualityModel(fitted[:-1].astype(np.float32), float(fitted[-1]))


def counted_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct feature numbers and their shares."""
    places, counts = np.unique(np.concatenate([np.empty(0, np.int64), *feature_numbers(text)]), return_counts=True)
    return places, counts / max(counts.sum(), 1)


def fitted_model(docs: DataFrame, labels: DataFrame, teaches: Column, key: str, text: str, label: str) -> QualityModel:
    """A model of at most FITTED_ROWS documents of each label, chosen by a hash of their key among those that may teach."""
    known = labels.select(F.col(f"`{key}`").alias(key), F.col(f"`{label}`").cast("int").alias("label")).filter(teaches & F.col("label").isin(0, 1))
    chosen = [known.filter(F.col("label") == x).distinct().orderBy(F.xxhash64(key), key).limit(FITTED_ROWS) for x in (0, 1)]
    few = F.broadcast(chosen[0].unionByName(chosen[1]))  # two numbers for each of at most 2 x FITTED_ROWS documents
    taught = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").alias("text")).join(few, key)

    def make():
        def count(texts: list[str]) -> dict[str, object]:
            found = [counted_features(x) for x in texts]
            return {"places": [p for p, _ in found], "shares": [s for _, s in found]}
        return count

    rows = map_texts(taught, make, "places array<bigint>, shares array<double>", keep=[key, "label"]).dropDuplicates([key, "label"]).toArrow()
    found = sorted(zip(rows[key].to_pylist(), rows["label"].to_pylist(), rows["places"], rows["shares"], strict=True), key=lambda x: x[:2])
    return fit([(p.values.to_numpy(), s.values.to_numpy(), y) for _, y, p, s in found])


def score_quality(docs: DataFrame, labels: DataFrame, teaches: Column, key: str = "doc_id", text: str = "text", label: str = "quality", keep: list[str] | None = None) -> DataFrame:
    """Kept columns and score (0 to 1) of every document: the chance that its label would be 1.

    ``teaches`` tells, from the key, which labelled documents may be learned from. A NULL text
    is scored like an empty one. Equal texts get equal scores.
    """
    model = docs.sparkSession.sparkContext.broadcast(fitted_model(docs, labels, teaches, key, text, label))

    def make():
        fitted = model.value
        return lambda texts: {"score": [fitted.score(x) for x in texts]}

    return map_texts(docs, make, "score double", text, keep)


def held_out(key: str = "doc_id") -> Column:
    """One third of the documents, by a checksum of their key, from which nothing is learned."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    scored = score_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"), ~held_out(), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
