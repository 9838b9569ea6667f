"""Language identification from averaged subword embeddings.

A text is the mean of the embeddings of its hashed subwords; a linear softmax
turns that mean into a probability per language. Both are trained by stochastic
gradient descent on a bounded sample of labelled documents. As the classifier is
linear, each subword's share of every language's score is computed once after
training, and predicting only looks shares up. A part of the sample kept out of training
calibrates the probabilities and the level below which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.llm.texts import map_texts
from jobpulse.sources.tables import read_table

#: Labelled documents of each language that the model learns from, at most.
SAMPLE_ROWS = 400

#: Bits of a slot's number, numbers in an embedding, and the first step size.
BUCKET_BITS, WIDTH, RATE = 18, 16, 0.2

#: Passes over the sample, and the fewest training steps: a small sample is passed over more often.
PASSES, FEWEST_STEPS = 5, 4000

#: Share of well-labelled texts that calibration may reject, and the score above which nothing is rejected.
REJECTED_SHARE, SURE = 0.001, 0.5

UNKNOWN = "und"


def subwords(text: str) -> np.ndarray:
    """Slots of the text's runs of 3 and 4 bytes, in lower case; a space or line feed marks the ends of words."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    three = raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16
    four = three[:-1] | raw[3:] << 24
    return np.concatenate([three, four]) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    """Languages, every slot's share of each language's score, the calibrated scale and the rejection level."""

    languages: list[str]
    shares: np.ndarray
    scale: float = 1.0
    reject_below: float = SURE

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scaled = scores * self.scale
        odds = np.exp(scaled - scaled.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)

    def score(self, text: str) -> np.ndarray:
        return self.shares[subwords(text)].mean(axis=0, dtype=np.float64)


def train(rows: list[tuple[str, str]], seed: int = 7) -> LanguageModel | None:
    """Fit to pairs of text and language; every fifth pair only calibrates. None without pairs."""
    if not rows:
        return None
    languages = sorted({language for _, language in rows})
    number = {x: i for i, x in enumerate(languages)}
    examples = []
    for text, language in rows:
        places, counts = np.unique(subwords(text), return_counts=True)
        examples.append((places, (counts / counts.sum()).astype(np.float32), number[language]))
    held = examples[::5] if len(examples) >= 10 else examples
    taught = [x for i, x in enumerate(examples) if i % 5] if len(examples) >= 10 else examples
    random = np.random.default_rng(seed)
    embeddings = random.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    weights = np.zeros((WIDTH, len(languages)), np.float32)
    passes = max(PASSES, -(-FEWEST_STEPS // len(taught)))
    steps, step = passes * len(taught), 0
    for _ in range(passes):
        for i in random.permutation(len(taught)):
            places, share, language = taught[i]
            rate = RATE * (1 - step / steps)
            mean = share @ embeddings[places]
            scores = mean @ weights
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[language] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            embeddings[places] -= rate * np.outer(np.minimum(share * len(places), 1), back)
            step += 1
    model = LanguageModel(languages, embeddings @ weights)
    if held:
        scores = np.array([share @ model.shares[places] for places, share, _ in held])
        truth = np.array([language for *_, language in held])

        def loss(scale: float) -> float:
            model.scale = scale
            return -np.log(model.probabilities(scores)[np.arange(len(truth)), truth] + 1e-9).mean()

        model.scale = min((2.0 ** k for k in range(-3, 6)), key=loss)
        best = model.probabilities(scores)
        right = best.max(axis=1)[best.argmax(axis=1) == truth]
        model.reject_below = min(SURE, float(np.quantile(right, REJECTED_SHARE)) if len(right) else SURE)
    return model


def labelled_sample(docs: DataFrame, teaches: Column, key: str, text: str, language: str) -> list[tuple[str, str]]:
    """At most SAMPLE_ROWS texts of each language among the rows that may teach, chosen by a hash of their key."""
    may = docs.filter(teaches & F.col(language).isNotNull() & F.col(text).isNotNull())
    rows = may.select(F.col(key).alias("key"), F.col(language).alias("language"), F.xxhash64(key).alias("hash"))
    # The smallest hash of each bucket, found before the shuffle, leaves few rows to rank however common a language is.
    few = rows.groupBy("language", F.pmod("hash", F.lit(4 * SAMPLE_ROWS)).alias("bucket")).agg(F.min(F.struct("hash", "key")).alias("first"))
    order = Window.partitionBy("language").orderBy("first")
    chosen = few.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SAMPLE_ROWS).select("first.key")
    keys = [r.key for r in chosen.select("key").distinct().collect()]
    texts = may.filter(F.col(key).isin(keys)).dropDuplicates([key]).orderBy(key)
    return [(r[0], r[1]) for r in texts.select(text, language).collect()]


def identify(docs: DataFrame, teaches: Column, key: str = "doc_id", text: str = "text", language: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """Kept columns, lang_pred, score and accepted of every document.

    ``teaches`` tells which rows may be learned from. A NULL text, or one without a
    letter, is ``und`` with score 0 and not accepted, as is every text when nothing
    could be learned. Equal texts get equal results.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_sample(docs, teaches, key, text, language)))

    def make():
        learned = model.value

        def predict(texts: list[str]) -> dict[str, object]:
            names, scores = [], []
            for x in texts:
                if learned is None or not any(map(str.isalpha, x)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                likely = learned.probabilities(learned.score(x))
                names.append(learned.languages[int(likely.argmax())])
                scores.append(float(likely.max()))
            return {"lang_pred": names, "score": scores, "accepted": [n != UNKNOWN and s >= learned.reject_below for n, s in zip(names, scores, strict=True)]}

        return predict

    return map_texts(docs, make, "lang_pred string, score double, accepted boolean", text, keep)


def held_out(key: str = "doc_id") -> Column:
    """One third of the documents, by a checksum of their key, from which nothing is learned."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, base, "documents")
    found = identify(docs, ~held_out(), keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
