"""Best-fit packing of tokenized documents into training sequences.

Documents of one length are interchangeable, so the best-fit search runs over
lengths, not documents. The lengths are sorted; for each, from long to short,
one superstep sweeps to the next larger gap, hands its documents to the
sequences with that gap in the order of their ranks, updates the gaps, and goes
on until none of that length is left. There are as many lengths as a sequence
has tokens, so this plan has a fixed bound whatever the size of the corpus.
Spark does the work that grows: tokenizing, counting lengths, ranking the
documents of a length, and placing each document by its rank. The outcome is
that of best-fit decreasing over all documents.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.llm.texts import prepare_workers, stored, tokenizer_file, words_of
from jobpulse.llm.word_tokens import WordTokens
from jobpulse.sources.tables import read_table

SEQUENCE_TOKENS = 4096

#: Token that ends every document.
END_TOKEN = 1

_encoders: dict[str, WordTokens] = {}


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def word_encoder(path: str) -> WordTokens:
    """Ids of words as little-endian 32-bit numbers, for a tokenizer that lower-cases and drops white space."""
    if path not in _encoders:
        _encoders[path] = WordTokens(path, packed_ids, lowers=True)
    return _encoders[path]


def tokenized_pieces(docs: DataFrame, path: str, capacity: int, key: str, text: str) -> DataFrame:
    """Each document's pieces of at most ``capacity`` tokens, numbered among the task's pieces of that length."""
    end = packed_ids([END_TOKEN])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_encoder(path), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            picked, piece, start, length, crc, place = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = b"".join(map(encoder.__getitem__, words_of(text or ""))) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    n = len(part) // 4
                    picked.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(n)
                    crc.append(zlib.crc32(part))
                    place.append(seen[n])
                    seen[n] += 1
            columns = [batch.column(0).take(pa.array(picked, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc)), pa.array([task] * len(picked), pa.int32()), pa.array(place, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["document", "piece", "start", "length", "ids_crc32", "task", "place"])

    prepare_workers(docs.sparkSession)
    source = docs.select(F.col(f"`{key}`").alias("document"), F.col(f"`{text}`").cast("string"))
    kind = source.schema["document"].dataType.simpleString()
    return source.mapInArrow(cut, f"document {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, place bigint")


def best_fit_plan(lengths: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents of each length go.

    Rows (length, first rank, first sequence, offset, documents in a sequence): from
    that rank on, documents fill the sequences from the given one on, so many in each.
    """
    gaps: dict[int, list[tuple[int, int]]] = {capacity: []}  # free tokens -> ranges of sequences
    plan, sequences = [], 0

    def leave(gap: int, first: int, last: int) -> None:
        if gap and last > first:
            gaps.setdefault(gap, []).append((first, last))

    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        for gap in sorted(g for g in gaps if g >= length):
            while left and gaps[gap]:
                first, last = gaps[gap].pop()
                each = gap // length
                plan.append((length, rank, first, capacity - gap, each))
                placed = min(left, each * (last - first))
                full, rest = divmod(placed, each)
                leave(gap - each * length, first, first + full)
                if rest:
                    leave(gap - rest * length, first + full, first + full + 1)
                leave(gap, first + full + bool(rest), last)
                rank, left = rank + placed, left - placed
            if not gaps[gap]:
                del gaps[gap]
        if left:
            each = capacity // length
            plan.append((length, rank, sequences, 0, each))
            full, rest = divmod(left, each)
            leave(capacity - each * length, sequences, sequences + full)
            if rest:
                leave(capacity - rest * length, sequences + full, sequences + full + 1)
            sequences += full + bool(rest)
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    A NULL or empty text is one piece that holds only the end token. Repeated rows
    are packed each by itself. Only documents longer than a sequence are cut.
    """
    pieces = stored(tokenized_pieces(docs, path, capacity, key, text), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(best_fit_plan(lengths, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value[np.lexsort((plan.value[:, 1], plan.value[:, 0]))]
        span = int(rows[:, 1].max(initial=0)) + 1
        keys = rows[:, 0] * span + rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            row = rows[np.searchsorted(keys, length * span + np.minimum(rank, span - 1), "right") - 1]
            nth = rank - row[:, 1]
            made = [row[:, 2] + nth // row[:, 4], row[:, 3] + nth % row[:, 4] * length]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, made)], ["document", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(offsets, ["length", "task"]).select("document", "piece", "start", "length", "ids_crc32", (F.col("ahead") + F.col("place")).alias("rank"))
    kind = pieces.schema["document"].dataType.simpleString()
    placed = ranked.mapInArrow(place, f"document {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
    return placed.withColumnRenamed("document", key)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
