"""Spelling variants: words that differ from a commoner one by a single inserted, deleted or replaced character.

Two such words agree in either the first or the last half of the shorter one, so only words that share
a half, and are about as long, are compared. They lie beside each other as rows of a matrix of code
points, padded to one width, and blocks of rows are compared as a whole: two rows are a single edit
apart if their common prefix and suffix together reach the length of the longer one, less one. A half
that very many words share is cut into blocks, and tasks compare pairs of these blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.texts import prepare_workers, stored

#: Length and number of occurrences from which a run of letters is a word, and how many times commoner its right form is.
SHORTEST, FEWEST, COMMONER = 5, 3, 2

#: Words of one half that are compared in one piece, rows compared at a time, and numbers in the matrix of a piece, about.
BLOCK_WORDS, TILE_ROWS, MATRIX_CELLS = 1024, 128, 1 << 20

#: Comparisons that one task makes, about, and distinct words that it counts before passing them on.
TASK_COMPARISONS, COUNTED_WORDS = 1 << 27, 1 << 18

#: Keeps Latin letters (A-Z in lower case, and the letters and signs from U+00C0 to U+00FF); everything else separates words.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 32 for b in range(256))


def common_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """The words of all texts with their number of occurrences n, added up within tasks first."""
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            long = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= shortest]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for x in batch.column(0).to_pylist():
                found.update((x or "").encode("latin-1", "replace").translate(_WORD_BYTES).split())
            if len(found) > COUNTED_WORDS:
                yield counted()
        yield counted()

    words = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= fewest)


def halves(words: DataFrame) -> DataFrame:
    """Each word beside every half that it may share with words of its length, or one less or more.

    ``length`` is that of the shorter words that meet there, ``rest`` what remains of this one.
    """
    length, cut = F.col("length"), F.floor(F.col("length") / 2).cast("int")
    size = F.length("word")
    near = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
    sides = F.array(
        F.struct(F.lit(True).alias("first"), F.left("word", cut).alias("half"), F.substr("word", cut + 1).alias("rest")),
        F.struct(F.lit(False).alias("first"), F.right("word", length - cut).alias("half"), F.left("word", size - length + cut).alias("rest")))
    return near.select("word", "n", "length", F.inline(sides))


def pieces(entries: DataFrame, sizes: DataFrame) -> DataFrame:
    """Entries with the piece (low, high) that compares them: a half's blocks meet in pairs, each pair once."""
    key = ["length", "first", "half"]
    block = F.pmod(F.xxhash64("word"), "blocks").cast("int").alias("block")
    cut = entries.join(sizes.withColumn("blocks", F.ceil(F.col("words") / BLOCK_WORDS).cast("int")), key).select(*key, "rest", "word", "n", block, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return cut.select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "word", "n", "rest")


def matrix(texts: list[bytes], width: int) -> np.ndarray:
    """Code points of the texts, a column of the result for each text, with 0 where it has ended."""
    return np.frombuffer(b"".join(x.ljust(width, b"\0") for x in texts), np.uint8).reshape(len(texts), width).T.copy()


def common_length(points: np.ndarray, rows: slice, others: slice, kind: type) -> np.ndarray:
    """Length of the common prefix of every row with every other."""
    same = np.ones((rows.stop - rows.start, others.stop - others.start), bool)
    total = np.zeros(same.shape, kind)
    for place in points:
        same &= place[rows, None] == place[None, others]
        if not same.any():
            break
        total += same
    return total


def single_edits(rests: list[bytes], piece: np.ndarray, shorter: np.ndarray, first: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one piece that are a single edit apart, each pair once over all pieces.

    Two of the longer words meet where they are the shorter ones, and two of one block in that
    block's own piece. Two that share both halves count where they share the first.
    """
    sizes = np.fromiter(map(len, rests), np.int32, len(rests))
    width = max(1, int(sizes.max()))
    kind = np.uint8 if width < 120 else np.int32
    sizes = sizes.astype(kind)
    forward, backward = matrix(rests, width), matrix([x[::-1] for x in rests], width)
    ends = np.searchsorted(piece, piece, "right")
    found = []
    for start in range(0, len(rests), TILE_ROWS):
        rows = slice(start, min(start + TILE_ROWS, len(rests)))
        end = int(ends[rows.stop - 1])
        for place in range(start, end, 16 * TILE_ROWS):
            others = slice(place, min(place + 16 * TILE_ROWS, end))
            prefix = common_length(forward, rows, others, kind)
            reached = prefix + common_length(backward, rows, others, kind)
            a, b = np.nonzero(reached + kind(1) >= np.maximum(sizes[rows, None], sizes[None, others]))
            shared, a, b = prefix[a, b], a + rows.start, b + others.start
            right = (a < b) & (piece[a] == piece[b]) & (shorter[a] | shorter[b]) & ((block[a] < 0) | (block[a] != block[b]))
            right &= first[a] | (shared < np.minimum(sizes[a], sizes[b]))
            found.append((a[right], b[right]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word the number of its near ones and the commonest of them, from rows sorted by piece, then word."""

    def compared(parts: list[tuple[pa.RecordBatch, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if sum(len(part) for part, _ in parts) < 2:
            return
        table, piece = pa.Table.from_batches([part for part, _ in parts]), np.concatenate([x for _, x in parts])
        rests = [x.encode("latin-1") for x in table["rest"].to_pylist()]
        words, n = table["word"].combine_chunks(), table["n"].to_numpy()
        block = np.where(table["low"].to_numpy() == table["high"].to_numpy(), -1, table["block"].to_numpy())
        a, b = single_edits(rests, piece, np.asarray(table["shorter"]), np.asarray(table["first"]), block)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((b, -n[b], a))  # a piece's rows are in order of their words: of equally common ones, the smallest is first
        a, b = a[order], b[order]
        word, start, times = np.unique(a, return_index=True, return_counts=True)
        best = b[start]
        yield pa.RecordBatch.from_arrays([words.take(pa.array(word)), pa.array(times), pa.array(n[best]), words.take(pa.array(best))], ["word", "n_near", "n_best", "best"])

    waiting, rows, last, number = [], 0, None, 0
    for batch in filter(len, batches):
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("length", "first", "half", "low", "high")), strict=True))
        new = np.fromiter((x != y for x, y in zip(keys, [last, *keys[:-1]], strict=True)), bool, len(keys))
        piece = number + np.cumsum(new)
        last, number = keys[-1], int(piece[-1])
        # Pieces go on from batch to batch, so what is compared at once ends where the last one starts.
        starts = np.flatnonzero(new)
        cut = int(starts[-1]) if len(starts) else 0
        waiting.append((batch.slice(0, cut), piece[:cut]))
        rows += cut
        if len(starts) and rows * (last[0] + 1) > MATRIX_CELLS:
            yield from compared(waiting)
            waiting, rows = [], 0
        waiting.append((batch.slice(cut), piece[cut:]))
        rows += len(keys) - cut
    yield from compared(waiting)


def near_words(words: DataFrame) -> DataFrame:
    """n_near of each word that has near ones, and the commonest of them: of equally common ones, the smallest."""
    prepare_workers(words.sparkSession)
    entries = stored(halves(words), "word-halves")
    sizes = stored(entries.groupBy("length", "first", "half").agg(F.count("*").alias("words")).filter("words > 1"), "half-sizes")
    comparisons = sizes.agg(F.sum(F.col("words").cast("double") * F.col("words"))).first()[0] or 0
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, math.ceil(comparisons / TASK_COMPARISONS))
    place = ["length", "first", "half", "low", "high"]
    rows = pieces(entries, sizes).withColumn("shorter", F.length("word") == F.col("length"))
    found = rows.repartition(tasks, *place).sortWithinPartitions(*place, "word").mapInArrow(compare, "word string, n_near bigint, n_best bigint, best string")
    best = F.min(F.struct((-F.col("n_best")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.n")).alias("n_best"), F.col("best.word").alias("best"))


def roots(forms: DataFrame, steps: int) -> DataFrame:
    """The last form (word, root) that each word leads to in at most so many steps. Every round doubles the steps taken."""
    taken, found = 1, stored(forms.select("word", F.col("form").alias("root")), "roots")
    while taken < steps:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        taken *= 2
    return found


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST, commoner: int = COMMONER) -> DataFrame:
    """Every word of the texts, its form and root, n, n_near and form_n.

    The form is the commonest near word, if that is ``commoner`` times as common as the word,
    and the root the last one reached by going from form to form. A word without a form has
    NULL there and is its own root. A NULL text has no words.
    """
    words = stored(common_words(docs, text, shortest, fewest), "words")
    near = stored(words.join(near_words(words), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[
        F.when(F.col("n_best") >= commoner * F.col("n"), F.col(c)).alias(name) for c, name in (("best", "form"), ("n_best", "form_n"))]), "near-words")
    most = words.agg(F.max("n")).first()[0] or fewest
    steps = math.floor(math.log(most / fewest, commoner)) + 1  # from form to form, words get that many times commoner
    return near.join(roots(near.filter("form is not null"), steps), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
