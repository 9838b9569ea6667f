"""Groups of near copies, by a Jaccard join over word shingles with multi-match prefixes.

Texts with equal sets of shingles form a class, and classes are compared, not texts.
Shingles are put in one order, rare ones first. Two sets that overlap enough share a
shingle in short prefixes of that order; a prefix longer by some shingles must share so
many more. A text whose prefix is estimated to have many candidates gets a longer one, so
that chance matches don't reach verification.

A shingle in few prefixes pairs all classes that have it. For one in many, all are first
compared with the most typical class among them. Two classes that stay apart after that can
still be alike only if they differ from the typical one in the same shingles, so those
differences are joined instead. Large groups of copies thus never meet pair by pair.

Only prefixes are stored for every text. Whole sets are larger than the texts, so they are made
once more, from the texts, for those classes that have a candidate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from jobpulse.llm.components import connected
from jobpulse.llm.texts import prepare_workers, stored
from jobpulse.sources.tables import read_table
from jobpulse.streaming.runner import session_settings

#: Words in a shingle, and the least percentage of shared shingles, of which two texts are near copies.
WORDS, PERCENT = 5, 80

#: Frequent shingles that are put last, at most, and those that one task proposes.
FREQUENT, PROPOSED = 1 << 18, 1 << 16

#: Classes that share a shingle of their prefixes and are still paired directly; more go through a typical one.
PAIRED = 32

#: Most shingles that a pair may have to share in its prefixes.
MOST_MATCHES = 6

#: Bits for each text in the bitmap that tells which ones are worth another pass, and its largest size: a text that it lets through needlessly costs time only.
BITS_EACH, BITMAP_BITS = 16, 1 << 27

#: Shuffle files go as soon as the table that they were made for is written; otherwise they pile up until the driver's next GC.
TIDY = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted numbers of the text's distinct runs of so many words; a shorter text is one run, an empty one none."""
    found = text.encode().translate(_LOWER).split()
    ids = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(ids))
    if not size:
        return ids
    n = len(ids) - size + 1
    mixed = np.full(n, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ ids[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def sketch(own: np.ndarray) -> bytes | None:
    """How many shingles fall into each equal part of all numbers, about four a part; None if a part has too many for a byte."""
    bits = max(0, (len(own) // 4).bit_length())
    counts = np.bincount((own >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) if bits else np.array([len(own)])
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def most_shared(one: bytes | None, other: bytes | None) -> float:
    """At least as many shingles as two sets can share, by their sketches."""
    if one is None or other is None:
        return np.inf
    parts = min(len(one), len(other))
    a, b = (np.frombuffer(x, np.uint8).reshape(parts, -1).sum(axis=1, dtype=np.int64) for x in (one, other))
    return int(np.minimum(a, b).sum())


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many texts share, sorted, and the logarithm of how many; from a bounded summary of every task.

    The table only decides the order of shingles. One that it lacks costs time, not results.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, seen = np.empty(0, np.uint64), np.empty(0, np.int64), set()
        waiting: list[np.ndarray] = []

        def merge() -> None:
            nonlocal known, counts
            new, n = np.unique(np.concatenate(waiting), return_counts=True) if waiting else (known[:0], counts[:0])
            both, place = np.unique(np.concatenate([known, new]), return_inverse=True)
            total = np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)
            top = np.argsort(-total, kind="stable")[:4 * PROPOSED]
            known, counts = both[np.sort(top)], total[np.sort(top)]
            waiting.clear()

        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text and (number := hash(text)) not in seen:
                    seen.add(number)
                    waiting.append(shingles(text, words))
            if sum(map(len, waiting)) > 16 * PROPOSED:
                merge()
        merge()
        top = np.argsort(-counts, kind="stable")[:PROPOSED]
        top = top[counts[top] > 1]
        yield pa.RecordBatch.from_arrays([pa.array(known[top].view(np.int64)), pa.array(counts[top])], ["shingle", "n"])

    found = docs.select("text").mapInArrow(summarize, "shingle bigint, n bigint")
    top = found.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    numbers, levels = top["shingle"].to_numpy().view(np.uint64), np.log2(top["n"].to_numpy() + 1.0)
    order = np.argsort(numbers)
    return numbers[order], levels[order]


def in_common_order(own: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles with rare ones first, the same way for every set, and the logarithm of how many texts have each."""
    known, levels = table
    level = np.zeros(len(own))
    if len(known) and len(own):
        place = np.minimum(np.searchsorted(known, own), len(known) - 1)
        level = np.where(known[place] == own, levels[place], 0.0)
    order = np.lexsort((own, np.floor(level)))
    return own[order], level[order]


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)))


def marked(docs: DataFrame, table: Broadcast, words: int, percent: int) -> DataFrame:
    """Every text's number, and of its set the size, digest, prefix in the common order and matches needed there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            sizes, digests, prefixes, needed, typical, sketches = [], [], [], [], [], []
            for text in batch.column(2).to_pylist():
                own = shingles(text or "", words)
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                sketches.append(sketch(own))
                own, level = in_common_order(own, table.value)
                beyond = len(own) - -(-percent * len(own) // 100)
                cost = float(np.exp2(level[:beyond + 1]).sum()) - (beyond + 1)
                more = max(1, min(MOST_MATCHES, len(own) - beyond, 1 + int(np.log2(1 + max(cost, 0.0) / PAIRED))))
                sizes.append(len(own))
                prefixes.append(own[:beyond + more])
                needed.append(more)
                typical.append(float(level.mean()) if len(own) else 0.0)
            rows = pa.array(range(row, row + len(sizes)), pa.int64())
            row += len(sizes)
            columns = [batch.column(0), batch.column(1), rows, pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists(prefixes), pa.array(needed, pa.int32()), pa.array(typical, pa.float64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["document", "fingerprint", "row", "size", "digest", "prefix", "needed", "typical", "sketch"])

    kind = docs.schema["document"].dataType.simpleString()
    return docs.select("document", "fingerprint", "text").mapInArrow(run, f"document {kind}, fingerprint bigint, row bigint, size bigint, digest binary, prefix array<bigint>, needed int, typical double, sketch binary")


def marked_bits(numbers: DataFrame) -> np.ndarray:
    """A bitmap of the numbers in the column ``fingerprint``, each cut down to its size, which follows their count. Spark builds it; only the bits reach the driver."""
    size = min(BITMAP_BITS, max(1 << 15, 1 << (BITS_EACH * numbers.count()).bit_length()))
    place = numbers.select((F.pmod("fingerprint", F.lit(size)) + 1).alias("place"))
    bits = np.zeros((size >> 15, 4096), np.uint8)
    for row in place.groupBy(F.bitmap_bucket_number("place")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).toLocalIterator():
        bits[row[0] - 1] = np.frombuffer(row[1], np.uint8)
    return bits.ravel()


def whole_sets(docs: DataFrame, classes: DataFrame, table: Broadcast, words: int) -> DataFrame:
    """The set (row, size, shingles) of each class, from the text that stands for it."""
    needed = docs.sparkSession.sparkContext.broadcast(marked_bits(classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy() % (8 * len(needed.value))
            batch = batch.filter(pa.array((needed.value[place >> 3] >> (place & 7) & 1).astype(bool)))
            sets = [in_common_order(shingles(text or "", words), table.value)[0] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()), lists(sets)], ["fingerprint", "size", "shingles"])

    sets = docs.select("fingerprint", "text").mapInArrow(run, "fingerprint bigint, size bigint, shingles array<bigint>")
    return sets.join(classes.select("fingerprint", F.col("node").alias("row")), "fingerprint").dropDuplicates(["fingerprint"]).drop("fingerprint")


def may_be_alike(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches don't rule out that they are near copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            shared = np.fromiter(map(most_shared, batch.column(4).to_pylist(), batch.column(5).to_pylist()), np.float64, len(size))
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * shared >= percent * size))

    side = lambda x: marks.select(F.col("row").alias(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(run, "a bigint, b bigint")


def alike(size_a: Column, size_b: Column, shared: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size_a + size_b - shared)


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with both sets and whether they are near copies."""
    side = lambda x: sets.select(F.col("row").alias(x), F.col("size").alias(f"size_{x}"), F.col("shingles").alias(f"set_{x}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").withColumn("alike", alike(F.col("size_a"), F.col("size_b"), shared, percent))


def near_in_size(percent: int) -> Column:
    return (100 * F.col("size_a") >= percent * F.col("size_b")) & (100 * F.col("size_b") >= percent * F.col("size_a"))


def paired(entries: DataFrame, on: list[str], *also: str) -> DataFrame:
    """Rows that agree in ``on``, as pairs with row a before row b; other columns end in _a and _b."""
    side = lambda x: entries.select(*on, F.col("row").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("size", *also)])
    return side("a").join(side("b"), on).filter("a < b")


def links(marks: DataFrame, classes: DataFrame, percent: int, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pairs (a, b) of classes that connect all near copies: each two are linked, or joined by other links.

    ``sets_of`` gives the whole sets of some classes.
    """
    # Copies are taken out by their row numbers: where these are few, Spark sends them to the prefixes, which then stay in place.
    copies = stored(marks.filter("size > 0").select("row").join(classes.select(F.col("node").alias("row")), "row", "left_anti"), "exact-copies")
    single = marks.filter("size > 0").join(copies, "row", "left_anti")
    entries = single.select("row", F.explode("prefix").alias("shingle"))
    common = stored(entries.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1"), "shared-shingles")
    # Most shingles are nobody else's, so what else the pairs need is joined only once those are gone.
    entries = stored(entries.join(common, "shingle").join(single.select("row", "size", "needed", "typical"), "row"), "shared-prefixes")

    rare = paired(entries.filter(F.col("n") <= PAIRED), ["shingle"], "needed").filter(near_in_size(percent))
    rare = rare.groupBy("a", "b").agg(F.count("*").alias("matches"), F.min(F.least("needed_a", "needed_b")).alias("needed")).filter("matches >= needed").select("a", "b")
    rare = may_be_alike(rare, single, percent)

    crowded = entries.filter(F.col("n") > PAIRED)
    centres = crowded.groupBy("shingle").agg(F.max(F.struct("typical", "row"))["row"].alias("b"))
    around = stored(crowded.join(centres, "shingle").select(F.col("row").alias("a"), "b").filter("a != b").distinct(), "around-typical")
    candidates = stored(rare.withColumn("crowded", F.lit(False)).unionByName(around.withColumn("crowded", F.lit(True))), "candidates")
    met = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored(sets_of(stored(classes.join(met, "node", "left_semi"), "compared-classes")), "sets")
    tested = compared(candidates, sets, percent)
    # Shingles in which a text differs from the typical one, its own first; so many of them that two near copies must share one.
    own, missing = F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a")
    reach = F.floor((100 - percent) * F.col("size_a") / percent).cast("int") + 1
    mark = lambda found, is_own: F.transform(found, lambda x: F.struct(x.alias("shingle"), F.lit(is_own).alias("own")))
    apart = F.slice(F.concat(mark(own, True), mark(missing, False)), F.lit(1), reach)
    tested = stored(tested.select("a", "b", "alike", "crowded", "size_a", *[F.when(F.col("crowded"), x).alias(name) for name, x in (("apart", apart), ("n_apart", F.size(own) + F.size(missing)), ("n_missing", F.size(missing)))]), "tested")
    found = tested.filter("alike").select("a", "b")

    groups = connected(found)
    around = tested.filter("crowded").select(F.col("a").alias("row"), F.col("b").alias("centre"), F.col("size_a").alias("size"), "n_apart", "n_missing", "apart")
    around = around.join(groups, F.col("row") == F.col("node"), "left").withColumn("group", F.coalesce("label", "row")).drop("node", "label")
    differing = stored(around.select("row", "centre", "size", "n_apart", "n_missing", "group", F.explode("apart").alias("x")).select("*", "x.*").drop("x"), "differences")
    mixed = stored(differing.groupBy("centre", "shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("centre", "shingle"), "mixed-differences")
    others = paired(differing.join(mixed, ["centre", "shingle"]), ["centre", "shingle"], "group", "own", "n_apart", "n_missing")
    # Lacking the same shingles is rarely enough: where it can't be, a shingle of their own must be shared.
    nearest = F.col("n_apart_a") + F.col("n_apart_b") - 2 * F.least("n_missing_a", "n_missing_b")
    enough = F.col("own_a") | ((100 - percent) * (F.col("size_a") + F.col("size_b")) >= (100 + percent) * nearest)
    others = others.filter(near_in_size(percent) & (F.col("group_a") != F.col("group_b")) & enough)
    late = compared(stored(others.select("a", "b").distinct(), "late-candidates"), sets, percent).filter("alike").select("a", "b")
    return stored(found.unionByName(late), "links")


def grouped(docs: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """Every row's document (its key), fingerprint, row, size and component_id: the smallest key of its group."""
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(f"`{key}`").alias("document"), fingerprint(key, text).alias("fingerprint"), F.col(f"`{text}`").cast("string").alias("text"))
    with session_settings(docs.sparkSession, TIDY):
        table = docs.sparkSession.sparkContext.broadcast(frequent_shingles(rows, words))
        marks = stored(marked(rows, table, words, percent), "shingle-marks")
        classes = stored(marks.filter("size > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min_by("fingerprint", "row").alias("fingerprint"), F.min("document").alias("first")), "classes")
        found = links(marks, classes, percent, lambda some: whole_sets(rows, some, table, words))
        groups = classes.join(connected(found), "node", "left").withColumn("label", F.coalesce("label", "node"))
        least = groups.groupBy("label").agg(F.min("first").alias("component_id"))
        named = stored(groups.join(least, "label").select("digest", "label", "component_id"), "components")
    result = marks.select("document", "fingerprint", "row", "size", "digest").join(named, "digest", "left")
    return result.withColumn("component_id", F.when(F.col("size") == 0, F.col("document")).otherwise(F.col("component_id")))


def fingerprint(key: str, text: str) -> Column:
    return F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"))


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, n_shingles and component_id of every row: the smallest key among the near copies it is joined with.

    A NULL or blank text has no shingles and is alone, even beside others like it. Rows with
    a NULL key take part; a group of only such rows has a NULL component_id.
    """
    groups = grouped(docs, words, percent, key, text)
    return groups.select(F.col("document").alias(key), F.col("size").alias("n_shingles"), "component_id")


def without_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group, that with the smallest key, and every row without words. Of repeated rows one stays."""
    groups = grouped(docs, words, percent, key, text).filter("size > 0")
    first = F.min_by("fingerprint", F.struct(F.col("document").isNull(), "document", "row"))
    with session_settings(docs.sparkSession, TIDY):
        prints = stored(groups.groupBy("label", "fingerprint").agg(F.count("*").alias("times"), F.min("document").alias("document"), F.min("row").alias("row")), "group-members")
        kept = stored(prints.groupBy("label").agg(first.alias("fingerprint")), "group-firsts")
        others = stored(prints.join(kept, ["label", "fingerprint"], "left_anti").select("fingerprint"), "copies")
        repeated = stored(prints.filter("times > 1").join(kept, ["label", "fingerprint"], "left_semi").select("fingerprint"), "repeated-rows")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), fingerprint(key, text).alias("fingerprint")).join(others, "fingerprint", "left_anti")
    if not repeated.isEmpty():
        once = rows.join(repeated, "fingerprint", "left_semi").dropDuplicates(["fingerprint"])
        rows = rows.join(repeated, "fingerprint", "left_anti").unionByName(once)
    return rows.select("document.*")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    return near_copies(read_table(spark, base, "documents"), words=4, percent=85)
