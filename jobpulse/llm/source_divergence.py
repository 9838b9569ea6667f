"""How far the words of a language's sources diverge from each other, and which words set a source apart.

Every source's share of each common term is compared with every other source's. The comparison is a
cube: sources x sources x terms. It is cut along all three sides, and a task owns one cell, a block of
sources against another block over a block of terms. Each cell gets only its own slice of the counts,
whose rows are copied once for each block of sources they meet. The cells' partial sums are added up
along the terms. A frequent term, or a source with most of the texts, is thus just more rows of counts,
which tasks add up before anything is moved.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.llm.texts import prepare_workers, stored
from jobpulse.sources.tables import read_table

#: Documents of a language that a term must occur in, and the terms that are listed for each source.
FEWEST_DOCUMENTS, LISTED_TERMS = 3, 200

#: Shares are whole numbers of this many parts, so that sums are exact however they are split.
PARTS = 1_000_000_000

#: Sources in a block, rows of counts in a cell, and numbers in a matrix of shares, about.
BLOCK_SOURCES, CELL_ROWS, MATRIX_CELLS = 32, 1 << 16, 1 << 20

#: Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 1 << 19

#: Keeps letters and all bytes beyond ASCII, in lower case; everything else separates terms.
_TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each (lang, source, term), added up within tasks: a term may have several rows."""
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, documents) in found.items():
                terms = pa.array(times.keys(), pa.binary()).cast(pa.string())
                n = len(terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, n), pa.repeat(source, n), terms, pa.array(times.values(), pa.int64()), pa.array(map(documents.__getitem__, times), pa.int64())],
                    ["lang", "source", "term", "n", "documents"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist(), strict=True):
                terms = text.translate(_TERM_BYTES).split()
                times, documents = found[lang, source]
                times.update(terms)
                documents.update(set(terms))
            if sum(len(times) for times, _ in found.values()) > COUNTED_TERMS:
                yield from counted()
        yield from counted()

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n bigint, documents bigint")


def common_terms(docs: DataFrame, fewest: int) -> DataFrame:
    """n of each (lang, source, term) whose term is in enough documents of the language, with n_lang over all its sources.

    ``first`` marks one row of each term. All steps use the one shuffle that brings a term's rows together.
    """
    of_term = Window.partitionBy("term", "lang")
    counts = term_counts(docs).repartition("term", "lang").groupBy("term", "lang", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    marked = counts.select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("n_lang"), F.sum("documents").over(of_term).alias("in_documents"), (F.min("source").over(of_term) == F.col("source")).alias("first"))
    return marked.filter(F.col("in_documents") >= fewest).drop("in_documents")


def share(count: Column, total: Column) -> Column:
    """One more than the parts that the count's successor has in the total, rounded down. Exact for any counts."""
    total = F.greatest(total, F.lit(1).cast("bigint"))
    small = F.call_function("div", F.lit(PARTS).cast("bigint") * (count + 1), total)
    large = F.call_function("div", F.lit(PARTS) * (count + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)"))
    return F.when(count < (1 << 63) // PARTS - 1, small).otherwise(large) + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def cell_divergences(key: tuple, cell: pa.Table) -> pa.Table:
    """The cell's part of the divergence between each source of one block and each of the other, in both directions.

    Rows without a term name the cell's sources, with the share that they give to any term they lack.
    """
    lang, low, high, _ = (x.as_py() for x in key)
    is_source = np.asarray(cell["term"].is_null())
    sources = cell.filter(pa.array(is_source))
    names, block = sources["source"].to_pylist(), sources["block"].to_numpy()
    lacking = sources["share"].to_numpy()
    number = {name: i for i, name in enumerate(names)}
    counts = cell.filter(pa.array(~is_source))
    terms = counts["term"].combine_chunks().dictionary_encode()
    column = np.asarray(terms.indices)
    order = np.argsort(column, kind="stable")
    column, shares = column[order], counts["share"].to_numpy()[order]
    row = np.fromiter(map(number.__getitem__, counts["source"].to_pylist()), np.int64, len(column))[order]
    n_terms = len(terms.dictionary)
    total = np.zeros((len(names), len(names)), np.int64)
    width = max(1, MATRIX_CELLS // max(1, len(names)))
    for start in range(0, n_terms, width):
        a, b = np.searchsorted(column, [start, start + width])
        matrix = np.repeat(lacking[:, None], min(width, n_terms - start), axis=1)
        matrix[row[a:b], column[a:b] - start] = shares[a:b]
        for other, q in enumerate(matrix):
            met = (block != block[other]) | (low == high)
            total[met, other] += excess(matrix[met], q).sum(axis=1)
    one, other = np.nonzero(((block[:, None] != block) | (low == high)) & ~np.eye(len(names), dtype=bool))
    return pa.table({
        "lang": pa.array([lang] * len(one), pa.string()), "source": pa.array([names[i] for i in one], pa.string()), "item": pa.array([names[i] for i in other], pa.string()),
        "found": total[one, other], "terms": np.full(len(one), n_terms, np.int64), "lacked": excess(lacking[one], lacking[other])})


def source_pairs(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """The divergence (lang, source, item, value) of every source from every other of its language."""
    block = F.pmod(F.xxhash64("source"), "source_blocks").cast("int").alias("block")
    rows = terms.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total")).alias("share"), block, "source_blocks", F.pmod(F.xxhash64("term"), "term_blocks").alias("slice"))
    named = sources.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), share(F.lit(0), F.col("total")).alias("share"), block, "source_blocks", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("term_blocks") - 1)).alias("slice"))
    met = rows.unionByName(named).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks").cast("int") - 1)))
    cells = met.select("lang", "source", "term", "share", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "slice")
    parts = cells.groupBy("lang", "low", "high", "slice").applyInArrow(cell_divergences, "lang string, source string, item string, found bigint, terms bigint, lacked bigint")
    added = parts.groupBy("lang", "source", "item").agg(F.sum("found").alias("found"), F.sum("terms").alias("terms"), F.max("lacked").alias("lacked"))
    return added.join(sources.select("lang", "source", "vocabulary"), ["lang", "source"]).select("lang", "source", "item", (F.col("found") + (F.col("vocabulary") - F.col("terms")) * F.col("lacked")).alias("value"))


def source_divergences(docs: DataFrame, fewest: int = FEWEST_DOCUMENTS, listed: int = LISTED_TERMS, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per source (lang, source): its divergence from each other source (part ``pair``) and its typical terms (part ``term``).

    A term's value is the squared difference of its share here and its share there, or in the whole
    language, over the latter. ``rank`` counts from the largest value. A NULL text, lang or source
    is an empty one. A source without terms takes part; one that is alone in its language has no pairs.
    """
    docs = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    terms = stored(common_terms(docs, fewest), "common-terms")
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if("first").alias("firsts"), F.count("*").alias("rows"))
    sources = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").na.fill(0, ["n", "firsts", "rows"])
    languages = sources.groupBy("lang").agg(F.sum("n").alias("n_lang_all"), F.sum("firsts").alias("vocabulary"), F.sum("rows").alias("rows_lang"), F.ceil(F.count("*") / BLOCK_SOURCES).alias("source_blocks"))
    languages = languages.withColumn("term_blocks", F.greatest(F.lit(1).cast("bigint"), F.ceil(2 * F.col("rows_lang") / F.col("source_blocks") / CELL_ROWS)))
    sources = stored(sources.select("lang", "source", "n").join(languages, "lang").withColumn("total", F.col("n") + F.col("vocabulary")).drop("n"), "sources")

    pairs = source_pairs(terms, sources).withColumn("part", F.lit("pair"))
    p, q = share(F.col("n"), F.col("total")), share(F.col("n_lang"), F.col("n_lang_all") + F.col("vocabulary"))
    shares = terms.join(sources, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    typical = shares.filter("p > q").select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", order]
    return pairs.select(*columns).unionByName(typical.select(*columns).filter(F.col("rank") <= listed))


def document_source_divergences(spark: SparkSession, base: str) -> DataFrame:
    """Divergences between the sources of each language of the documents, and the terms typical of each source."""
    return source_divergences(read_table(spark, base, "documents"))
