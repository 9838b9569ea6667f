"""Main text of web pages by wrapper induction.

Pages of one host are filled from a few templates. Pages with the same frame of
sections share a layout. Aligning the trees of some pages of a layout shows which blocks
stay the same, and so may belong to the template, and which slots vary, and so hold
content. Those blocks are then counted over all pages of the layout, and the ones that
most pages have are the host's wrapper, inside articles too. It is applied to every
page: constant blocks go, and so do menus, notices, forms and the like. Where some of
what is left stands in an element that marks the article, only that is read.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.page_tree import Node, align, parse
from jobpulse.llm.texts import map_texts, prepare_workers, stored
from jobpulse.sources.tables import read_table

#: Pages of a layout that are aligned, at most, and the fewest that show what is constant.
LEARNED_PAGES, FEWEST_PAGES = 12, 4

#: Percentage of a layout's pages that have a block of its template, at least.
CONSTANT_PERCENT = 80

#: Elements that make up a page's frame.
_FRAME = frozenset("article aside div footer form header main nav section".split())


def block_number(path: str, text: str) -> int:
    return zlib.crc32(f"{path} {text}".encode())


def layout(page: Node) -> int:
    """A number for the kinds of sections on the first level that has several."""
    while len(inner := [x for x in page.content if isinstance(x, Node) and x.tag in _FRAME | {"html", "body"}]) == 1:
        page = inner[0]
    return zlib.crc32(" ".join(sorted({x.tag for x in inner})).encode())


def candidates(pages: list[str]) -> list[int]:
    """Numbers of the blocks that two neighbours in the ring of pages have in the same slot.

    A block that more than half of the pages have is always among them.
    """
    trees = [parse(x) for x in pages]
    if len(trees) < FEWEST_PAGES:
        return []
    return sorted({block_number(*x) for a, b in zip(trees, trees[1:] + trees[:1], strict=True) for x in align(a, b)[1]})


def read_pages(texts: list[str]) -> dict[str, object]:
    """Each page's layout and its blocks that aren't around the article."""
    trees = [parse(x) for x in texts]
    blocks = [[(block_number(path, text), main, text) for path, text, main, around in tree.blocks() if not around] for tree in trees]
    return {"layout": [layout(x) for x in trees], "blocks": blocks}


def wrappers(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each host's wrapper: the constant blocks of its layouts. Pages without blocks don't count, and equal pages count once."""
    prepare_workers(pages.sparkSession)
    filled = parsed.filter(F.size("blocks") > 0)
    bucket = F.pmod("number", F.lit(LEARNED_PAGES)).alias("bucket")
    chosen = stored(filled.groupBy("host", "layout", bucket).agg(F.min("number").alias("number")).drop("bucket"), "aligned-pages")
    samples = pages.select("host", "number", "html").join(chosen, ["host", "number"]).dropDuplicates(["host", "layout", "number"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        return pd.DataFrame({"host": rows["host"].iloc[:1], "layout": rows["layout"].iloc[:1], "candidates": [candidates(list(rows["html"]))]})

    learned = stored(samples.groupBy("host", "layout").applyInPandas(learn, "host string, layout bigint, candidates array<bigint>"), "candidates")
    numbers = F.transform("blocks", lambda x: x["number"])
    found = filled.join(learned.filter(F.size("candidates") > 0), ["host", "layout"]).select("host", "layout", "number", F.array_intersect(numbers, "candidates").alias("found"))
    found = stored(found.dropDuplicates(["host", "layout", "number"]), "found-candidates")
    sizes = found.groupBy("host", "layout").agg(F.count("*").alias("pages"))
    counts = found.select("host", "layout", F.explode("found").alias("block")).groupBy("host", "layout", "block").agg(F.count("*").alias("n"))
    constant = counts.join(sizes, ["host", "layout"]).filter(100 * F.col("n") >= CONSTANT_PERCENT * F.col("pages"))
    return stored(constant.groupBy("host").agg(F.collect_set("block").alias("template")), "wrappers")


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Key, url, text and n_chars of every page; the text has a line for each block.

    A NULL or empty page has an empty text. Pages without a host share one wrapper.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("address"), F.col(html).alias("html"), host.alias("host"), F.xxhash64(html).alias("number"))
    parsed = stored(map_texts(rows, lambda: read_pages, "layout bigint, blocks array<struct<number: bigint, main: boolean, text: string>>", "html", keep=["page", "address", "host", "number"]), "page-blocks")
    known = parsed.join(wrappers(rows, parsed), "host", "left")
    varying = F.when(F.col("template").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda x: ~F.array_contains("template", x["number"])))
    marked = F.filter("varying", lambda x: x["main"])
    read = known.select("page", "address", varying.alias("varying")).select("page", "address", F.when(F.size(marked) > 0, marked).otherwise(F.col("varying")).alias("read"))
    found = read.select("page", "address", F.array_join(F.transform("read", lambda x: x["text"]), "\n").alias("text"))
    return found.select(F.col("page").alias(key), F.col("address").alias(url), "text", F.length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, base, "pages"))
