"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.texts import stored


def connected(links: DataFrame) -> DataFrame:
    """For every node of the links (a, b) but each component's smallest: the node and, as label, that smallest one.

    Alternates two steps until nothing changes: link a node's larger neighbours to its
    smallest, then its smaller ones. The rounds grow with the logarithm of the longest
    chain. Each round is written to the shared folder, so lineage stays short.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).distinct(), "edges")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = both.groupBy("node").agg(F.min("label").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").filter("label > node").select(F.col("label").alias("node"), F.col("least").alias("label")).distinct()
        least = large.groupBy("node").agg(F.min("label").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "label")).alias("node"), F.col("least").alias("label")).filter("node != label")
        edges = stored(small.distinct(), "edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first()
        if state == mark:
            return edges
        mark = state
