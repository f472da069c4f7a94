"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomseq.llm.ordering import blocks_for


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), except roots; a root is the smallest node of its component.

    Each round connects the larger neighbours of every node to its smallest
    one, then does the same with the smaller neighbours, until only stars are
    left.  A node's neighbours are never gathered in one row.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node != root").distinct().checkpoint()
    parts = blocks_for(edges.count())  # few links don't need a file for every shuffle partition
    edges, state = edges.coalesce(parts), None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("least"))
        edges = (both.join(least, F.col("node") == F.col("of")).filter("root > node")
                 .select(F.col("root").alias("node"), F.least("least", "of").alias("root")).distinct())
        least = edges.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("least"))
        edges = (edges.join(least, F.col("node") == F.col("of"))
                 .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
                 .filter("node != root").distinct().coalesce(parts).checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first()
        if now == state:
            return edges
        state = now
