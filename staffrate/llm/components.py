"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffrate.llm.common import stored


def _toward_least(pairs: DataFrame) -> DataFrame:
    """Each (a, b) with the least b of a; the least is summed up before the shuffle and joined back."""
    least = pairs.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return pairs.join(least, pairs["a"] == least["of"]).select("a", "b", F.least("a", "least").alias("least"))


def _content(links: DataFrame) -> tuple:
    """Count and checksum, to tell whether a turn changed anything."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, both long).

    The component is the smallest node that can be reached.  Edges are rewired
    in turns: every larger neighbour to the node's least neighbour, then every
    smaller one, until only stars around the least node of each component are
    left.  Each turn is stored, so a lost executor costs one turn.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _content(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        small = _toward_least(large)
        small = small.select(F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        links = stored(small.select("e.a", "e.b").where("a <> b").distinct())
        now = _content(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
