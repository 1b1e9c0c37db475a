"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (``a``, ``b``, both long) with the smallest node it is connected to.

    Each pass hangs the neighbours of a node below the smallest of them,
    first the larger ones, then the smaller ones, until every component is a
    star around its smallest node; the passes grow with the logarithm of the
    longest path.  Only minima travel, so a node with very many neighbours
    is never gathered.  Returns ``node`` and ``component``; nodes without an
    edge to another are absent.
    """
    edges = stored(_downward(edges), "edges")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = _downward(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_downward(smaller.union(low)), "edges")
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select("b", F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
