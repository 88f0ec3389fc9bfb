"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (long columns ``a``, ``b``) to the smallest node it reaches.

    Returns ``node``, ``component``; nodes that are the smallest of their own
    component are left out. Alternates two steps until nothing changes: tie each
    node's larger neighbours to its smallest one, then its smaller neighbours.
    Every step is a grouped minimum and a join, so a node with very many links is
    only a skewed join key, which adaptive execution splits. Each pass is cut from
    its lineage by a checkpoint in the shared folder.
    """
    shared_root(links.sparkSession)
    edges = _oriented(links).checkpoint()
    seen = None
    while (state := _digest(edges)) != seen:
        seen = state
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        small = _to_smallest(_oriented(large))
        edges = _oriented(
            small.select(F.col("b").alias("a"), F.col("smallest").alias("b")).union(small.select("a", "smallest"))
        ).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Add the smallest node among ``a`` and all its neighbours ``b``."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("smallest"))
    return links.join(smallest, "a")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
