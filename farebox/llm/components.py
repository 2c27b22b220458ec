"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns ``a``, ``b``; either order,
    repeats allowed); ``component`` is the smallest id that can be reached.

    Each pass hangs all neighbours of a node under the smallest of them, first the larger
    ones, then the smaller ones, until every group is a star around its smallest id. A pass
    is an aggregation and a join, so a node with very many links is pre-aggregated, and
    adaptive execution splits its rows in the join. The number of passes grows with the
    logarithm of the size of the groups.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while (now := _fingerprint(links)) != state:
        state = now
        links = store(_hang_smaller(_hang_larger(links)), "links")
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(links.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours go under its smallest neighbour (or itself)."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours go under the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
    moved = links.join(least, F.col("a") == F.col("node")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("node", "m")).distinct()
