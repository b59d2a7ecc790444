"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import saved, saved_with


def _hang(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on its smallest neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select("least", "b").toDF("a", "b").where("a < b")


def _shorten(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").select("least", "a").where("least < a")
    return moved.toDF("a", "b").union(least.select("least", "b").toDF("a", "b")).distinct()


def components(links: DataFrame, parts: int | None = None) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of comparable ids. Returns ``(root, node)``
    without the roots' own rows. The links are rewired towards the smallest
    ids until they form stars, which takes a number of passes logarithmic in
    the size of the longest chain; no group is ever gathered in one place.
    ``parts`` bounds the partitions of the links.
    """
    a, b = links.columns
    edges = saved(
        links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), parts)
    if edges.isEmpty():
        return edges.toDF("root", "node")
    digest = F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")
    before, now = None, {}
    while now != before:
        before = now
        edges, now = saved_with(_shorten(_hang(edges)), *digest, parts=parts)
    return edges.toDF("root", "node")
