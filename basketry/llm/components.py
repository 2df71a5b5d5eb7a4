"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two long columns, in either order and with repeats; the result
    has ``node`` and ``component``.  Alternating large-star and small-star steps
    pull every node's neighbours to the smallest of them until only stars are
    left, which takes few rounds even for long chains.  Each round is a pair of
    aggregates and joins over the links, so nothing is gathered for one node,
    and ends in the shared folder.
    """
    first, second = links.columns
    edges = stored(_distinct(links.select(F.greatest(first, second).alias("u"),
                                          F.least(first, second).alias("v"))), "links")
    before, now = None, _digest(edges)
    while now != before:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, now = now, _digest(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select("v", "v").distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("u != v").distinct()


def _digest(edges: DataFrame) -> tuple[int, str]:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).cast("string")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = edges.unionAll(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _distinct(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return _distinct(edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .unionAll(least.select("u", F.col("m").alias("v"))))
