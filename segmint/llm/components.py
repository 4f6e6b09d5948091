"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, its smallest connected vertex, of every linked vertex.

    ``links`` has the integer columns ``a`` and ``b``. Each round hangs the
    larger neighbours, then the smaller ones, of every vertex on its smallest
    neighbour, until all links are stars around a component's smallest vertex.
    The number of rounds grows with the logarithm of the longest chain, and
    every round is written to the shared folder. Null ends and loops count for
    nothing.
    """
    spark = links.sparkSession
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, state = materialize(spark, ordered.distinct(), "links"), None
    while state != (state := _state(stars)):
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = materialize(spark, larger.distinct(), "links")
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(smallest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        stars = materialize(spark, smaller.union(smallest).distinct(), "links")
    return stars.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
