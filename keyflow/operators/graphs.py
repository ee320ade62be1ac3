"""Groups of connected nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that edges reach) for all nodes in ``edges`` (``a``, ``b``;
    direction does not matter).

    In each round a node's neighbours are tied to the smallest node it knows, first the larger ones,
    then the smaller ones. The number of edges never grows and no node gathers its neighbours in
    one place; rounds grow with the logarithm of the longest path.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.unionByName(least.select("a", F.col("root").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = materialize(smaller.where("a >= b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = now
