"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of ids).

    A component is named by its smallest node. Each round links every node's larger neighbours, and
    then its smaller ones, to the smallest neighbour. The rounds end when all nodes of a component
    point at its smallest one, after a number that grows with the logarithm of the longest chain.
    Each round is written out. Only a count and a checksum go to the driver.
    """
    spark = edges.sparkSession
    first, second = edges.columns
    pairs = edges.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("to")).filter("node != to")
    pairs = staged(spark, pairs.distinct(), "components")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if tuple(state) == before:
            return named(pairs)
        before = tuple(state)
        both = pairs.union(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        larger = to_smallest(both).filter("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        smaller = to_smallest(larger)
        pairs = staged(spark, smaller.select("node", F.col("least").alias("to"))
                       .union(smaller.filter("to != least").select(F.col("to").alias("node"), F.col("least").alias("to")))
                       .distinct(), "components")


def to_smallest(pairs: DataFrame) -> DataFrame:
    """Add the smallest of a node and its neighbours. The join splits where a node has very many."""
    least = pairs.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    return pairs.join(least, "node")


def named(pairs: DataFrame) -> DataFrame:
    roots = pairs.select(F.col("to").alias("node")).distinct()
    return (pairs.select("node", F.col("to").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
