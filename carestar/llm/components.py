"""Connected components of a graph by alternating star contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.rows import stored


def components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node it is connected to.

    ``edges`` has two long columns ``a`` and ``b``. Returns ``node, root`` for
    every node that is not its own root. Each round links the larger
    neighbours of a node to its smallest one, then the smaller ones, which
    takes a logarithmic number of rounds on long chains. No round holds a
    node's neighbours together: minima are combined before the shuffle and stored, so
    that a node with very many neighbours only widens a join that Spark can split.
    Rounds are stored, so a lost executor costs one round at most.
    """
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "links")
    before = None
    for _ in count():
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")),
                        "lowest")
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = stored(large, "links")
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
        current = stored(small.distinct(), "links")
