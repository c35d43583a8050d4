"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node u on the lowest of them (and u).

    With ``both_ways`` only higher neighbours move, else only u and its lower ones.
    """
    if both_ways:
        edges = edges.union(edges.select("b", "a"))
    low = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = edges.join(low, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (columns ``a``, ``b``: two longs, no nulls).

    A component is named by its lowest node. Alternates two steps that hang neighbours on
    their lowest member until every component is a star; the number of rounds grows with the
    logarithm of the longest chain. Edges stay in tables; the driver sees only a row count and
    a checksum a round. Each step aggregates before it joins, so one huge component stays
    spread over many tasks.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(edges.where("a <> b").select(high, low).distinct(), "components")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        now = stored(_star(_star(now, True), False), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
