"""Ranking operators: top-k per group and global top-k.

``top_k_per_group`` filters ``row_number() <= k`` directly on the window, which Spark
turns into a ``WindowGroupLimit`` below the shuffle: each map task forwards at most k
rows per group, so a group with millions of entities never lands whole in one task.
Ties are broken by the caller's full ordering, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows of each group under ``order_by``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k (``TakeOrderedAndProject``: a per-partition heap, then a k-row merge)."""
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def dense_positions(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], pos_col: str = "pos", start: int = 0
) -> DataFrame:
    """Number rows within each group from ``start`` in ``order_by`` order.

    Meant for small, already aggregated frames (labels of a vocabulary, choice lists).
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(pos_col, (F.row_number().over(w) - 1 + start).cast("int"))
