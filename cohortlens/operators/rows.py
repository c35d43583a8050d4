"""Row-selection operators: last or first row per key, and dropping repeated rows.

Spark has no row order, so every first/last operator takes an explicit ordering. They
are aggregations (``max_by``/``min_by`` over a struct), not windows: the partial
aggregate runs before the shuffle, so a key holding a third of all rows costs one
buffer per map task rather than one oversized sort partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence, pick_by, pick) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    if others and all(isinstance(c, str) for c in order_by) and set(others) == set(order_by):
        # The order holds every column, so it is the row: nothing is carried twice through the shuffle.
        picked = pick(F.struct(*order_by))
    else:
        order = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order_by)])
        picked = pick_by(F.struct(*others), order)
    out = df.groupBy(*keys).agg(picked.alias("_row"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """The row with the greatest ``order_by`` values for each key; null keys form a group.

    ``order_by`` should be a total order within a key (add tie-breaking columns); struct
    comparison puts nulls lowest.
    """
    return _pick_per_key(df, keys, order_by, F.max_by, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """The row with the least ``order_by`` values for each key (nulls sort first)."""
    return _pick_per_key(df, keys, order_by, F.min_by, F.min)


def earliest_rows(df: DataFrame, key: str, moment: str) -> DataFrame:
    """The rows of each key's earliest ``moment``, ties included; no moment counts as the earliest.

    ``first_per_key`` sorts all rows of a task at full width. Where keys have many rows, this leaves it
    few to sort: it gathers just the moment of each key. These are broadcast, about 50 bytes a key.
    """
    at = F.when(F.count_if(F.col(moment).isNull()) == 0, F.min(moment))
    first = df.groupBy(F.col(key).alias("_key")).agg(at.alias("_at"))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(moment).eqNullSafe(F.col("_at"))
    return df.join(F.broadcast(first), same, "left_semi")


def drop_all_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove every copy of a row that occurs more than once; null equals null.

    With ``cols`` given, rows are copies when equal in those columns and all their
    columns are returned. Rows that occur once come back unchanged.
    """
    if cols is None:
        # Most rows differ, so counting before the shuffle would only fill memory with whole rows.
        counted = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        return counted.where("_copies = 1").drop("_copies")
    key_counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).where("_copies = 1")
    return df.join(key_counts.drop("_copies"), on=[df[c].eqNullSafe(key_counts[c]) for c in cols], how="left_semi")
