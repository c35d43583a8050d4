"""Contiguous shards of near-equal bytes.

Documents are ordered by id. Each partition of that order reports its row count and byte
total; the running sums of those totals place every document on one global byte axis, which
is cut at equal distances. Only two numbers per partition and one per shard reach the driver,
and the texts themselves are never moved: just ids, sizes and checksums are sorted.
"""

from __future__ import annotations

import sys
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.model.shipping import ship_by_value
from cohortlens.session import ensure_checkpointing

#: Bytes that a stored document takes besides its text.
ROW_BYTES = 16


def _placer(before: dict[int, tuple[int, int]], cuts: np.ndarray):
    """A function that adds each row's global position and shard to batches of one partition.

    ``before``: rows and bytes ahead of each partition. ``cuts``: twice the byte positions at
    which shards end; a document belongs to the shard that holds its middle byte.
    """

    def place(batches):
        rows = at = None
        for b in batches:
            if b.empty:
                continue
            if rows is None:
                rows, at = before[int(b["part"].iloc[0])]
            size = b["size"].to_numpy()
            end = at + np.cumsum(size)
            b["shard"] = np.searchsorted(cuts, 2 * end - size, side="right").astype("int32")
            b["position"] = rows + np.arange(len(b), dtype="int64")
            rows, at = rows + len(b), int(end[-1])
            yield b.drop(columns="part")

    return place


def byte_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row of ``docs`` to one of ``n_shards`` contiguous shards of near-equal bytes.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes plus ``ROW_BYTES``),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps).
    A shard differs from the equal share by less than the largest document.

    A null text has no bytes and the checksum of an empty text. Rows with a null id come
    first. Rows that repeat an id, or are equal in everything, are placed one by one. With
    fewer documents than shards some shards stay empty; an empty table gives no rows. Other
    columns are ignored.
    """
    ship_by_value(sys.modules[__name__])
    ensure_checkpointing(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    sized = docs.select(
        F.col(id_col),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("tie"),  # lets many rows of one id be split
    )
    # The stored copy fixes which rows form a partition, for all passes that follow.
    order = [F.col(id_col).asc_nulls_first(), "tie"]
    table = (
        sized.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(id_col, "size", "text_crc32", F.spark_partition_id().alias("part"))
    )
    table = table.checkpoint()
    totals = sorted(table.groupBy("part").agg(F.count("*"), F.sum("size")).collect())
    rows = accumulate((r[1] for r in totals), initial=0)
    ends = list(accumulate((r[2] for r in totals), initial=0))
    before = {r[0]: (n, b) for r, n, b in zip(totals, rows, ends)}
    cuts = np.array([2 * ends[-1] * k // n_shards for k in range(1, n_shards)], dtype="int64")
    schema = T.StructType(
        [f for f in table.schema.fields if f.name != "part"]
        + [T.StructField("shard", T.IntegerType()), T.StructField("position", T.LongType())]
    )
    placed = table.mapInPandas(_placer(before, cuts), schema)
    firsts = dict(placed.groupBy("shard").agg(F.min("position")).collect())
    first = F.element_at(F.array(*[F.lit(firsts.get(k, 0)).cast("long") for k in range(n_shards)]), F.col("shard") + 1)
    return placed.select(id_col, "size", "text_crc32", "shard", (F.col("position") - first).alias("slot"))


def write_shards(docs: DataFrame, n_shards: int, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as Parquet folders ``shard=K``, each in id order. Ids must be unique."""
    plan = byte_shards(docs, n_shards, id_col, text_col).select(F.col(id_col).alias("_id"), "shard", "slot")
    docs.join(plan, F.col(id_col).eqNullSafe(F.col("_id"))).repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).drop("_id", "slot").write.partitionBy("shard").parquet(path)
