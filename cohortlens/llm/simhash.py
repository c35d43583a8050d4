"""Near-duplicate documents by SimHash, searched with BK-trees.

Every document gets a 64-bit fingerprint: bit i is set when more than half of its shingle
hashes have it set. Documents link when their fingerprints differ in few bits, and linked
documents form groups.

The search runs over distinct fingerprints. Cut into ``max_bits + 1`` blocks, two linked
fingerprints agree in one block at least, so each block value is one shard with a BK-tree of
its own. A shard that grows beyond ``shard_rows`` is split into slices, and each pair of slices
gets a tree, so no task holds more than two slices.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm import bktree
from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import small_batches, stored
from cohortlens.model.shipping import ship_by_value

#: Seed of the shingle hash.
SEED = 42

#: Row v: the bits of byte v, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = np.arange(8) * 256


def fingerprint(text: bytes | None, width: int, piece: int = 1 << 16) -> int:
    """SimHash of a UTF-8 text as an unsigned integer; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    total, ones = max(1, len(words) - width + 1), np.zeros(64, np.int64)
    for i in range(0, total, piece):
        part = words[i : i + piece + width - 1]
        runs = zip(*(part[k:] for k in range(width))) if len(words) >= width else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], dtype="<u8")
        seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(), minlength=2048)
        ones += (seen.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, ``print`` long) of every row."""

    def run(batches):
        for b in batches:
            values = np.fromiter((fingerprint(t, width) for t in b["text"]), np.uint64, len(b))
            yield pd.DataFrame({"id": b["id"], "print": values.view(np.int64)})

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("print", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInPandas(run, schema)


def _link_cells(radius: int, chunk: int = 1 << 18):
    """Links within each cell of a partition sorted by cell: one row per linked fingerprint."""

    def links(cells, prints):
        label = bktree.linked_sets(cells, prints, radius)
        own = label != np.arange(len(label))
        return pd.DataFrame({"a": prints[own].view(np.int64), "b": prints[label[own]].view(np.int64)})

    def run(batches):
        cells, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for b in batches:
            cells = np.r_[cells, b["cell"].to_numpy()]
            prints = np.r_[prints, b["print"].to_numpy().view(np.uint64)]
            if len(cells) >= chunk and cells[0] != cells[-1]:
                whole = int(np.flatnonzero(cells != cells[-1])[-1]) + 1  # the last cell may go on
                yield links(cells[:whole], prints[:whole])
                cells, prints = cells[whole:], prints[whole:]
        if len(cells):
            yield links(cells, prints)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int, shard_rows: int = 100_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``print`` values within ``max_bits`` bits.

    Fingerprints that are linked directly or by steps within a shard come as a star around
    one of them, so a dense group gives as many rows as it has members, not as it has pairs.
    """
    size = -(-64 // (max_bits + 1))
    blocks = [
        F.xxhash64(F.lit(k), F.shiftrightunsigned("print", k * size).bitwiseAND((1 << min(size, 64 - k * size)) - 1))
        for k in range(max_bits + 1)
    ]
    keyed = prints.select("print", F.explode(F.array(*blocks)).alias("shard"))
    large = (
        keyed.groupBy("shard").count().where(F.col("count") > shard_rows)
        .select("shard", F.ceil(F.col("count") / shard_rows).cast("int").alias("slices"))
    )
    slices, own = F.coalesce("slices", F.lit(1)), F.pmod(F.hash("print"), F.coalesce("slices", F.lit(1)))
    cells = (
        keyed.join(large, "shard", "left")
        .select("print", "shard", own.alias("own"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("other"))
        .select("print", F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )
    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(_link_cells(max_bits), "a long, b long")


def simhash_groups(
    docs: DataFrame, width: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints over ``width``-word shingles link at ``max_bits`` bits.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; shingle
    repeats count. Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group.

    Texts of fewer words are one shingle; a null, empty or blank text has fingerprint zero and
    links like any other. Null ids are never the smallest of a group unless it has no other;
    rows that repeat an id are kept. An empty table gives no rows. Other columns are ignored.
    """
    for m in (sys.modules[__name__], bktree):
        ship_by_value(m)
    with small_batches(docs.sparkSession):
        prints = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("print"), max_bits))
    rooted = distinct.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("print", "component_id"), "fingerprint-groups")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
    )
