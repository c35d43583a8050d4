"""Removing passages that an earlier document, or an earlier place of the same one, has too.

Every window of words belongs to the shard of its rarest-looking word run, the one with the
smallest hash. Equal windows therefore meet in one shard, and neighbouring windows mostly share
one, so a document falls into few stretches. Shards with one stretch hold nothing repeated and
are left out at once. Copies of a stretch are reduced to the first of them before any words are
read. What remains is the reference text of a shard: its stretches are streamed through a suffix
automaton of the earlier ones, and matches as long as a window are repeated passages.
"""

from __future__ import annotations

import sys
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm import automaton
from cohortlens.llm.storage import stored
from cohortlens.model.shipping import ship_by_value

#: Words of the runs whose hash chooses a shard.
RUN = 6

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


class Hashes:
    """Hashes of any run of words of one text, alike wherever the run stands."""

    def __init__(self, words: list[bytes]):
        each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self._sums = np.r_[np.uint64(0), np.cumsum(each * _powers(_INVERSE, len(words))[:-1], dtype=np.uint64)]
        self._shift = _powers(_ODD, len(words))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self._sums[end] - self._sums[start]) * self._shift[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def stretches(words: list[bytes], width: int):
    """(shard, content hash, first word, number of windows) of each stretch of windows."""
    n = len(words) - width + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 4
    hashes = Hashes(words)
    at = np.arange(len(words) - RUN + 1)
    runs = hashes.of(at, at + RUN)
    least = np.lib.stride_tricks.sliding_window_view(runs, width - RUN + 1).argmin(1) + np.arange(n)
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    count = np.diff(np.r_[start, n])
    content = hashes.of(start, start + count + width - 1)
    return runs[least[start]].view(np.int64), content.view(np.int64), start, count


def _cut(width: int):
    def run(batches):
        for b in batches:
            found = [stretches(t.split() if t else [], width) for t in b["text"]]
            if found:
                shard, content, start, windows = (np.concatenate(x) for x in zip(*found))
                row = b[["id", "twin"]].loc[b.index.repeat([len(f[0]) for f in found])].reset_index(drop=True)
                yield row.assign(shard=shard, content=content, start=start, windows=windows)

    return run


def _read(width: int, hot: int):
    """Words of the wanted stretches; those of very large shards window by window."""

    def run(batches):
        for b in batches:
            rows = []
            for *key, text, wanted in zip(b["id"], b["twin"], b["text"], b["wanted"]):
                words = text.split()
                hashes = Hashes(words)
                for w in wanted:
                    first, n = w["start"], w["windows"]
                    if w["members"] <= hot:
                        each = hashes.of(np.arange(first, first + n + width - 1), np.arange(first + 1, first + n + width))
                        rows.append((w["shard"], *key, first, each.view(np.int64)))
                    else:
                        at = np.arange(first, first + n)
                        rows += [(s, *key, i, None) for i, s in zip(at, hashes.of(at, at + width).view(np.int64))]
            yield pd.DataFrame(rows, columns=["shard", "id", "twin", "start", "words"])

    return run


def _match(width: int):
    """Spans of each shard's stretches that an earlier stretch has; the input is sorted."""

    def rows(batches):
        for b in batches:
            yield from zip(b["shard"], b["id"], b["twin"], b["start"], b["words"])

    def run(batches):
        found = []
        for _, members in groupby(rows(batches), key=lambda r: r[0]):
            known, last = automaton.SuffixAutomaton(), None
            for _, *key, start, words in members:
                if (key, start) == last:  # of a row that is there twice
                    continue
                last = key, start
                words = words.tolist()
                found += [(*key, start + i + 1 - width, start + i + 1) for i, n in enumerate(known.matches(words)) if n >= width]
                known.add(words)
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=["id", "twin", "start", "end"])
                found = []
        yield pd.DataFrame(found, columns=["id", "twin", "start", "end"])

    return run


def _remove(batches):
    for b in batches:
        rows = []
        for key, text, spans in zip(b["id"], b["text"], b["spans"]):
            words = text.split() if text else []
            keep = np.ones(len(words), bool)
            for s in spans if spans is not None else ():
                keep[s["start"] : s["end"]] = False
            kept = b" ".join(w for w, k in zip(words, keep) if k)
            rows.append((key, len(words), len(words) - int(keep.sum()), kept.decode("utf-8", "replace")))
        yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(
    docs: DataFrame, width: int = 20, hot_shard: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word in a window of ``width`` words that also starts earlier in the corpus.

    Earlier means a smaller id, or the same document further to the front; windows are judged on
    the input. Returns the id, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined
    by one blank. ``width`` must be more than RUN.

    Texts of fewer words, null and empty ones included, lose nothing. Different texts that share an
    id are told apart by ``twin``, a hash of the text. Rows with equal id and text are read as one
    place, so what repeats between them stays. A row with a null id is returned unchanged. An empty table gives no rows. Other columns are ignored.

    A shard of over ``hot_shard`` different stretches, as around a passage that very many documents
    share, is split further, into one shard for each window.
    """
    for m in (sys.modules[__name__], automaton):
        ship_by_value(m)
    kind = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("twin"), F.col(text_col).cast("binary").alias("text"))

    def schema(ddl: str) -> T.StructType:
        return T.StructType([T.StructField("id", kind), *T.StructType.fromDDL(ddl).fields])

    cut = texts.where("id is not null").mapInPandas(
        _cut(width), schema("twin long, shard long, content long, start int, windows int")
    )
    shared = cut.groupBy("shard").count().where("count > 1").select("shard")
    repeated = stored(cut.join(shared, "shard", "left_semi"), "repeated-stretches")

    place = F.struct("id", "twin", "start").alias("place")
    firsts = stored(
        repeated.groupBy("shard", "content", "windows").agg(F.min(place).alias("first"), F.count("*").alias("copies")),
        "first-stretches",
    )
    end = (F.col("start") + F.col("windows") + width - 1).alias("end")
    copies = (
        repeated.join(firsts.where("copies > 1"), ["shard", "content", "windows"])
        .where(F.struct("id", "twin", "start") != F.col("first")).select("id", "twin", "start", end)
    )

    members = firsts.groupBy("shard").agg(F.count("*").alias("members")).where("members > 1")
    wanted = firsts.join(members, "shard").select(
        "first.id", "first.twin", F.struct("shard", "first.start", "windows", "members").alias("wanted")
    )
    wanted = wanted.groupBy("id", "twin").agg(F.collect_list("wanted").alias("wanted"))
    reference = stored(
        texts.join(wanted, ["id", "twin"]).mapInPandas(_read(width, hot_shard), schema("twin long, shard long, start int, words array<long>")),
        "reference-stretches",
    )
    matched = (
        reference.where("words is not null").repartition("shard").sortWithinPartitions("shard", "id", "twin", "start")
        .mapInPandas(_match(width), schema("twin long, start int, end int"))
    )
    single = reference.where("words is null")
    first = single.groupBy("shard").agg(F.min(place).alias("first"))
    split = single.join(first, "shard").where(F.struct("id", "twin", "start") != F.col("first")).select(
        "id", "twin", "start", (F.col("start") + width).alias("end")
    )

    spans = copies.unionByName(matched).unionByName(split)
    spans = spans.groupBy("id", "twin").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return (
        texts.join(spans, ["id", "twin"], "left")
        .mapInPandas(_remove, schema("n_words long, n_removed long, kept string"))
        .withColumnRenamed("id", id_col)
    )
