"""Packing pieces of text into as few fixed-size sequences as possible.

Pieces of one length are interchangeable, so the whole corpus is described by how many
pieces there are of each length: at most ``capacity`` numbers, however large it is. From these
a plan is made of bin patterns (the lengths that fill a bin) with the number of bins of each.
The plan starts with best fit and is improved by local search: pieces move between underfull
bins, or are exchanged one for one, two for one or one for two, always so that the sum of
squared fills grows, which drains the emptiest bins until they are gone. An exchange applies
to all bins of a pattern at once. Tasks then hand the n-th piece of a length the n-th place of
that length in the plan.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.storage import Workspace, small_batches, stored
from cohortlens.model.shipping import ship_by_value


def best_fit(counts: dict[int, int], capacity: int) -> Counter:
    """Bins as {pattern: number}: longest pieces first, each into the tightest gap that holds it."""
    open_bins: dict[int, Counter] = {}  # by gap
    gaps: list[int] = []

    def add(pattern: tuple, n: int) -> None:
        gap = capacity - sum(pattern)
        if gap not in open_bins:
            open_bins[gap] = Counter()
            insort(gaps, gap)
        open_bins[gap][pattern] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            i = bisect_left(gaps, length)
            if i == len(gaps):
                per_bin = min(left, capacity // length)
                add((length,) * per_bin, left // per_bin)
                left %= per_bin
                continue
            bins = open_bins[gaps[i]]
            pattern, n = next(iter(bins.items()))
            put = min(left, (capacity - sum(pattern)) // length)  # several may fit into one bin
            used = min(n, left // put)
            bins[pattern] -= used
            if not bins[pattern]:
                del bins[pattern]
            if not bins:
                del open_bins[gaps.pop(i)]
            add(pattern + (length,) * put, used)
            left -= put * used
    return sum(open_bins.values(), Counter())


def _parts(pattern: tuple) -> set[tuple]:
    """What an exchange can take out of a bin: nothing, one piece or two."""
    return {(), *((x,) for x in pattern), *combinations(sorted(pattern), 2)}


def _without(pattern: tuple, part: tuple) -> tuple:
    left = list(pattern)
    for x in part:
        left.remove(x)
    return tuple(left)


def improve(bins: Counter, capacity: int, steps: int = 20_000) -> Counter:
    """Drain the emptiest bins by exchanges with other underfull bins.

    Ends when the free room of all bins together is less than one bin (no plan has fewer), when
    no exchange helps, or after ``steps`` exchanges.
    """
    bins = Counter(bins)
    known: list[tuple[tuple, tuple]] = []  # (pattern, part) of each row of the table below
    table = np.zeros((0, 4), np.int64)  # fill, size of the part, pieces in it, index of the pattern
    seen: dict[tuple, int] = {}

    def learn(patterns) -> None:
        nonlocal table
        rows = []
        for p in patterns:
            if p not in seen and 0 < sum(p) < capacity:
                seen[p] = len(seen)
                for part in _parts(p):
                    known.append((p, part))
                    rows.append((sum(p), sum(part), len(part), seen[p]))
        if rows:
            table = np.concatenate([table, np.array(rows, np.int64)])

    learn(bins)
    room = sum(n * (capacity - sum(p)) for p, n in bins.items())
    stuck: set[tuple] = set()
    for _ in range(steps):
        if room < capacity:
            break
        victim = min((p for p in bins if p not in stuck and sum(p) < capacity), key=lambda p: (sum(p), p), default=None)
        if victim is None:
            break
        alive = np.zeros(len(seen), bool)
        alive[[i for p, i in seen.items() if bins.get(p, 0) > (p == victim)]] = True
        fill, size, pieces, index = table.T
        best = (0, None, None)
        for part in _parts(victim) - {()}:
            moved = sum(part) - size
            fits = alive[index] & (moved > 0) & (moved <= capacity - fill) & (pieces + len(part) <= 3)
            gain = np.where(fits, moved * (fill - sum(victim) + moved), 0)
            if len(gain) and gain.max() > best[0]:
                best = (int(gain.max()), part, known[int(gain.argmax())])
        if best[1] is None:
            stuck.add(victim)
            continue
        _, given, (other, taken) = best
        n = bins[victim] // 2 if other == victim else min(bins[victim], bins[other])
        for old in (victim, other):
            bins[old] -= n
        new = tuple(sorted(_without(victim, given) + taken)), tuple(sorted(_without(other, taken) + given))
        for p in new:
            if p:
                bins[p] += n
            else:
                room -= n * capacity
        bins = +bins
        learn(new)
    return bins


def _places(bins: Counter) -> tuple[np.ndarray, ...]:
    """The plan by length, as equal-long arrays sorted by (length, first rank).

    A row says: from the ``first`` piece of this ``length`` on, pieces go to bins ``bin``,
    ``bin + 1``, ... at ``offset``.
    """
    rows, base, ranks = [], 0, Counter()
    for pattern, n in sorted(bins.items()):
        offset = 0
        for length in pattern:
            rows.append((length, ranks[length], base, offset))
            ranks[length] += n
            offset += length
        base += n
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    Rows of a sequence follow each other without gaps and take ``capacity`` at most together.
    Every length must be from 1 to ``capacity``; anything else, null included, is an error.
    Equal rows are packed one by one. An empty table stays empty.
    """
    ship_by_value(sys.modules[__name__])
    width = capacity + 1

    def number(batches):
        """Count the pieces of each length through one partition."""
        part, seen = TaskContext.get().partitionId(), np.zeros(width, np.int64)
        for b in batches:
            length = b[length_col]
            if not length.between(1, capacity).all():
                raise ValueError(f"lengths must be from 1 to {capacity}")
            b["_part"] = part
            b["_nth"] = seen[length] + b.groupby(length_col).cumcount().to_numpy()
            seen += np.bincount(length, minlength=width)
            yield b

    extra = [T.StructField("_part", T.IntegerType()), T.StructField("_nth", T.LongType())]
    with Workspace() as work:
        # Written first, so that no task needs a worker that cuts texts and another that numbers the pieces.
        with small_batches(pieces.sparkSession):
            cut = work.stored(pieces, "cut-pieces")
        table = stored(cut.mapInPandas(number, T.StructType(pieces.schema.fields + extra)), "pieces")
    counts = table.groupBy("_part", F.col(length_col).alias("_length")).count()
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(
        counts.select("_part", "_length", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")),
        "piece-counts",
    )
    lengths = dict(before.groupBy("_length").agg(F.sum("count")).collect())
    length, first, bin_, offset = _places(improve(best_fit(lengths, capacity), capacity))
    # One sorted key for (length, rank): lengths are spaced by more than any rank.
    space = max(lengths.values(), default=0) + 1
    plan = table.sparkSession.sparkContext.broadcast((length.astype(object) * space + first, first, bin_, offset))

    def place(batches):
        keys, first, bin_, offset = plan.value
        keys = keys.astype(np.int64)
        for b in batches:
            rank = (b["_nth"] + b["_before"]).to_numpy()
            at = np.searchsorted(keys, b[length_col].to_numpy() * space + rank, side="right") - 1
            b["sequence_id"], b["offset"] = bin_[at] + rank - first[at], offset[at]
            yield b[names]

    schema = T.StructType(
        pieces.schema.fields + [T.StructField(c, T.LongType()) for c in ("sequence_id", "offset")]
    )
    names = schema.names
    joined = table.join(before.drop("count"), (F.col(length_col) == F.col("_length")) & (table["_part"] == before["_part"]))
    return joined.drop(before["_part"]).drop("_length").mapInPandas(place, schema)
