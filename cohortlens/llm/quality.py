"""Quality rules: plain text statistics, and a likelihood ratio against trusted text.

Words and word pairs are hashed into a fixed number of buckets. How much more often trusted
text uses a bucket than the corpus at large gives each bucket a weight, and the mean weight of a
document says how much its wording resembles trusted text, whatever its length.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.wording import let, shingle_key, shingles, split_words

#: Words in a window that counts as repeated when a text has it twice.
REPEAT = 8


def _hashed_words(text_col: str) -> Column:
    return F.transform(split_words(F.col(text_col)), lambda w: F.xxhash64(w))


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(key, F.lit(buckets)).cast("int")


def likelihood_ratio(trusted: DataFrame, corpus: DataFrame, buckets: int = 1 << 14, text_col: str = "text") -> list[float]:
    """Weight of each bucket: the log of its share in ``trusted`` over its share in ``corpus``.

    Counts cover every word of both tables; the driver gets one number for each bucket. Rows
    without words add nothing; an empty table counts as even use of all buckets.
    """

    def shares(texts: DataFrame) -> list[float]:
        words = texts.select(_hashed_words(text_col).alias("words")).where(F.size("words") > 0)
        counts = dict(shingles(words, [1, 2]).groupBy(_bucket(F.col("key"), buckets)).count().collect())
        total = sum(counts.values()) + buckets
        return [math.log((counts.get(k, 0) + 1) / total) for k in range(buckets)]

    return [round(a - b, 6) for a, b in zip(shares(trusted), shares(corpus))]


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in ``hashes``."""

    def covered(ranked: Column) -> Column:
        twice = F.filter(
            ranked, lambda w, i: F.coalesce(F.get(ranked, i - 1)["h"] == w["h"], F.lit(False))
            | F.coalesce(F.get(ranked, i + 1)["h"] == w["h"], F.lit(False)),
        )
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda w: w["at"])), none,
            lambda a, at: F.struct((a["n"] + at + REPEAT - F.greatest(at, a["end"])).alias("n"), (at + REPEAT).alias("end")),
        )["n"]

    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ranked, covered))


def assess(
    docs: DataFrame, weights: list[float], least: float, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Judge every whole text; one row for each input row, in one pass without a shuffle.

    Returns the id and ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines`` (lines equal to
    an earlier one); ``n_repeat_words`` (words in windows found twice); ``base_failed`` (under
    20 words, or over 30 % of them repeated); ``ratio``, the mean of ``weights`` over words and
    word pairs; and ``kept``: the base rules pass and the ratio is ``least`` or more.

    A null, empty or blank text has zero counts, a null ratio, and fails. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        F.col(id_col),
        _hashed_words(text_col).alias("words"),
        F.length(F.array_join(split_words(F.col(text_col)), "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    n = F.size("words")
    windows = F.transform(F.sequence(F.lit(1), n - REPEAT + 1), lambda i: shingle_key("words", i, REPEAT))
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")

    def weight(at: Column, width: int) -> Column:
        return F.get(table, _bucket(shingle_key("words", at, width), len(weights)))

    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0.0), lambda a, i: a + weight(i, 1) + weight(i, 2))
    judged = counted.select(
        id_col,
        n.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.when(n > REPEAT, let(windows, _repeated_words)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.when(n > 0, total / (2 * n)).alias("ratio"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= least))


#: Ratios that agree when multiplied by this and rounded down are counted together.
CELLS = 10_000


def least_ratio(labelled: DataFrame, weights: list[float], text_col: str = "text") -> float:
    """The ratio that best parts texts of ``quality`` 1 from those of 0, for ``assess``.

    The share of good texts below it plus the share of bad ones not below it is smallest; it lies
    midway between the two ratios beside it. All texts that pass the base rules count. The driver
    gets their number for each range of 1 / ``CELLS``, so what it gets is bounded by the range of
    ``weights``. Without texts of both kinds nothing tells them apart, so all pass.
    """
    judged = assess(labelled, weights, -math.inf, "quality", text_col)
    ratio = F.when(F.col("kept"), F.col("ratio"))  # not a filter, which would compute the statistics once more
    cells = judged.groupBy(F.floor(ratio * CELLS).alias("cell")).agg(
        F.min(ratio).alias("low"), F.max(ratio).alias("high"),
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"),
    ).collect()
    cells = sorted((c for c in cells if c.cell is not None and c.good + c.bad), key=lambda c: c.cell)
    n_good, n_bad = sum(c.good for c in cells), sum(c.bad for c in cells)
    if not n_good or not n_bad:
        return -math.inf
    best, least, below_good, below_bad = math.inf, -math.inf, 0, 0
    for before, c in zip([None, *cells], cells):
        wrong = below_good / n_good + 1 - below_bad / n_bad
        if wrong < best:
            best, least = wrong, c.low if before is None else (before.high + c.low) / 2
        below_good, below_bad = below_good + c.good, below_bad + c.bad
    return least
