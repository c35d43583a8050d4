"""Finding benchmark passages in documents by a prefix-filtered join.

Benchmark items are cut into windows of words. A document holds a window only if it holds
each of its shingles (runs of a few words), so it is enough to look for one: the rarest in
the corpus. Where that shingle stands in a document tells where the window would start; a start
before the text or an end behind it is ruled out, and the rest is compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored
from cohortlens.llm.wording import PUNCTUATION, ascii_lower, shingle_key, shingles, split_words

#: Words of a shingle; shorter windows are one shingle.
SHINGLE = 5


def _windows(items: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """(item, window words) of every item that has words, without repeats."""
    words = items.select(
        F.col(id_col).cast("string").alias("item"), split_words(ascii_lower(F.col(text_col)), PUNCTUATION).alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return words.select("item", "words", F.explode(starts).alias("at")).select(
        "item", F.slice("words", F.col("at"), F.least(F.size("words"), F.lit(width))).alias("window")
    ).distinct()


def _blocks(table: DataFrame, column: str, rows: int) -> list[DataFrame]:
    """``table`` in parts of about ``rows`` rows, each small enough to send to every task."""
    n = -(-table.count() // rows)
    if n <= 1:
        return [F.broadcast(table)]
    return [F.broadcast(table.where(F.pmod(F.xxhash64(column), F.lit(n)) == k)) for k in range(n)]


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, width: int = 10, block_rows: int = 200_000,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """How many words of each document lie in a passage of a benchmark item.

    A passage is ``width`` consecutive words of an item, or a whole shorter item, found anywhere
    in a document. Returns the id, ``n_words``, ``n_hit`` and ``items`` (sorted ids, as strings,
    of the items with a passage there). Only benchmark windows are broadcast, ``block_rows`` at a
    time; a larger benchmark takes more passes over the documents.

    A null or empty text has no words and no hits; items without words match nothing; an item
    with a null id counts for ``n_hit`` but has no name to list. Rows equal in id and text give
    one row. Either table may be empty. Other columns are ignored.
    """
    found = stored(_windows(items, width, item_id_col, item_text_col), "benchmark-items")
    windows = stored(
        found.select("window").distinct().withColumn("window_id", F.monotonically_increasing_id()), "benchmark-windows"
    )
    widths = sorted(r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    texts = docs.select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("doc"),
        split_words(ascii_lower(F.col(text_col)), PUNCTUATION).alias("words"),
    )

    # Every shingle of every window, with the number of times the corpus has it.
    size = F.least(F.size("window"), F.lit(SHINGLE))
    parts = windows.select(
        "window_id", "window", F.explode(F.sequence(F.lit(1), F.size("window") - size + 1)).alias("offset")
    ).withColumn("key", shingle_key("window", F.col("offset"), size))
    in_corpus = shingles(texts, widths).select("key")
    counted = reduce(
        DataFrame.unionAll,
        [in_corpus.join(b, "key").groupBy("key").count() for b in _blocks(parts.select("key").distinct(), "key", block_rows)],
    )
    # A window with a shingle that no document has is nowhere; the others wait at their rarest.
    rarest = (
        parts.join(counted, "key", "left").groupBy("window_id", "window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "key")).alias("r"))
        .where("r.count > 0").select("window_id", "window", "r.offset", "r.key")
    )
    rarest = stored(rarest, "benchmark-prefixes")

    places = shingles(texts, widths, "doc")
    start = F.col("at") - F.col("offset") + 1
    same = (
        (places["key"] == F.col("prefix"))
        & (start >= 1)
        & (start + F.size("window") - 1 <= F.size("words"))
        & (F.slice("words", F.greatest(start, F.lit(1)), F.size("window")) == F.col("window"))
    )
    hits = [
        places.join(b, same, "left").where("window_id is not null or at = 1").select(
            "doc", F.size("words").alias("n_words"), "window_id", start.alias("start"), (start + F.size("window")).alias("end")
        )
        for b in _blocks(rarest.withColumnRenamed("key", "prefix"), "prefix", block_rows)
    ]
    hits = stored(reduce(DataFrame.unionAll, hits), "benchmark-hits")

    # Windows overlap: count only what lies behind the furthest end so far.
    earlier = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest(F.col("start"), F.coalesce(F.max("end").over(earlier), F.lit(0)))
    counts = hits.select("doc", "n_words", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("doc").agg(
        F.max("n_words").cast("long").alias("n_words"), F.coalesce(F.sum("fresh"), F.lit(0)).alias("n_hit")
    )
    named = (
        hits.where("window_id is not null").select("doc", "window_id").distinct()
        .join(windows, "window_id").join(found, "window").groupBy("doc")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return counts.join(named, "doc", "left").select(
        F.col("doc.id").alias(id_col), "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
