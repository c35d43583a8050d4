"""How the wording of each source differs from that of the other sources of its language.

The corpus is factored into chunks, the pieces between white space: documents are reduced to
counts of their chunks, every distinct chunk is cut into terms once, and its terms take over the
counts. A chunk that only one or two documents have also carries their row numbers, so the documents
of a term can be told apart without a row for each document and term.

Shares are whole numbers, in parts of a thousand millions, so results are exact and don't depend on
the order of addition.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored
from cohortlens.llm.wording import ascii_lower
from cohortlens.model.shipping import ship_by_value

#: Letters of ASCII, and all characters beyond it.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: Shares are counted in parts of this.
WHOLE = 1_000_000_000

#: Rows of counts that a task holds before it hands them on.
_HELD = 150_000

_GROUP = ["chunk", "place"]


def _merged(tables: list[pa.Table]) -> pa.Table:
    """Counts of the same chunk and place added up."""
    ways = [("n", "sum"), ("docs", "sum"), ("first", "min"), ("last", "max")]
    found = pa.concat_tables(tables).group_by(_GROUP, use_threads=False).aggregate(ways)
    return found.select(_GROUP + ["_".join(w) for w in ways]).rename_columns(_GROUP + [c for c, _ in ways])


def _rows(counts: pa.Table):
    """Batches to hand on. A chunk of one document has no ``last``, which takes less room in a shuffle."""
    last = pc.if_else(pc.equal(counts["docs"], 1), pa.scalar(None, pa.int64()), counts["last"])
    return counts.set_column(counts.column_names.index("last"), "last", last).to_batches(max_chunksize=100_000)


def _count_chunks(batches):
    """Counts of each chunk in each place: occurrences, documents, first and last document."""
    held, n = [], 0
    for b in batches:
        b = b.take(pc.sort_indices(b["place"]))  # texts of one place together, so their counts are handed on once
        for at in range(0, b.num_rows, 500):
            docs = b.slice(at, 500)
            parts = pc.ascii_split_whitespace(docs["text"])
            words = pa.table({"at": pc.list_parent_indices(parts), "chunk": pc.list_flatten(parts)})
            words = words.filter(pc.not_equal(words["chunk"], ""))
            in_texts = words.group_by(["at", "chunk"], use_threads=False).aggregate([([], "count_all")])
            row = docs["row"].take(in_texts["at"].combine_chunks())
            found = pa.table({
                "chunk": in_texts["chunk"], "place": docs["place"].take(in_texts["at"].combine_chunks()),
                "n": in_texts["count_all"], "docs": pa.repeat(1, len(row)), "first": row, "last": row,
            })
            held.append(_merged([found]))
            n += len(held[-1])
            if n > 2 * _HELD:
                held = [_merged(held)]
                n = len(held[0])
                if n > _HELD:
                    yield from _rows(held.pop())
                    n = 0
    if held:
        yield from _rows(_merged(held))


def chunk_counts(docs: DataFrame) -> DataFrame:
    """One row for each distinct ``chunk``, with ``used``: its counts in each place.

    ``docs`` have ``place`` (the number of their language and source), ``text`` and a ``row`` number, none of them null. The counts are
    ``n`` (occurrences), ``docs`` (documents) and the ``first`` and ``last`` of their row numbers.
    """
    ship_by_value(sys.modules[__name__])
    counted = docs.select("place", "text", "row").mapInArrow(
        _count_chunks, "chunk string, place int, n long, docs long, first long, last long"
    )
    # Dealt out by chunk alone, so both steps of grouping find their rows in place.
    in_groups = counted.repartition("chunk").groupBy(*_GROUP).agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("first").alias("first"), F.max(F.coalesce("last", "first")).alias("last")
    )
    return in_groups.groupBy("chunk").agg(F.collect_list(F.struct("place", "n", "docs", "first", "last")).alias("used"))


def term_counts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(``lang``, ``term``, ``used``): each kept term with its sources and how often it occurs there.

    Terms are runs of letters, with A-Z in lower case. A language keeps those in at least three of
    its documents. ``docs`` are as for ``chunk_counts``; ``places`` has the ``lang`` and ``source`` of each.
    """
    found = F.regexp_extract_all(ascii_lower(F.col("chunk")), F.lit(TERM), F.lit(0))
    occurring = chunk_counts(docs).select("used", F.explode(found).alias("term")).select("term", F.inline("used"))

    # A term has three documents in a source if one of its chunks has. Otherwise its chunks have one or two
    # documents each, which ``first`` and ``last`` name. All of these are the least or the greatest one
    # exactly if (number - least) * (greatest - number) adds up to 0 over all of them.
    number = {c: F.when(F.col("docs") < 3, F.col(c)).cast("decimal(19,0)") for c in ("first", "last")}
    # Dealt out by term alone: chunks that share one are few, and both steps of grouping find their rows in place.
    by_place = occurring.repartition("term").groupBy("place", "term").agg(
        F.sum("n").alias("n"), F.max("docs").alias("docs"), F.count("*").alias("chunks"),
        F.min("first").cast("decimal(19,0)").alias("least"), F.max("last").cast("decimal(19,0)").alias("greatest"),
        F.sum(number["first"] + number["last"]).alias("total"),
        F.sum(number["first"] * number["first"] + number["last"] * number["last"]).alias("squares"),
    )
    others = F.expr("(least + greatest) * total - squares - 2 * chunks * least * greatest > 0")
    documents = F.when((F.col("docs") >= 3) | others, 3).when(F.col("least") < F.col("greatest"), 2).otherwise(1)
    in_lang = by_place.join(F.broadcast(places), "place").groupBy("lang", "term").agg(F.sum(documents).alias("documents"), F.collect_list(F.struct("source", "n")).alias("used"))
    return in_lang.where("documents >= 3").select("lang", "term", "used")


def _share(n: str, total: str) -> Column:
    """``n`` + 1 in parts of ``total``, rounded down, plus 1. Decimals keep large counts exact."""
    return F.expr(f"1 + {WHOLE}BD * ({n} + 1) div {total}")


def _distance(p: str, q: str) -> str:
    """How far share ``p`` lies from share ``q``, relative to it."""
    return f"({p} - {q}) * ({p} - {q}) div {q}"


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """As ``_share``, in steps that stay exact for totals up to 10^15."""
    whole, rest = np.divmod(n + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


def _pair_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``item``, ``value``): distance of each source from each other one, over all terms.

    Every task adds up a table of all pairs of sources for each language, of the size of the result.
    """
    sizes: dict[str, dict[str, int]] = {}
    for lang, source, size in sorted(groups.selectExpr("lang", "source", "greatest(total + terms, 1)").collect()):
        sizes.setdefault(lang, {})[source] = size
    shared = groups.sparkSession.sparkContext.broadcast(sizes)

    def add_up(batches):
        sizes, sums = shared.value, {}
        for b in batches:
            for lang, used in b.groupby("lang")["used"]:
                number = {source: i for i, source in enumerate(sizes[lang])}
                total = np.array(list(sizes[lang].values()))
                distances = sums.setdefault(lang, np.zeros((len(total), len(total)), np.int64))
                for at in range(0, len(used), 1000):
                    part = used.iloc[at : at + 1000]
                    n = np.zeros((len(part), len(total)), np.int64)
                    for row, sources in zip(n, part):
                        for u in sources:
                            row[number[u["source"]]] = u["n"]
                    p = shares(n, total)
                    for i, own in enumerate(p.T):
                        distances[i] += ((own[:, None] - p) ** 2 // p).sum(0)
        for lang, distances in sums.items():
            names = list(sizes[lang])
            for source, values in zip(names, distances):
                yield pd.DataFrame({"lang": lang, "source": source, "item": names, "value": values})

    added = counts.select("lang", "used").mapInPandas(add_up, "lang string, source string, item string, value long")
    # Languages without a kept term have their pairs too.
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").withColumn("value", F.lit(0).cast("long"))
    return added.unionByName(pairs).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, top: int = 200, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """What sets each source apart from the others of its language, and how far it is from each.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, greatest value
    first, then by item). Part ``pair``: ``item`` is another source, ``value`` the distance to it over all
    kept terms. Part ``term``: ``item`` is one of the ``top`` terms that the source has more of than the
    language as a whole, ``value`` its distance from the share there.

    Null texts, languages and sources count as empty ones. A source without kept terms still has its
    pairs. Every row is a document, also where rows are equal. An empty table gives no rows. Other
    columns are ignored.
    """
    names = {"lang": lang_col, "source": source_col, "text": text_col}
    plain = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for n, c in names.items()], F.monotonically_increasing_id().alias("row"))
    # One row for each source. Its number stands for it in the counts.
    found = sorted(plain.select("lang", "source").distinct().collect())
    places = docs.sparkSession.createDataFrame([(i, *p) for i, p in enumerate(found)], "place int, lang string, source string")
    counts = stored(term_counts(plain.join(F.broadcast(places), ["lang", "source"]), places), "kept-terms")
    in_sources = counts.select("lang", "term", F.aggregate("used", F.lit(0).cast("long"), lambda a, u: a + u["n"]).alias("lang_n"), F.inline("used"))
    sizes = counts.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = in_sources.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = places.drop("place").join(sizes, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    in_lang = F.sum("total").over(Window.partitionBy("lang"))
    groups = stored(groups.withColumn("lang_total", in_lang), "source-sizes")  # one row for each source

    pairs = _pair_distances(counts, groups)
    terms = in_sources.join(groups, ["lang", "source"]).withColumns(
        {"share": _share("n", "(total + terms)"), "usual": _share("lang_n", "(lang_total + terms)")}
    ).where("share > usual").selectExpr("lang", "source", "term AS item", f"{_distance('share', 'usual')} AS value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = "lang", "source", "part", "item", "value", "rank"
    return pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(*columns).unionByName(
        terms.withColumn("rank", rank).where(F.col("rank") <= top).withColumn("part", F.lit("term")).select(*columns)
    )
