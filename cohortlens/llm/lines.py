"""Removing lines that repeat an earlier line, word for word or with one word changed.

Lines are compared as word sequences. Equal lines meet on a hash of their words. For lines one
edit apart, each line emits its deletion neighbourhood: hashes of itself and of what is left
without its first, second, ... word. Lines that differ by one inserted, deleted or replaced word
have one of these hashes in common, whatever their length, so a group of similar lines gives rows
in proportion to its members and never all pairs.

An edit leaves the first or the second half of a line as it was. Only lines that share a half with
another line have neighbours, so only these emit anything. Their words are read from the texts
again. Filters of fixed size pick the rows that a join needs, so that the others are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import Workspace, stored
from cohortlens.llm.wording import PUNCTUATION, let

#: Rows of 64 bits in each filter, which is broadcast.
_FILTER_ROWS = 2**19


#: What separates words, line ends aside.
_GAP = PUNCTUATION.replace(r"\x00-\x2F", r"\x00-\x09\x0B-\x2F")


def _plain(text: Column) -> Column:
    """``text`` in lower case, with one space for all that separates words of a line."""
    return F.regexp_replace(F.lower(text), _GAP, " ")


def _with_halves(lines: DataFrame, near_words: int) -> DataFrame:
    """``lines`` with ``halves``: hashes of the start and the end of ``plain``, each about half of it.

    Lines of nearly the same length must take equally many words. So the number is rounded down
    to three binary digits, and where one word less gives another number, both are taken.
    Lines of fewer than ``near_words`` words have none.
    """
    spaces = F.octet_length("plain") - F.octet_length(F.replace(F.col("plain"), F.lit(" "), F.lit("")))
    lines = lines.withColumn("n", spaces + 1)
    for name, k in (("k1", F.floor(F.col("n") / 2)), ("k2", F.floor((F.col("n") - 1) / 2))):
        step = F.call_function("shiftleft", F.lit(1), F.greatest(F.length(F.bin(k)) - 3, F.lit(0)))
        lines = lines.withColumn(name, (k - k % step).cast("int"))

    def part(k: Column) -> Column:
        return F.xxhash64(F.signum(k), F.call_function("substring_index", F.col("plain"), F.lit(" "), k))

    parts = F.array_distinct(F.array(*[part(k) for name in ("k1", "k2") for k in (F.col(name), -F.col(name))]))
    return lines.withColumn("halves", F.when(F.col("n") >= near_words, parts)).drop("n", "k1", "k2")


def _marked(rows: DataFrame, wanted: DataFrame, *on: str) -> DataFrame:
    """``rows`` with ``_marked``: true where the columns ``on`` occur in ``wanted``, and for a few others.

    ``wanted`` becomes a broadcast filter of at most ``_FILTER_ROWS`` rows, so no row moves. An exact
    join of the marked rows has to follow; the fuller the filter, the more rows that join reads.
    """
    spot = F.xxhash64(*on)
    row, bit = F.pmod(spot, F.lit(_FILTER_ROWS)).alias("_row"), F.shiftrightunsigned(spot, 58).cast("int")
    filled = wanted.groupBy(row).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    found = rows.withColumn("_row", row).join(F.broadcast(filled), "_row", "left")
    return found.withColumn("_marked", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_row", "_bits")


def among(rows: DataFrame, wanted: DataFrame, *on: str) -> DataFrame:
    """The marked ``rows``: all whose columns ``on`` occur in ``wanted``, and a few others."""
    return _marked(rows, wanted, *on).where("_marked").drop("_marked")


def _turned(value: Column, by: Column, bits: int) -> Column:
    """The low ``bits`` bits of ``value``, rotated to the left."""
    whole, by = F.lit(2**bits - 1), F.pmod(by, F.lit(bits)).cast("int")
    value = value.bitwiseAND(whole)
    high = F.call_function("shiftleft", value, by).bitwiseAND(whole)
    return high.bitwiseOR(F.call_function("shiftrightunsigned", value, F.lit(bits) - by))


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """(``place``, ``at``, ``variant``) of every line without each of its words, and as it is (``at`` -1).

    A sequence is known by the XOR of its words' hashes, each rotated by the word's position. So
    taking a word out rotates all later ones back by one, and running sums give every variant in
    one pass over the line. Rotations of 61 and 63 bits together repeat only after 3843 words.
    """
    closed = F.concat("words", F.array(F.lit(None).cast("string")))  # taking the last, null word leaves all
    words = lines.repartition("id", "line").select("id", "line", F.size("words").alias("n"), F.posexplode(closed).alias("at", "word"))
    line = Window.partitionBy("id", "line")
    so_far = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    code = F.when(F.col("word").isNull(), F.lit(0)).otherwise(F.xxhash64("word"))
    kinds = {61: "a", 63: "b"}
    words = words.select("id", "line", "n", "at", *[_turned(code, F.col("at"), k).alias(c) for k, c in kinds.items()])
    sums = words.select(
        "*", *[F.bit_xor(c).over(so_far).alias(f"{c}_to") for c in kinds.values()], *[F.bit_xor(c).over(line).alias(f"{c}_all") for c in kinds.values()]
    )
    without = [
        F.col(f"{c}_to").bitwiseXOR(F.col(c)).bitwiseXOR(_turned(F.col(f"{c}_all").bitwiseXOR(F.col(f"{c}_to")), F.lit(-1), k))
        for k, c in kinds.items()
    ]
    left = F.when(F.col("at") == F.col("n"), F.col("n")).otherwise(F.col("n") - 1)
    at = F.when(F.col("at") == F.col("n"), -1).otherwise(F.col("at"))
    return sums.select(F.struct("id", "line").alias("place"), at.alias("at"), F.xxhash64(*without, left).alias("variant"))


def _earlier_neighbours(variants: DataFrame, space: Workspace) -> DataFrame:
    """Pairs (``place``, ``earlier``) that have an equal variant in a way that one edit explains.

    Both lines lack a word at the same position (then the earliest such line is enough), or one of
    them lacks a word that the other never had.
    """
    member = F.xxhash64("place")
    shared = variants.groupBy("variant").agg(F.min(member).alias("a"), F.max(member).alias("b")).where("a < b").select("variant")
    shared = space.stored(shared, "shared-variants")
    met = space.stored(among(variants, shared, "variant").join(shared, "variant", "left_semi"), "met-variants")
    earliest = met.groupBy("variant", "at").agg(F.min("place").alias("earlier"))
    replaced = met.join(earliest, ["variant", "at"]).where("place > earlier").select("place", "earlier")
    whole = met.where("at = -1").select("variant", F.col("place").alias("other"))
    inserted = met.where("at >= 0").join(whole, "variant").where("place <> other")
    inserted = inserted.select(F.greatest("place", "other").alias("place"), F.least("place", "other").alias("earlier"))
    return replaced.union(inserted).distinct()


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by one inserted, deleted or replaced word at most."""

    def common(x: Column, y: Column) -> Column:
        same = F.zip_with(x, y, lambda p, q: p.eqNullSafe(q))
        return let(F.array_position(same, False), lambda at: F.when(at == 0, F.size(x)).otherwise(at - 1))

    longest = F.greatest(F.size(a), F.size(b))
    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= longest - 1


def _row_key(id_col: str, text_col: str) -> Column:
    """What tells rows apart: the id, and for rows that share one, their texts."""
    return F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("twin")))


def repeated_lines(docs: DataFrame, near_words: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``row``, ``lines``): numbers, from 0, of the lines that repeat an earlier one.

    ``row`` is the id with a hash of the text, so different texts that share an id stay apart.

    Lines of ``near_words`` words or more also repeat a line that is one word edit away; in
    shorter ones a word is too much of the meaning. Earlier means a smaller id, or further to the
    front of the same document. Case and punctuation don't count, and lines without words never
    repeat. Only documents with repeated lines are listed.
    """
    with Workspace() as space:
        return stored(_search(docs, near_words, id_col, text_col, space), "repeated-lines")


def _search(docs: DataFrame, near_words: int, id_col: str, text_col: str, space: Workspace) -> DataFrame:
    """See ``repeated_lines``. The result reads the tables of ``space``."""
    texts = docs.where(F.col(id_col).isNotNull()).select(_row_key(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    plain = texts.select("id", F.posexplode_outer(F.split(_plain(F.col("text")), "\n")).alias("line", "part"))
    plain = plain.select("id", "line", F.trim("part").alias("plain")).where("plain <> ''")
    lines = space.stored(
        _with_halves(plain, near_words).select(
            F.struct("id", "line").alias("place"),
            F.unhex(F.md5(F.col("plain").cast("binary"))).alias("key"), "halves",
        ),
        "lines",
    )
    firsts = space.stored(
        lines.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("copies"), F.first("halves").alias("halves")),
        "first-lines",
    )

    halves = firsts.select("first.id", "first.line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    shared = space.stored(shared, "shared-halves")
    alike = among(halves, shared, "half").join(shared, "half", "left_semi")
    alike = space.stored(alike.select("id", "line").distinct(), "similar-places")
    parts = texts.select("id", F.posexplode_outer(F.split("text", "\n")).alias("line", "part"))
    similar = among(parts, alike, "id", "line").join(alike, ["id", "line"]).select("id", "line", F.split(F.trim(_plain(F.col("part"))), " ").alias("words"))
    similar = space.stored(similar, "similar-lines")
    pairs = space.stored(_earlier_neighbours(space.stored(_neighbourhood(similar), "variants"), space), "similar-pairs")
    edited = (
        pairs.join(similar.select(F.struct("id", "line").alias("place"), F.col("words").alias("a")), "place")
        .join(similar.select(F.struct("id", "line").alias("earlier"), F.col("words").alias("b")), "earlier")
        .where(_one_edit(F.col("a"), F.col("b"))).select(F.col("place").alias("first"), F.lit(True).alias("edited")).distinct()
    )
    judged = space.stored(
        firsts.select("key", "first", "copies").join(edited, "first", "left").where("copies > 1 or edited"), "judged-lines"
    )
    return (
        among(lines, judged, "key").join(judged.select("key", "first", "edited"), "key")
        .where(F.col("edited") | (F.col("place") != F.col("first")))
        .groupBy(F.col("place.id").alias("row")).agg(F.sort_array(F.collect_set("place.line")).alias("lines"))
    )


def remove_repeated_lines(docs: DataFrame, near_words: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and with ``removed_lines`` (a count).

    All columns and rows of ``docs`` stay; a text that loses every line becomes empty. A null text
    stays null and an empty one empty. Different texts that share an id are told apart; rows with
    equal id and text count as one, so they lose the same lines. A row with a null id is returned unchanged.
    """
    gone = repeated_lines(docs, near_words, id_col, text_col)
    gone = gone.select(F.col("row").alias("_id"), F.col("lines").alias("_lines"))
    found = _marked(docs.withColumn("_id", _row_key(id_col, text_col)), gone, "_id").drop("_id")
    whole = found.where("not _marked").drop("_marked").withColumn("removed_lines", F.lit(0))
    parts = F.split(text_col, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_lines"))
    text = let(parts, lambda p: F.array_join(F.transform(left, lambda i: F.get(p, i)), "\n"))
    cut = found.where("_marked").drop("_marked").join(gone, _row_key(id_col, text_col) == F.col("_id"), "left").withColumns(
        {
            text_col: F.when(F.col("_id").isNull(), F.col(text_col)).otherwise(text),
            "removed_lines": F.when(F.col("_id").isNull(), 0).otherwise(F.size("_lines")),
        }
    ).drop("_id", "_lines")
    return whole.unionByName(cut)
