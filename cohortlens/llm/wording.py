"""Words of a text as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"

#: ASCII characters that are neither letters nor digits. Other scripts always count as words.
PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The parts of ``text`` between ``separators``; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shingle_key(words: str | Column, at: Column, width: int | Column) -> Column:
    """Hash of ``width`` words from place ``at`` on (from 1), or of those up to the end."""
    return F.xxhash64(F.slice(words, at, F.lit(width) if isinstance(width, int) else width))


def shingles(texts: DataFrame, widths: list[int], *columns: str) -> DataFrame:
    """(columns, ``at``, ``key``) of every shingle of the array ``texts.words``.

    Each place gives a row for every width; a text without words has a place too.
    """
    places = texts.select(*dict.fromkeys([*columns, "words"]), F.explode(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)))).alias("at"))
    keys = [shingle_key("words", F.col("at"), w) for w in widths]
    return places.select("*", F.explode(F.array(*keys)).alias("key")) if len(keys) > 1 else places.withColumn("key", keys[0])
