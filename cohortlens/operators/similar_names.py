"""Finding the closest of many names for each of some others, without comparing all of them.

Two names are at most k single-character edits apart only if taking at most k characters out of each
can leave the same text. So every name gives the hashes of all that can be left of it, equal hashes
bring candidates together, and the exact distance decides. The work grows with the names, and with the
names that really are close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import strip_ws


def compared_form(name) -> Column:
    """``name`` in lower case, trimmed, with one space for each run of white space."""
    return F.regexp_replace(strip_ws(F.lower(name)), r"[ \t\n\r\f\x0B]+", " ")


def _shortened(text: Column) -> Column:
    """``text`` without each of its characters in turn."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def remains(name: str, max_edits: int) -> Column:
    """Hashes of all texts that are left when up to ``max_edits`` characters are taken out."""
    texts = F.array(F.col(name))
    last = texts
    for _ in range(max_edits):
        last = F.array_distinct(F.flatten(F.transform(last, _shortened)))
        texts = F.concat(texts, last)
    return F.array_distinct(F.transform(texts, lambda t: F.xxhash64(t)))


def closest_names(names: DataFrame, listed: DataFrame, max_edits: int = 2) -> DataFrame:
    """(``name``, ``suggestion``, ``distance``): the closest of ``listed.name`` for each of ``names.name``.

    Both hold distinct names, without null. Only names with one within ``max_edits`` insertions, deletions
    and replacements are returned. Of equally close ones the first in text order is taken.
    """
    left = names.select("name", F.explode(remains("name", max_edits)).alias("_rest"))
    right = listed.select(F.col("name").alias("suggestion"), F.explode(remains("name", max_edits)).alias("_rest"))
    pairs = left.join(right, "_rest").select("name", "suggestion").distinct()
    distance = F.levenshtein("name", "suggestion", max_edits)
    near = pairs.select("name", F.struct(distance.alias("distance"), "suggestion").alias("_found")).where("_found.distance >= 0")
    return near.groupBy("name").agg(F.min("_found").alias("_found")).select("name", "_found.suggestion", "_found.distance")
