"""Finding licence notices by their likeness to templates.

Texts are compared as words, so case, punctuation and line breaks don't matter, and a notice may
stand among other sentences. Every window of as many words as a template has is a possible notice;
the start or the end of the text may cut it short. Likeness is the Dice coefficient of the two sets
of word pairs: twice the shared pairs over the pairs of both.

A window can reach a threshold only if it shares most pairs with the template. So it holds at least
one of the template's few longest pairs, and only texts with such a pair are read word by word. No
window that reaches the threshold is lost by that. Related licences are told apart by the best
likeness, and each template has a phrase that settles whether its licence is named word for word.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.wording import PUNCTUATION, ascii_lower, let, split_words

#: Licences by SPDX identifier, as short notices name them.
NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GPL-1.0": "GNU General Public License, version 1",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.0": "GNU Library General Public License, version 2",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}

#: The elements of a Creative Commons licence, and the licences they form.
ELEMENTS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
CREATIVE_COMMONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")

#: Longer notices: licence, the phrase that tells it apart, and the text.
NOTICES = [
    (
        "Apache-2.0", "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
        "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. THIS SOFTWARE IS PROVIDED",
    ),
    (
        "BSD-3-Clause", "may be used to endorse or promote products derived from this software",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    (
        "ISC", "Permission to use, copy, modify, and/or distribute this software",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MIT", "to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "MPL-2.0", "terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense", "free and unencumbered software",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-all-rights-reserved", "All rights reserved", "All rights reserved."),
]


def _templates() -> list[tuple[str, str, str]]:
    """All notices: those above, and the usual sentences with each licence's name."""
    found = list(NOTICES)
    for key, name in NAMES.items():
        only = f"{key}-only" if "GPL" in key else key
        found += [(only, name, f"{verb} under the {name}") for verb in ("Licensed", "Released")]
        if "GPL" in key:
            later = f"{name} or later"
            found += [(f"{key}-or-later", later, f"{verb} under the {later}") for verb in ("Licensed", "Released")]
            title, number = name.split(", version ")
            issued = f"{title} as published by the Free Software Foundation, either version {number} of the License"
            found.append((
                f"{key}-or-later", issued,
                f"This program is free software: you can redistribute it and/or modify it under the terms of the {issued}, "
                "or (at your option) any later version.",
            ))
    for code in CREATIVE_COMMONS:
        name = f"Creative Commons {'-'.join(ELEMENTS[e] for e in code.split('-'))} 4.0"
        found += [(f"CC-{code}-4.0", f"CC {code} 4.0", f"{verb} under CC {code} 4.0") for verb in ("Licensed", "Released")]
        found.append((f"CC-{code}-4.0", name, f"This work is licensed under a {name} International License."))
    return found


TEMPLATES = _templates()

#: Words that turn a notice into its opposite, and how many words before it are searched for them.
DENIALS = ("not", "never", "nor", "isn", "aren", "wasn")
_BEFORE = 3

_TEMPLATE = "array<struct<license:string, phrase:string, n:int, pairs:array<bigint>, least:int, rare:array<bigint>, denials:int>>"

#: What may stand between two words in a text as it is given.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return split_words(ascii_lower(text), PUNCTUATION)


def _pairs(words: Column) -> Column:
    """The pairs of neighbouring words, hashed."""
    after = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, 1, F.size(after)), after, lambda a, b: F.xxhash64(a, b))


def _denials(words: Column) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(*DENIALS)))


def _spaced(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _prepared(spark, templates: list[tuple[str, str, str]], least: float) -> tuple[list[dict], dict[str, set[str]]]:
    """The templates as ``_TEMPLATE`` has them, and the words that follow each first word of a rare pair."""
    rows = spark.createDataFrame(templates, "license string, phrase string, text string").select(
        "license", _spaced(_words(F.col("phrase"))).alias("phrase"), _words(F.col("text")).alias("words")
    )
    rows = rows.select("*", _spaced(F.col("words")).alias("plain"), _pairs(F.col("words")).alias("hashes"), _denials(F.col("words")).alias("denials")).collect()
    known, followers = [], {}
    for given, row in zip(templates, rows):
        words = row["words"]
        if len(words) < 2 or not row["phrase"].strip() or row["phrase"] not in row["plain"]:
            raise ValueError(f"a template needs two words or more, and its phrase among them: {given}")
        pairs = dict(zip(row["hashes"], zip(words, words[1:])))
        # With s shared pairs, likeness is at most 2 s / (s + all pairs of the template).
        shared = max(1, math.ceil(least * len(pairs) / (2 - least) - 1e-9))
        # A window that shares so many pairs can't lack all of these. Long words are rare words.
        rare = sorted(pairs, key=lambda h: (-sum(len(w) for w in pairs[h] if len(w) > 3), pairs[h]))[: len(pairs) - shared + 1]
        for first, second in (pairs[h] for h in rare):
            followers.setdefault(first, set()).add(second)
        known.append({
            "license": row["license"], "phrase": row["phrase"], "n": len(words), "pairs": list(pairs), "least": shared, "rare": rare,
            "denials": row["denials"],
        })
    return known, followers


def license_notices(
    docs: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licence notices in every whole text, by ``templates`` of (licence, phrase, text).

    Returns the id, ``line`` (from 0) where the notice begins, ``license``, ``likeness`` (``least``,
    which is above 0, to 1), ``notice``, its words, and ``named``: whether it holds the template's phrase.
    Of notices that overlap, the most similar one is kept, then the longest, then the last by name and
    place. A notice that is denied ("not licensed under ...") is none, nor is what overlaps it.

    Null, empty and one-word texts have no notice. Rows with equal id and text count as one, and
    different texts that share an id, or have none, are searched one by one. No document, no
    template or no match gives no rows. Other columns are ignored.
    """
    known, followers = _prepared(docs.sparkSession, templates, least)
    table = F.from_json(F.lit(json.dumps(known)), _TEMPLATE)
    # One search of each text as it is leaves out those without any rare pair.
    # Looking at the first letter of each word saves most attempts.
    pairs = "|".join(f"{first}{_GAP}(?:{'|'.join(sorted(after))})" for first, after in sorted(followers.items()))
    letters = "".join(sorted({first[0] for first in followers}))
    some = F.col(text_col).rlike(f"(?<![A-Za-z0-9])(?=[{letters}{letters.upper()}])(?i:{pairs})") if known else F.lit(False)
    by_line = F.transform(F.split(text_col, "\n"), lambda part: _words(part))
    texts = docs.where(some).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("twin"), by_line.alias("lines")).select(
        "id", "twin", F.flatten("lines").alias("words"),
        F.flatten(F.transform("lines", lambda part, i: F.array_repeat(i, F.size(part)))).alias("line_of"),
    )
    rare = F.array(*[F.lit(h) for h in sorted({h for t in known for h in t["rare"]})]).cast("array<bigint>")

    def compare(pairs: Column, t: Column, start: Column) -> Column:
        """The window from ``start``, which may lie before the text; null if it is not like the template."""
        first, end = F.greatest(start, F.lit(1)), F.least(start + t["n"] - 1, F.size("words"))

        def judged(own: Column) -> Column:
            likeness = 2 * F.size(F.array_intersect(own, t["pairs"])) / (F.size(own) + F.size(t["pairs"]))
            words = F.slice("words", first, end - first + 1)
            before = F.slice("words", F.greatest(first - _BEFORE, F.lit(1)), F.least(first - 1, F.lit(_BEFORE)))
            return F.when(
                likeness >= least,
                F.struct(
                    likeness.alias("likeness"), (end - first).alias("length"), t["license"].alias("license"), first.alias("first"),
                    end.alias("end"), F.get("line_of", first - 1).alias("line"), F.array_join(words, " ").alias("notice"),
                    F.contains(_spaced(words), t["phrase"]).alias("named"),
                    ((_denials(words) > t["denials"]) | (_denials(before) > 0)).alias("denied"),
                ),
            )

        return let(F.array_distinct(F.slice(pairs, first, end - first)), judged)

    def windows(pairs: Column, t: Column) -> Column:
        """All windows that hold a rare pair of the template and are like it."""
        places = F.filter(F.transform(pairs, lambda h, i: F.when(F.array_contains(t["rare"], h), i + 1)), lambda i: i.isNotNull())
        starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(i - t["n"] + 2, i))))
        return F.filter(F.transform(starts, lambda start: compare(pairs, t, start)), lambda w: w.isNotNull())

    def search(pairs: Column) -> Column:
        """The windows of all templates that share enough pairs with the text, best first."""
        def near(held: Column) -> Column:
            return F.filter(table, lambda t: F.arrays_overlap(t["rare"], held) & (F.size(F.array_intersect(t["pairs"], pairs)) >= t["least"]))

        return F.sort_array(F.flatten(F.transform(let(F.array_intersect(rare, pairs), near), lambda t: windows(pairs, t))), asc=False)

    def apart(found: Column) -> Column:
        """The best window, then the best of those that don't overlap it, and so on."""
        def add(kept: Column, w: Column) -> Column:
            meets = F.exists(kept, lambda k: (k["first"] <= w["end"]) & (w["first"] <= k["end"]))
            return F.when(meets, kept).otherwise(F.concat(kept, F.array(w)))

        return F.aggregate(found, F.slice(found, 1, 0), add)

    found = let(let(_pairs(F.col("words")), search), apart)
    kept = texts.select("id", "twin", F.explode(found).alias("w")).where("NOT w.denied").distinct()
    return kept.select(F.col("id").alias(id_col), "w.line", "w.license", "w.likeness", "w.notice", "w.named")
