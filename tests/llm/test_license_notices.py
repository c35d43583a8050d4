"""Licence notices: known wordings, and a plain search on texts made up for the tests."""

from __future__ import annotations

import random
import re

from cohortlens.llm import licenses

SCHEMA = "doc_id long, text string, line int, license string, words string"


def found(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    return {(r.doc_id, r.line, r.license, round(r.likeness, 9), r.notice) for r in licenses.license_notices(docs, **options).collect()}


def licences(spark, texts):
    rows = found(spark, texts)
    return [sorted(name for i, _, name, *_ in rows if i == at) for at in range(len(texts))]


def test_related_licences_are_told_apart(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} General Public "
        "License as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
    )
    texts = [
        "This work is licensed under the GNU General Public License, version 3.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2 or later.",
        header.format("", 3), header.format("Lesser", 3), header.format("Affero", 3), header.format("", 2),
        "Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", "Licensed under CC-BY-NC-SA 4.0",
    ]
    assert licences(spark, texts) == [
        ["GPL-3.0-only"], ["LGPL-3.0-only"], ["AGPL-3.0-only"], ["GPL-2.0-or-later"],
        ["GPL-3.0-or-later"], ["LGPL-3.0-or-later"], ["AGPL-3.0-or-later"], ["GPL-2.0-or-later"],
        ["CC-BY-4.0"], ["CC-BY-NC-4.0"], ["CC-BY-NC-SA-4.0"],
    ]


def test_denied_wrapped_and_embedded_notices(spark):
    texts = [
        "This work is not licensed under the GNU General Public License, version 3.",
        "It isn't released under the MIT License.",
        "A tale of two sheds. Released under\n  the MIT\n  License. And then it rained.",
        "All rights reserved.",
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.",
        "The MIT License is short.", "", None, "MIT",
    ]
    assert licences(spark, texts) == [
        [], [], ["MIT"], ["LicenseRef-all-rights-reserved"], ["Apache-2.0", "MIT", "MIT"], [], [], [], [],
    ]
    assert {(i, line) for i, line, *_ in found(spark, texts) if i == 4} == {(4, 0), (4, 1)}


def plain_search(texts, templates, least):
    """Every window of a template's length, also those cut short by the text; of overlapping ones, the best."""

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())

    rows = set()
    for i, text in enumerate(texts):
        words, windows = split(text), set()
        lines = [n for n, part in enumerate((text or "").split("\n")) for _ in split(part)]
        for name, _, template in templates:
            template = split(template)
            b = set(zip(template, template[1:]))
            for k in range(2 - len(template), len(words) - 1):
                first, end = max(k, 0), min(k + len(template), len(words))
                a = set(zip(words[first:end], words[first + 1 : end]))
                likeness = 2 * len(a & b) / (len(a) + len(b))
                if likeness >= least:
                    windows.add((likeness, end - first, name, first, end))
        kept = []
        for w in sorted(windows, reverse=True):
            if all(w[3] >= end or w[4] <= first for *_, first, end in kept):
                kept.append(w)
        rows |= {(i, lines[first], name, round(likeness, 9), " ".join(words[first:end])) for likeness, _, name, first, end in kept}
    return rows


def test_same_as_a_plain_search(spark):
    rng = random.Random(5)
    templates = [("A", "b c", "a b c d e"), ("B", "c d", "b c d a a e b d"), ("C", "e", "d e"), ("D", "b c", "a b c d")]
    parts = ["a", "b", "c", "d", "E", "b c", *[text for _, _, text in templates]]
    texts = ["".join(rng.choice(parts) + rng.choice(["  ", ", ", "\n", " "]) for _ in range(rng.randrange(40))) for _ in range(150)]
    for least in (0.6, 0.8):
        expected = plain_search(texts, templates, least)
        assert len(expected) > 100 and {row[2] for row in expected} == {"A", "B", "C", "D"}
        assert found(spark, texts, templates=templates, least=least) == expected


def test_altered_and_neighbouring_notices(spark):
    mit = next(text for name, _, text in licenses.NOTICES if name == "MIT")
    altered = mit.replace("to deal in the Software", "to deal with the Software").replace("to any person", "to any natural or legal person")
    assert licences(spark, [altered, f"{mit}\n{mit}", f"The following is not true: {mit}"]) == [["MIT"], ["MIT", "MIT"], []]
    docs = spark.createDataFrame([(1, altered), (2, mit)], "doc_id long, text string")
    assert {r.doc_id: r.named for r in licenses.license_notices(docs).collect()} == {1: False, 2: True}


def test_shared_ids_and_no_templates(spark):
    notice = "Released under the MIT License"
    rows = [(1, notice), (1, notice), (1, f"{notice}, so there"), (None, notice), (None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in licenses.license_notices(docs).collect()) == ["1", "1", "None"]
    assert licenses.license_notices(docs, templates=[]).count() == 0
