"""Closest names against an edit distance computed for all pairs."""

from __future__ import annotations

import random

import pytest

from cohortlens import jobs
from cohortlens.operators.similar_names import closest_names
from cohortlens.plans.audits import SUGGEST_DIRECTORY_NAMES_SQL, suggest_directory_names
from tests.conftest import assert_same_rows


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_closest_names(spark, max_edits):
    rng = random.Random(8)
    names = ["", "a", "é🙂x", *{"".join(rng.choices("abé🙂 ", k=rng.randint(1, 7))) for _ in range(120)}]
    left, right = names[::2], names[1::2]
    expected = {}
    for a in left:
        distance, b = min((edits(a, b), b.encode()) for b in right)
        if distance <= max_edits:
            expected[a] = b.decode(), distance
    one, two = (spark.createDataFrame([(n,) for n in part], "name string") for part in (left, right))
    assert {r.name: (r.suggestion, r.distance) for r in closest_names(one, two, max_edits).collect()} == expected


def test_suggestions_for_delivered_names(spark, sf001):
    assert_same_rows(jobs.suggest_directory_names(spark, sf001), sf001, SUGGEST_DIRECTORY_NAMES_SQL)


def test_white_space_and_case_do_not_count(spark):
    results = spark.createDataFrame([("Elm  High ",), ("ELM  high ",), ("oak",), (None,)], "name string")
    directory = spark.createDataFrame([("elm high",), (None,)], "school_name string")
    got = sorted(map(tuple, suggest_directory_names(results, directory).collect()))
    assert got == [("elm  high ", "elm high", 0, 2), ("oak", None, None, 1)]
