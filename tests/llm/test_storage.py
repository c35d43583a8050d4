"""Intermediate tables go when their work is done, and nothing else does."""

from __future__ import annotations

import os

from cohortlens.llm import lines
from cohortlens.llm.storage import Workspace, fresh_path, stored


def test_only_its_own_tables_are_deleted(spark):
    root = os.path.dirname(fresh_path(spark, "x")).removeprefix("file:")
    kept = stored(spark.range(3), "kept")
    with Workspace() as space:
        inner = space.stored(spark.range(5), "inner")
        assert inner.count() == 5
        assert any(name.startswith("inner-") for name in os.listdir(root))
    assert not any(name.startswith("inner-") for name in os.listdir(root))
    assert kept.count() == 3


def test_line_search_leaves_its_result_only(spark):
    root = os.path.dirname(fresh_path(spark, "x")).removeprefix("file:")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    docs = spark.createDataFrame([(1, "one line\nand another"), (2, "One line")], "doc_id long, text string")
    found = lines.repeated_lines(docs)
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before] == ["repeated-lines"]
    assert [(r.row.id, r.lines) for r in found.collect()] == [(2, [0])]
