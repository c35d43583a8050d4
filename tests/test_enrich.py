"""County requests, batched generation with a stub generator, and reply parsing."""

from __future__ import annotations

import os

import pytest

from cohortlens import jobs
from cohortlens.enrich import county as C
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prompts_and_parsing_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(jobs.county_prompts(spark, base), base, C.COUNTY_PROMPTS_SQL)
    assert_same_rows(jobs.apply_county_answers(spark, base), base, C.APPLY_COUNTY_ANSWERS_SQL)


def test_reply_edge_cases(spark):
    # Replies are made up for the test.
    rows = [
        (1, "oak elementary", "oak elementary:Ash County"),
        (2, "elm middle", " elm middle : Birch county \nsecond line:Other"),
        (3, "pine high", "The school is in Cedar County."),
        (4, "fir prep", "fir prep:   "),
        (5, "yew academy", None),
        (6, "ivy charter", ""),
        (7, "bay school", "bay school:Dune County\r\n"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, school_name string, reply string")
    got = {r["request_id"]: (r["reply_name"], r["county"], r["parsed"]) for r in C.apply_county_answers(df).collect()}
    assert got[1] == ("oak elementary", "Ash County", True)
    assert got[2] == ("elm middle", "Birch county", True)
    assert got[3] == (None, None, False)
    assert got[4] == ("fir prep", None, False)
    assert got[5] == (None, None, False)
    assert got[6] == (None, None, False)
    assert got[7] == ("bay school", "Dune County", True)


def _stub():
    # A made-up generator for the test: echoes the request, then answers "name:Stub County".
    def gen(batch, max_new_tokens):
        return [m[-1]["content"] + " " + m[-1]["content"].split(" belongs")[0] + ":Stub County" for m in batch]

    return gen


def test_generation_batches_of_64(spark):
    names = spark.createDataFrame([(f"school {i:03d}",) for i in range(130)], "name string").coalesce(1)
    prompts = C.county_prompts(names).coalesce(1)
    out = C.generate_answers(prompts, _stub, batch_size=64).collect()
    sizes = sorted({(r["batch_no"], r["batch_size"]) for r in out})
    assert sizes == [(0, 64), (1, 64), (2, 2)]
    assert all(r["answer"] == r["name"] + ":Stub County" for r in out)
    assert len({r["name"] for r in out}) == 130


def test_generation_spreads_over_tasks(spark):
    names = spark.createDataFrame([(f"school {i:03d}",) for i in range(130)], "name string")
    out = C.generate_answers(C.county_prompts(names), _stub, batch_size=8, tasks=4)
    assert out.rdd.getNumPartitions() == 4
    rows = out.collect()
    assert sorted(r["name"] for r in rows) == [f"school {i:03d}" for i in range(130)]
    assert sum(r["batch_no"] == 0 for r in rows) == 32  # the first batch of each task is full
