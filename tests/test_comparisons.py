"""Schools, subgroups and predictions against their yardsticks, compared with the specification SQL."""

from __future__ import annotations

import os

import pytest

from cohortlens import jobs
from cohortlens.plans import comparisons as C
from tests.conftest import assert_same_rows, data_root

CASES = {
    "county_year_summary": C.COUNTY_YEAR_SUMMARY_SQL,
    "model_vs_last_year": C.MODEL_VS_LAST_YEAR_SQL,
    "subgroup_gaps": C.SUBGROUP_GAPS_SQL,
    "complete_school_counties": C.COMPLETE_SCHOOL_COUNTIES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_comparison_matches_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, base, CASES[name])
    assert df.count() > 0


def test_gaps_need_all_students_and_varied_crime(spark):
    row = "struct<school_code:string,year:int,subject:string,grade:string,type:string,subgroup:string,pct_ccr:string,area_type:string,violent_crime_total:string>"
    rows = [
        (school, 2022, "MAT", "05", "ALL", group, value, " Municipality", crime)
        for school, crime, all_, girls in [("1", "10", "50", "51"), ("2", "20", "50", "52"), ("3", "30", "50", "53"), ("4", "40", None, "9")]
        for group, value in (("ALL", all_), ("F", girls), (None, "1"))
    ]
    got = C.subgroup_gaps(spark.createDataFrame(rows, row)).collect()
    assert [(r.year, r.subgroup, r.n, r.mean_gap, round(r.r_crime, 9)) for r in got] == [(2022, "F", 3, 2.0, 1.0)]
    flat = spark.createDataFrame([(*r[:-1], "10") for r in rows], row)
    assert [(r.n, r.r_crime) for r in C.subgroup_gaps(flat).collect()] == [(3, None)]


def test_a_listed_county_outranks_answers(spark):
    names = spark.createDataFrame([("Oak School",), ("OAK SCHOOL",), ("Elm School",), ("Ash School",), (None,)], "name string")
    listed = spark.createDataFrame([(1, "oak school", " Hill County ", "x")], "listing_no long, school_name string, county_name string, location_city string")
    replies = [(1, "Oak School", "Oak School: Lake"), (2, "Elm School", "Elm School: Lake"), (3, "ELM school", "Elm: Dale county"), (4, "Elm School", "no idea")]
    replies = spark.createDataFrame(replies, "request_id long, school_name string, reply string")
    got = {r["name"]: (r["county"], r["source"]) for r in C.complete_school_counties(names, listed, replies).collect()}
    assert got == {"oak school": ("HILL COUNTY", "directory"), "elm school": ("DALE COUNTY", "reply"), "ash school": (None, "none")}
