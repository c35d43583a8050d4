"""The panel built from raw result files, against its specification SQL and on files made up for the test."""

from __future__ import annotations

from cohortlens import jobs
from cohortlens.plans.panel import RAW_FILES_PANEL_SQL, prefer_area_type, write_raw_files_panel
from cohortlens.sources.tables import Tables
from tests.conftest import assert_same_rows


def test_panel_of_delivered_files(spark, sf01):
    assert_same_rows(jobs.raw_files_to_panel(spark, sf01), sf01, RAW_FILES_PANEL_SQL)


def test_town_is_preferred_to_county_of_the_same_name(spark):
    rows = [("Elm", "County", 2021), ("elm", " Municipality ", 2021), ("Elm", "County", 2022), ("Oak", None, 2021)]
    crime = spark.createDataFrame(rows, "area_name string, area_type string, year int")
    kept = {tuple(r) for r in prefer_area_type(crime, "Municipality").collect()}
    assert kept == {("elm", " Municipality ", 2021), ("Elm", "County", 2022), ("Oak", None, 2021)}


def test_unusable_files_are_reported_and_repeats_dropped(spark, sf001, scratch_dir):
    header = "school_code name grade_span subject grade type subgroup num_tested pct_notprof pct_l3 pct_l4 pct_l5 pct_ccr"
    row = "\t".join(["001", "Elm High", "9-12", "Math", "ALL", "ALL", "ALL", "10", "5", "1", "2", "3", "4"])
    lines = [("r2021.txt", 0, header), ("r2021.txt", 1, row), ("r2021.txt", 2, row), ("r2021.txt", 3, row.replace("001", "002"))]
    lines += [("r2022.txt", 0, header.replace("pct_ccr", "other")), ("r2022.txt", 1, row)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    t = Tables(spark, sf001)
    panel, skipped = write_raw_files_panel(df, t.school_directory, t.area_crime, t.area_aliases, f"{scratch_dir}/out")
    assert [(r.line_no, r.year, r.school_code, r.name) for r in panel.collect()] == [(3, 2021, "002", "elm high")]
    assert [tuple(r) for r in skipped.collect()] == [("r2022.txt", ["pct_ccr"], 1)]
    nothing, _ = write_raw_files_panel(df.limit(0), t.school_directory, t.area_crime, t.area_aliases, f"{scratch_dir}/empty")
    assert nothing.count() == 0 and "area_type" in nothing.columns
