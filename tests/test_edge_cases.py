"""Edge cases on small inputs built here (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens import presets as P
from cohortlens.functions import season_label
from cohortlens.model import features as FT
from cohortlens.operators.correlation import corr_matrix, corr_pairs
from cohortlens.operators.rows import drop_all_duplicates, earliest_rows
from cohortlens.plans import reports as R
from cohortlens.plans.modeling import error_metrics
from cohortlens.plans.panel import build_panel
from cohortlens.plans.predictions import filter_predictions
from cohortlens.plans.results import current_result_rows
from cohortlens.plans.scenarios import first_school_rows
from cohortlens.sources.stores import unsorted_partitions
from cohortlens.sources.tables import Tables, spread_scan
from cohortlens.sources.text_files import parse_result_lines, result_file_conformance

ASSESS_SCHEMA = ", ".join(
    ["source_file string", "line_no bigint", "received_at timestamp"] + [f"{c} string" for c in P.RESULT_COLUMNS]
)
DIR_SCHEMA = (
    "listing_no bigint, school_name string, county_name string, location_city string, "
    + ", ".join(f"pupil_teacher_ratio_{y}_{(y + 1) % 100:02d} string" for y in range(2019, 2025))
)
CRIME_SCHEMA = "area_name string, area_type string, year int, " + ", ".join(f"{c} string" for c in P.CRIME_COUNTS)


def _result(name, line_no, year=2021):
    vals = {c: None for c in P.RESULT_COLUMNS}
    vals.update(school_code="010303", name=name, type="ALL", grade="ALL", subgroup="ALL")
    return (f"results_{year}.txt", line_no, dt.datetime(year, 7, 1)) + tuple(vals[c] for c in P.RESULT_COLUMNS)


def _listing(no, name, county, city, ratio="15.0"):
    return (no, name, county, city) + (ratio,) * 6


def _crime(area, kind, year=2021, violent="10"):
    return (area, kind, year, violent) + ("1",) * 9


def test_ragged_lines_are_cut_padded_or_dropped(spark):
    header = "school_code  name\tgrade_span subject grade type subgroup num_tested pct_notprof " \
             "pct_l3 pct_l4 pct_l5 pct_ccr pct_glp avg_score extra1 extra2\r\n"
    fields = [f"f{i}" for i in range(17)]
    lines = [("results_2022_a.txt", 0, header)] + [
        ("results_2022_a.txt", i + 1, "\t".join(fields[:n]) + "\r\n") for i, n in enumerate([12, 13, 15, 17])
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    out = {r["line_no"]: r for r in parse_result_lines(df).collect()}
    assert set(out) == {2, 3, 4}
    assert out[2]["pct_glp"] is None and out[2]["avg_score"] is None and out[2]["pct_ccr"] == "f12"
    assert out[3]["avg_score"] == "f14" and out[4]["avg_score"] == "f14"
    assert out[3]["year"] == 2022 and out[3]["pct_l1"] is None


def test_conformance_reports_missing_columns_in_order(spark):
    lines = [
        ("a_2023.txt", 0, "name grade_span subject grade type subgroup pct_ccr pct_l3 pct_l4\n"),
        ("a_2023.txt", 1, "x"),
        ("a_2023.txt", 2, "y"),
        ("b_2023.txt", 0, " ".join(P.REQUIRED_RESULT_COLUMNS)),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows = result_file_conformance(df).collect()
    assert [(r["file_name"], r["missing"], r["n_lines"]) for r in rows] == [("a_2023.txt", ["pct_l5"], 2)]


def test_season_labels(spark):
    df = spark.createDataFrame([(2021,), (2008,), (1999,)], "y int")
    assert [r[0] for r in df.select(season_label(F.col("y"))).collect()] == ["2021-22", "2008-09", "1999-00"]


def test_directory_lookup_last_listing_wins_and_misses_get_defaults(spark):
    results = spark.createDataFrame([_result("oak", 1), _result("ELM", 2), _result("ash", 3), _result(None, 4)], ASSESS_SCHEMA)
    directory = spark.createDataFrame(
        [_listing(1, "Oak", "X COUNTY", "Town"), _listing(2, "OAK", "Y COUNTY", "Town"), _listing(3, "Elm", None, "Town"),
         _listing(4, None, "Z COUNTY", "Town")], DIR_SCHEMA)
    crime = spark.createDataFrame([_crime("Town", "Municipality")], CRIME_SCHEMA)
    aliases = spark.createDataFrame([("nowhere", "elsewhere")], "city_name string, area_name string")
    out = {r["line_no"]: r for r in build_panel(results, directory, crime, aliases).collect()}
    assert out[1]["county"] == "Y COUNTY" and out[1]["city"] == "town" and out[1]["ratio"] == "15.0"
    assert out[2]["county"] is None and out[2]["name"] == "elm"
    assert out[3]["county"] == "Not Found" and out[3]["city"] == "not found" and out[3]["ratio"] is None
    assert out[4]["county"] == "Not Found"


def test_alias_applies_and_shared_area_names_multiply_rows(spark):
    results = spark.createDataFrame([_result("a school", 1), _result("b school", 2)], ASSESS_SCHEMA)
    directory = spark.createDataFrame(
        [_listing(1, "A School", "C", "Charlotte"), _listing(2, "B School", "C", "Union")], DIR_SCHEMA)
    crime = spark.createDataFrame(
        [_crime("Charlotte-Mecklenburg", "Municipality"), _crime("Union", "County"), _crime("UNION", "Municipality")],
        CRIME_SCHEMA)
    aliases = spark.createDataFrame([("charlotte", "charlotte-mecklenburg")], "city_name string, area_name string")
    out = build_panel(results, directory, crime, aliases).collect()
    a = [r for r in out if r["line_no"] == 1]
    b = [r for r in out if r["line_no"] == 2]
    assert len(a) == 1 and a[0]["city_merge_key"] == "charlotte-mecklenburg"
    assert sorted(r["area_type"] for r in b) == ["County", "Municipality"]


def test_pearson_values_constant_columns_and_small_groups(spark):
    rows = [("g1", 1.0, 2.0), ("g1", 2.0, 4.0), ("g1", 3.0, 7.0),
            ("g2", 5.0, 1.0), ("g2", 5.0, 2.0), ("g2", 5.0, 3.0),
            ("g3", 1.0, 1.0), ("g3", 2.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    r = {(a["g"], a["x"], a["y"]): a["r"] for a in corr_matrix(df, ["x", "y"], ["g"], min_rows=3).collect()}
    assert abs(r[("g1", "x", "y")] - 0.993399) < 1e-6
    assert r[("g1", "x", "x")] == 1.0
    assert r[("g2", "x", "y")] is None and r[("g2", "x", "x")] is None and r[("g2", "y", "y")] == 1.0
    assert not any(k[0] == "g3" for k in r)


def test_impact_skips_null_correlations(spark):
    pairs = spark.createDataFrame(
        [("c", "e1", 0.5), ("c", "e2", -0.3), ("c", "e3", None), ("c", "e4", None), ("c", "e5", None),
         ("d", "e1", None)], "x string, y string, r double")
    from cohortlens.operators.correlation import impact_long

    got = {r["crime"]: r["impact"] for r in impact_long(pairs, []).collect()}
    assert abs(got["c"] - 0.4) < 1e-12 and got["d"] is None


def test_error_metrics(spark):
    df = spark.createDataFrame([(3.0,), (-4.0,), (1.0,)], "residual double")
    m = error_metrics(df).collect()[0]
    assert m["n"] == 3 and abs(m["mean_residual"]) < 1e-12
    assert abs(m["mae"] - 2.666667) < 1e-6 and abs(m["rmse"] - 2.943920) < 1e-6


def test_drop_all_duplicates_removes_every_copy(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "v int")
    assert [r[0] for r in drop_all_duplicates(df).collect()] == [2]


def test_cohorts_overlap_below_twice_n(spark):
    rows = []
    for i in range(12):
        for _ in range(2):
            rows.append(("Municipality", f"school {i:02d}", float(i), float(i), float(i)) + (50.0,) * 5)
    cols = ["area_type", "name", *P.CRIME, *P.EDU]
    panel = spark.createDataFrame(rows, cols).withColumns(
        {"subgroup": F.lit("ALL"), "grade": F.lit("ALL"), "type": F.lit("ALL"), "grade_span": F.lit("K-05")}
    ).select(*[F.col(c).cast("string") if c in P.MEASURES else F.col(c) for c in cols + ["subgroup", "grade", "type", "grade_span"]])
    m = R.cohort_members(panel).collect()
    assert len(m) == 20
    safe = {r["name"] for r in m if r["cohort"] == "safest"}
    danger = {r["name"] for r in m if r["cohort"] == "most_dangerous"}
    assert len(safe & danger) == 8
    top = [r for r in m if r["cohort"] == "most_dangerous" and r["rank"] == 1][0]
    assert top["name"] == "school 11"


def test_filter_predictions_bounds_and_pattern(spark):
    rows = [("010303", "03", "ALL", 10.0), ("020303", "03", "ALL", 0.0), ("01a303", "05", "ALL", 0.0),
            ("010404", "04", "ALL", 10.0000001), ("010505", "04", "ALL", None)]
    df = spark.createDataFrame(rows, "school_code string, grade string, subgroup string, residual double").withColumns(
        {"actual_pct_ccr": F.lit(1.0), "predicted_pct_ccr": F.lit(1.0)})
    got = [r["school_code"] for r in filter_predictions(df, q="^01.3", lo=-10, hi=10).collect()]
    assert got == ["010303"]


def test_vocabulary_nulls_and_unseen(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,), (None,), (None,)], "grade string")
    vocab = FT.fit_vocabulary(df, ["grade"])
    assert {r["label"]: r["idx"] for r in vocab.collect()} == {"a": 0, "b": 1, "c": 2}
    probe = spark.createDataFrame([("a",), ("z",), (None,)], "grade string")
    got = [r["grade_idx"] for r in FT.encode(probe, vocab, ["grade"]).orderBy(F.col("grade").asc_nulls_last()).collect()]
    assert got == [0.0, 3.0, 3.0]


def test_imputer_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,), (float("nan"),), (5.0,)], "ratio double")
    r = FT.fit_imputer(spark, df, ["ratio"]).collect()[0]
    assert r["mean"] == 3.0 and r["n_values"] == 3
    with pytest.raises(ValueError, match="ratio"):
        FT.fit_imputer(spark, df.where("ratio IS NULL"), ["ratio"])


def test_padding_and_scaler_include_padded_steps(spark):
    rows = [("A", 2021, [2.0], 1.0), ("A", 2023, [4.0], 2.0), ("B", 2021, [6.0], 3.0),
            ("B", 2022, [6.0], 3.0), ("B", 2023, [6.0], 3.0)]
    df = spark.createDataFrame(rows, "school_code string, year int, features array<double>, label double").withColumns(
        {"received_at": F.lit(dt.datetime(2024, 1, 1)), "source_file": F.lit("f"), "line_no": F.lit(1)})
    seqs = FT.build_sequences(df, width=1)
    a = [r for r in seqs.collect() if r["school_code"] == "A"][0]
    assert a["features"] == [[2.0], [0.0], [4.0]] and a["label"] == 2.0 and a["n_years"] == 2
    sc = {r["pos"]: r for r in FT.fit_scaler(seqs, names=["x"]).collect()}
    assert sc[0]["mean"] == 4.0 and abs(sc[0]["std"] - 2.309401) < 1e-6
    assert math.isclose(sc[-1]["mean"], 2.5)


def test_school_index_falls_back_to_logged_codes(spark):
    from cohortlens.plans.predictions import school_index

    panel = spark.createDataFrame(
        [("010303", " ", dt.datetime(2024, 7, 1), "f", 1), ("010303", "oak", dt.datetime(2024, 7, 2), "f", 2),
         ("020404", None, dt.datetime(2024, 7, 1), "f", 1)],
        "school_code string, name string, received_at timestamp, source_file string, line_no bigint",
    )
    log = spark.createDataFrame([("090909",), ("010101",), ("090909",)], "school_code string")
    got = [tuple(r) for r in school_index(panel, log).collect()]
    assert got == [("010303", " ", "010303"), ("020404", None, "020404")]
    empty = panel.where("false")
    assert [tuple(r) for r in school_index(empty, log).collect()] == [("010101", None, "010101"), ("090909", None, "090909")]


def test_partition_writes_keep_rows_without_a_value(spark, scratch_dir):
    from cohortlens.sources.stores import write_missing_partitions

    rows = spark.createDataFrame([(1, 2021), (2, None), (3, 2022)], "k int, year int")
    path = f"{scratch_dir}/years"
    assert write_missing_partitions(spark, rows.where("year = 2021"), path) == [2021]
    assert write_missing_partitions(spark, rows, path) == [2022, None]
    assert write_missing_partitions(spark, rows, path) == []
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_merge_passes_over_an_unfinished_version(spark, scratch_dir):
    import os

    from cohortlens.sources.stores import latest_version, merge_by_key

    table = f"{scratch_dir}/current"
    rows = spark.createDataFrame([(1,)], "k int")
    merge_by_key(spark, rows, table, lambda df: df.distinct())
    os.makedirs(f"{table}/v000002")  # what a stopped run leaves
    merge_by_key(spark, rows, table, lambda df: df.distinct())
    assert latest_version(spark, table).endswith("v000003")


def test_only_a_leading_echo_is_cut():
    from cohortlens.enrich.county import new_text

    assert new_text(" which county? A:B", "which county?") == "A:B"
    assert new_text("You ask which county? A:B", "which county?") == "You ask which county? A:B"


def test_long_quoted_value_is_counted(spark):
    from cohortlens.sources.text_files import csv_field_count

    line = '"' + 'a,""b' * 8000 + '",x'
    assert spark.createDataFrame([(line,)], "v string").select(csv_field_count("v")).first()[0] == 2


def _planned(spark, make) -> str:
    """The physical plan of ``make()`` as it is for tables too large to broadcast."""
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in large}
    try:
        for k, v in large.items():
            spark.conf.set(k, v)
        return make()._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_panel_joins_result_rows_once(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = _planned(spark, lambda: build_panel(t.assessments, t.school_directory, t.area_crime, t.area_aliases))
    joins = re.findall(r"SortMergeJoin \[(.*?)\]", plan)
    assert not any(key.startswith("name#") for key in joins)  # one name can have a large part of the rows
    assert not any("year#" in key for key in joins)
    assert len(re.findall(r"BroadcastHashJoin \[name#", plan)) == 1


def test_scans_that_fill_the_slots_are_not_shuffled(spark):
    slots = spark.sparkContext.defaultParallelism
    assert spread_scan(spark.range(0, 90, 1, slots - 1)).rdd.getNumPartitions() == slots - 1
    assert spread_scan(spark.range(0, 90, 1, 1)).rdd.getNumPartitions() == slots


def test_first_rows_of_schools_are_sorted_only_from_the_earliest(spark):
    rows = spark.createDataFrame(
        [("a", 2, "x"), ("a", 1, "y"), ("a", 1, "z"), ("b", 5, "x"), ("b", None, "y"), (None, 3, "x"), (None, 4, "y")],
        "school_code string, received_at int, v string",
    )
    got = {tuple(r) for r in earliest_rows(rows, "school_code", "received_at").collect()}
    assert got == {("a", 1, "y"), ("a", 1, "z"), ("b", None, "y"), (None, 3, "x")}
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    panel = build_panel(t.assessments, t.school_directory, t.area_crime, t.area_aliases)
    sorted_rows = _planned(spark, lambda: first_school_rows(panel)).split("SortAggregate")[2]
    assert "LeftSemi" in sorted_rows


def test_county_summary_shuffles_only_what_it_needs(spark):
    plan = _planned(spark, lambda: jobs.county_year_summary(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    assert "subgroup#" in plan and "avg_score#" not in plan


def test_current_rows_are_not_carried_twice(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert "max_by" not in _planned(spark, lambda: current_result_rows(t.assessments))


def test_listings_stay_narrow(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = _planned(spark, lambda: build_panel(t.assessments, t.school_directory, t.area_crime, t.area_aliases))
    # Crime rows of all years are looked up by city, not copied to each listing.
    assert not any("coalesce" in key for key in re.findall(r"SortMergeJoin \[(.*?)\]", plan))


def test_partitions_are_written_without_a_sort(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, rows = spark.conf.get(name), spark.range(1000).selectExpr("id", "id % 40 AS year")
    with unsorted_partitions(spark, most=8):
        assert spark.conf.get(name) == "8"
        rows.write.partitionBy("year").parquet(str(tmp_path / "t"))
    assert spark.conf.get(name) == before
    assert spark.read.parquet(str(tmp_path / "t")).groupBy("year").count().where("count = 25").count() == 40


def test_whole_rows_are_not_gathered_before_the_shuffle(spark):
    rows = spark.range(9).selectExpr("id % 5 AS a", "CAST(NULL AS string) AS b")
    before_shuffle = _planned(spark, lambda: drop_all_duplicates(rows)).split("Exchange hashpartitioning")[-1]
    assert "Aggregate" not in before_shuffle
    assert [tuple(r) for r in drop_all_duplicates(rows).collect()] == [(4, None)]
