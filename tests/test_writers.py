"""Steps that persist tables: year partitions, write-once tables, resumable conversion,
merge-by-key, predictions as CSV, answer lines, the cohort report and artifact sets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.enrich.county import apply_county_answers, write_answer_lines
from cohortlens.model.artifacts import load_artifacts, save_artifacts
from cohortlens.plans import panel as PN
from cohortlens.plans import reports as R
from cohortlens.plans.modeling import write_predictions
from cohortlens.plans.results import current_result_rows, merge_current_results
from cohortlens.sources.stores import read_versioned
from cohortlens.sources.tables import Tables
from tests.conftest import data_root


def _files(path):
    return sorted(os.listdir(path))


def test_rebuilding_one_year_replaces_only_that_year(spark, scratch_dir):
    base = os.path.join(data_root(), "sf0.001")
    panel = PN.panel_from_tables(spark, base)
    out = os.path.join(scratch_dir, "panel")
    PN.write_panel(panel, out)
    before_2022 = _files(f"{out}/year=2022")
    before_2021 = _files(f"{out}/year=2021")
    PN.write_panel(panel, out, years=[2021])
    assert _files(f"{out}/year=2022") == before_2022
    assert _files(f"{out}/year=2021") != before_2021
    assert spark.read.parquet(out).count() == panel.count()


def test_school_county_map_is_written_once(spark, scratch_dir):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    out = os.path.join(scratch_dir, "map")
    PN.write_school_county_map(t.school_directory, out)
    first = sorted(map(tuple, spark.read.parquet(out).collect()))
    PN.write_school_county_map(t.school_directory.limit(1), out)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == first


def test_typed_years_resume_after_a_stop(spark, scratch_dir):
    base = os.path.join(data_root(), "sf0.001")
    panel = PN.panel_from_tables(spark, base)
    out = os.path.join(scratch_dir, "typed")
    assert PN.convert_typed_years(spark, panel, out, years=[2019, 2021]) == [2019, 2021]
    kept = _files(f"{out}/year=2019")
    written = PN.convert_typed_years(spark, panel, out)
    assert written == [2022, 2023, 2024]
    assert _files(f"{out}/year=2019") == kept
    assert PN.convert_typed_years(spark, panel, out) == []
    typed = spark.read.parquet(out)
    assert typed.count() == panel.count()
    assert dict(typed.dtypes)["ratio"] == "double"


def test_current_results_merge_is_idempotent_and_ignores_older_versions(spark, scratch_dir):
    rows = Tables(spark, os.path.join(data_root(), "odd")).assessments
    table = os.path.join(scratch_dir, "current")
    merge_current_results(spark, rows, table)
    first = sorted(map(tuple, read_versioned(spark, table).collect()))
    assert len(first) == current_result_rows(rows).count()
    merge_current_results(spark, rows, table)
    assert sorted(map(tuple, read_versioned(spark, table).collect())) == first
    # An older version of a stored line, with a different readiness value (made up).
    older = rows.limit(5).withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 400 DAYS")).withColumn(
        "pct_ccr", F.lit("1.0")
    )
    merge_current_results(spark, older, table)
    assert sorted(map(tuple, read_versioned(spark, table).collect())) == first


def test_predictions_csv_and_metrics(spark, scratch_dir):
    base = os.path.join(data_root(), "sf0.001")
    pred = jobs.predict_panel(spark, base)
    out = os.path.join(scratch_dir, "pred")
    m = write_predictions(pred, out)
    back = spark.read.csv(out, header=True)
    assert back.columns == pred.columns
    assert back.count() == m["n"] == pred.count()
    assert m["rmse"] >= m["mae"] >= 0


def test_answer_lines(spark, scratch_dir):
    replies = Tables(spark, os.path.join(data_root(), "sf0.01")).county_replies
    parsed = apply_county_answers(replies)
    out = os.path.join(scratch_dir, "answers")
    write_answer_lines(parsed, out)
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert len(lines) == parsed.where("parsed").count()
    assert all(":" in line for line in lines)


def test_cohort_report_tables(spark, scratch_dir):
    base = os.path.join(data_root(), "sf0.01")
    panel = PN.panel_from_tables(spark, base)
    paths = R.write_cohort_report(panel, os.path.join(scratch_dir, "report"))
    assert set(paths) == {"cohort_members", *R.COHORT_TABLES}
    direct = R.cohort_profile(R.cohort_members(panel))
    stored = spark.read.parquet(paths["cohort_profile"])
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))


def test_artifact_versions(spark, scratch_dir):
    base = os.path.join(data_root(), "sf0.001")
    wf = jobs._workflow(spark, base)
    w = Tables(spark, base).model_weights
    root = os.path.join(scratch_dir, "artifacts")
    save_artifacts(spark, root, wf.vocabulary, wf.imputer, wf.scaler, w, 13, wf.train_years)
    save_artifacts(spark, root, wf.vocabulary, wf.imputer, wf.scaler, w, 13, wf.train_years)
    a = load_artifacts(spark, root)
    assert a.version == "v000002"
    assert a.meta.collect()[0]["fit_years"] == [2021, 2022, 2023]
    assert sorted(map(tuple, a.weights.collect())) == sorted(map(tuple, w.collect()))
    assert load_artifacts(spark, root, "v000001").version == "v000001"


def test_parsed_result_rows_one_folder_per_year(spark, scratch_dir):
    from cohortlens.sources.text_files import parse_result_lines, write_result_rows

    lines = Tables(spark, os.path.join(data_root(), "sf0.001")).assessment_lines
    rows = parse_result_lines(lines)
    out = os.path.join(scratch_dir, "rows")
    write_result_rows(rows, out)
    years = {r["year"] for r in rows.select("year").distinct().collect()}
    assert {d for d in os.listdir(out) if d.startswith("year=")} == {f"year={y}" for y in years}
    assert spark.read.parquet(out).count() == rows.count()
