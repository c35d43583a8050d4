"""Raw-file parsing, audits and cleaning jobs against their specification SQL."""

from __future__ import annotations

import os

import pytest

from cohortlens import jobs
from cohortlens.plans import audits as A
from cohortlens.plans import results as RS
from cohortlens.plans.panel import TYPED_PANEL_SQL
from cohortlens.sources import text_files as TF
from tests.conftest import assert_same_rows, data_root

CASES = {
    "ingest_result_files": (jobs.ingest_result_files, TF.PARSED_RESULT_LINES_SQL),
    "result_file_conformance": (jobs.result_file_conformance, TF.RESULT_FILE_CONFORMANCE_SQL),
    "typed_panel": (jobs.typed_panel, TYPED_PANEL_SQL),
    "municipality_count_audit": (jobs.municipality_count_audit, A.MUNICIPALITY_COUNT_AUDIT_SQL),
    "area_type_values": (jobs.area_type_values, A.AREA_TYPE_VALUES_SQL),
    "school_area_match_audit": (jobs.school_area_match_audit, A.SCHOOL_AREA_MATCH_AUDIT_SQL),
    "directory_name_audit": (jobs.directory_name_audit, A.DIRECTORY_NAME_AUDIT_SQL),
    "drop_repeated_rows": (jobs.drop_repeated_rows, RS.DROP_REPEATED_ROWS_SQL),
    "current_result_rows": (jobs.current_result_rows, RS.CURRENT_RESULT_ROWS_SQL),
    "measure_parsers": (jobs.measure_parsers, A.MEASURE_PARSERS_SQL),
    "crime_typed": (jobs.crime_typed, A.CRIME_TYPED_SQL),
    "directory_ratio_long": (jobs.directory_ratio_long, A.DIRECTORY_RATIO_LONG_SQL),
    "area_types_all_years": (jobs.area_types_all_years, A.AREA_TYPES_ALL_YEARS_SQL),
    "panel_quality_report": (jobs.panel_quality_report, A.PANEL_QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, base), base, sql)
