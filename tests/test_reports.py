"""The correlation, cohort and area-class reports against their specification SQL."""

from __future__ import annotations

import os

import pytest

from cohortlens.plans import reports as R
from cohortlens.plans import reports_sql as S
from cohortlens.plans.panel import LINKED_PANEL_SQL, panel_from_tables
from tests.conftest import assert_same_rows, data_root


def _members(panel):
    return R.cohort_members(panel)


def _cohort(fn):
    def run(panel):
        rows = R.totals_rows(panel)
        return fn(rows, R.cohort_members(panel))

    return run


CASES = {
    "build_panel": (lambda p: p, LINKED_PANEL_SQL),
    "yearly_corr_matrix": (R.yearly_corr_matrix, S.YEARLY_CORR_MATRIX_SQL),
    "key_correlations": (R.key_correlations, S.KEY_CORRELATIONS_SQL),
    "correlation_trend": (R.correlation_trend, S.CORRELATION_TREND_SQL),
    "span_subject_corr": (R.span_subject_corr, S.SPAN_SUBJECT_CORR_SQL),
    "span_corr_matrix": (R.span_corr_matrix, S.SPAN_CORR_MATRIX_SQL),
    "span_subject_impact": (R.span_subject_impact, S.SPAN_SUBJECT_IMPACT_SQL),
    "area_span_corr_matrix": (R.area_span_corr_matrix, S.AREA_SPAN_CORR_MATRIX_SQL),
    "area_span_subject_impact": (R.area_span_subject_impact, S.AREA_SPAN_SUBJECT_IMPACT_SQL),
    "subject_comparison": (R.subject_comparison, S.SUBJECT_COMPARISON_SQL),
    "level_vs_impact": (R.level_vs_impact, S.LEVEL_VS_IMPACT_SQL),
    "top_entity_impact": (R.top_entity_impact, S.TOP_ENTITY_IMPACT_SQL),
    "cohort_members": (
        lambda p: R.cohort_members(p).select("area_type", "cohort", "rank", "name", "score", "n_rows"),
        S.COHORT_MEMBERS_SQL,
    ),
    "cohort_members_by_year": (
        lambda p: R.cohort_members(p, by=["year"]).select("year", "area_type", "cohort", "rank", "name", "score", "n_rows"),
        S.COHORT_MEMBERS_BY_YEAR_SQL,
    ),
    "cohort_profile": (lambda p: R.cohort_profile(R.cohort_members(p)), S.COHORT_PROFILE_SQL),
    "cohort_outcomes": (_cohort(R.cohort_outcomes), S.COHORT_OUTCOMES_SQL),
    "cohort_impact": (_cohort(R.cohort_impact), S.COHORT_IMPACT_SQL),
    "cohort_contrast": (_cohort(R.cohort_contrast), S.COHORT_CONTRAST_SQL),
    "cohort_corr_matrix": (_cohort(R.cohort_corr_matrix), S.COHORT_CORR_MATRIX_SQL),
    "area_class_means": (R.area_class_means, S.AREA_CLASS_MEANS_SQL),
    "area_class_impact": (R.area_class_impact, S.AREA_CLASS_IMPACT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(panel_from_tables(spark, base)), base, sql)
