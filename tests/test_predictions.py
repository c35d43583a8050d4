"""Stored-prediction and scenario jobs against specification SQL, and the sample's laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.plans import predictions as PR
from cohortlens.plans import scenarios as SC
from tests.conftest import assert_same_rows, data_root

CASES = {
    "current_predictions": (jobs.current_predictions, PR.CURRENT_PREDICTIONS_SQL),
    "filter_predictions": (jobs.filter_predictions, PR.FILTER_PREDICTIONS_SQL),
    "prediction_error_metrics": (jobs.prediction_error_metrics, PR.PREDICTION_ERROR_METRICS_SQL),
    "residual_bounds": (jobs.residual_bounds, PR.RESIDUAL_BOUNDS_SQL),
    "school_index": (jobs.school_index, PR.SCHOOL_INDEX_SQL),
    "residual_rank_school": (jobs.residual_rank_school, PR.RESIDUAL_RANK_SCHOOL_SQL),
    "residual_rank_subgroup": (jobs.residual_rank_subgroup, PR.RESIDUAL_RANK_SUBGROUP_SQL),
    "prediction_filter_options": (jobs.prediction_filter_options, PR.PREDICTION_FILTER_OPTIONS_SQL),
    "scenario_actuals": (jobs.scenario_actuals, SC.SCENARIO_ACTUALS_SQL),
    "scenario_defaults": (jobs.scenario_defaults, SC.SCENARIO_DEFAULTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, base), base, sql)


def test_sample_is_exact_and_independent_of_partitioning(spark):
    base = os.path.join(data_root(), "sf0.01")
    cur = jobs.current_predictions(spark, base)
    total = cur.count()
    a = PR.prediction_sample(cur, n=50, seed=0)
    b = PR.prediction_sample(cur.repartition(7), n=50, seed=0)
    rows_a = sorted(map(tuple, a.collect()))
    assert len(rows_a) == min(50, total) == len(set(rows_a))
    assert rows_a == sorted(map(tuple, b.collect()))
    assert PR.prediction_sample(cur, n=10 * total).count() == total
    other = sorted(map(tuple, PR.prediction_sample(cur, n=50, seed=1).collect()))
    assert other != rows_a


def test_score_scenarios_shape(spark):
    base = os.path.join(data_root(), "sf0.01")
    out = jobs.score_scenarios(spark, base)
    n = jobs.Tables(spark, base).scenarios.count()
    rows = out.collect()
    assert len(rows) == n == len({r["scenario_id"] for r in rows})
    for r in rows:
        assert r["predicted_pct_ccr"] is not None
        if r["actual_pct_ccr"] is None:
            assert r["residual"] is None
        else:
            assert abs(r["residual"] - (r["actual_pct_ccr"] - r["predicted_pct_ccr"])) < 1e-9
    assert out.where(F.col("actual_pct_ccr").isNotNull()).count() > 0
