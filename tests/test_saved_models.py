"""A trained set scores alike from storage alone; importance of inputs; changes from year to year."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from cohortlens import jobs
from cohortlens import presets as P
from cohortlens.model import lstm
from cohortlens.model.scoring import without_each_input
from cohortlens.model.training import TrainConfig
from cohortlens.plans.predictions import RESIDUAL_RANK_BY_COLUMN_SQL, residual_rank_by_column
from cohortlens.plans.reports import crime_change_correlations
from cohortlens.plans.reports_sql import CRIME_CHANGE_CORRELATIONS_SQL
from cohortlens.sources.stores import list_children
from tests.conftest import assert_same_rows


def by_key(df):
    return {tuple(r)[:3]: (r.actual_pct_ccr, r.predicted_pct_ccr) for r in df.collect()}


def test_trained_set_scores_from_storage_alone(spark, sf01):
    got = by_key(jobs.retrain_and_predict(spark, sf01, TrainConfig(hidden=16, epochs=150)))
    root = f"{spark.conf.get('spark.checkpoint.dir')}/trained-models"
    folder = f"{root}/{max(list_children(spark, root))}"
    assert by_key(jobs.predict_with_saved(spark, sf01, folder)) == got
    assert [r.epoch for r in spark.read.parquet(f"{folder}/history").orderBy("epoch").collect()] == [1, 101]
    frozen = by_key(jobs.predict_panel(spark, sf01))
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in frozen.items()}
    assert spark.read.csv(f"{folder}/predictions", header=True).count() == len(got)
    mean_label = jobs.fit_scaler(spark, sf01).where("pos = -1").first()["mean"]
    errors = np.array([(a - p, a - mean_label) for a, p in got.values()])
    trained, constant = np.sqrt((errors**2).mean(0))
    assert math.isfinite(trained) and trained < constant


def test_importance_of_nothing_is_the_error_report(spark, sf01):
    rows = {r.input: r for r in jobs.input_importance(spark, sf01).collect()}
    report = jobs.scoring_error_report(spark, sf01).first()
    assert [r.input for r in sorted(rows.values(), key=lambda r: r.pos)] == ["none", *P.FEATURE_NAMES]
    assert {r.n for r in rows.values()} == {report.n}
    assert abs(rows["none"].mae - report.mae) < 1e-9 and abs(rows["none"].rmse - report.rmse) < 1e-9
    assert rows["none"].mean_shift == 0 and all(r.rmse >= r.mae for r in rows.values())


def test_altered_copies_equal_single_runs():
    params = lstm.init_params(5, 4, 2, 1)
    x = np.random.default_rng(1).normal(size=(6, 3, 5))
    got = np.array(without_each_input(params, x))
    for k in range(6):
        altered = x.copy()
        if k:
            altered[:, :, k - 1] = 0
        assert np.allclose(got[:, k], lstm.forward(params, altered)[0])


def test_changes_of_delivered_rows(spark, sf01):
    assert_same_rows(jobs.crime_change_correlations(spark, sf01), sf01, CRIME_CHANGE_CORRELATIONS_SQL)


def test_a_missing_year_gives_no_change(spark):
    rows = [(school, year, f"{(school * 7 + year * year) % 11}", f"{school * year % 13}") for school in range(5) for year in (2019, 2021, 2022, 2024)]
    panel = spark.createDataFrame(
        [(y, str(s), "Math", "ALL", "ALL", "ALL", " Town", crime, "1", crime, ccr) for s, y, ccr, crime in rows],
        f"year int, school_code string, subject string, grade string, type string, subgroup string, area_type string, "
        f"{', '.join(f'{c} string' for c in P.CRIME)}, pct_ccr string",
    )
    value = defaultdict(dict, {(s, y): (float(crime), float(ccr)) for s, y, ccr, crime in rows})
    changes = np.array([np.subtract(value[s, 2022], value[s, 2021]) for s in range(5)])
    got = {r.crime: r for r in crime_change_correlations(panel).collect()}
    assert {r.n for r in got.values()} == {5} and {r.area_type for r in got.values()} == {"Town"}
    assert abs(got["violent_crime_total"].r - np.corrcoef(changes.T)[0, 1]) < 1e-9
    assert got["larceny_theft"].r is None


def test_groups_ranked_by_residual(spark, sf01):
    assert_same_rows(jobs.residual_rank_by_column(spark, sf01), sf01, RESIDUAL_RANK_BY_COLUMN_SQL)
    current = jobs.current_predictions(spark, sf01)
    lowest = residual_rank_by_column(current, "subgroup", k=2, descending=False).collect()
    every = jobs.residual_rank_subgroup(spark, sf01).orderBy("rank").collect()
    assert [r.value for r in lowest] == [r.subgroup for r in reversed(every)][:2]
