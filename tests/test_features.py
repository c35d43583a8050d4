"""Model inputs against their specification SQL; scoring against a plain per-sequence loop."""

from __future__ import annotations

import os

import numpy as np
import pytest

from cohortlens import jobs
from cohortlens.model import features_sql as S
from tests.conftest import assert_same_rows, data_root

CASES = {
    "fit_vocabulary": (jobs.fit_vocabulary, S.FIT_VOCABULARY_SQL),
    "fit_imputer": (jobs.fit_imputer, S.FIT_IMPUTER_SQL),
    "feature_rows": (jobs.feature_rows, S.FEATURE_ROWS_SQL),
    "training_sequences": (jobs.training_sequences, S.TRAINING_SEQUENCES_SQL),
    "sequence_coverage": (jobs.sequence_coverage, S.SEQUENCE_COVERAGE_SQL),
    "fit_scaler": (jobs.fit_scaler, S.FIT_SCALER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_inputs_match_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, base), base, sql)


def _sigmoid(v):
    return 1.0 / (1.0 + np.exp(-v))


def _plain_forward(weights: dict, seq: np.ndarray) -> float:
    """One sequence, one unit loop at a time: the textbook recurrence, for comparison."""
    layers = sum(1 for k in weights if k.startswith("lstm.weight_ih_l"))
    inputs = list(seq)
    for k in range(layers):
        w_ih, w_hh = weights[f"lstm.weight_ih_l{k}"], weights[f"lstm.weight_hh_l{k}"]
        b = weights[f"lstm.bias_ih_l{k}"] + weights[f"lstm.bias_hh_l{k}"]
        hsz = w_hh.shape[1]
        h, c, outs = np.zeros(hsz), np.zeros(hsz), []
        for x in inputs:
            z = w_ih @ x + w_hh @ h + b
            i, f, g, o = _sigmoid(z[:hsz]), _sigmoid(z[hsz:2 * hsz]), np.tanh(z[2 * hsz:3 * hsz]), _sigmoid(z[3 * hsz:])
            c = f * c + i * g
            h = o * np.tanh(c)
            outs.append(h)
        inputs = outs
    return float(weights["fc.weight"][0] @ inputs[-1] + weights["fc.bias"][0])


def test_score_sequences_matches_plain_loop(spark):
    base = os.path.join(data_root(), "sf0.01")
    wf = jobs._workflow(spark, base)
    w = {r["param_name"]: np.array(r["param_values"]).reshape(r["shape"])
         for r in jobs.Tables(spark, base).model_weights.collect()}
    scaled = {r["school_code"]: np.array(r["x"]) for r in wf.scaled_sequences.collect()}
    got = {r["school_code"]: r["predicted_norm"] for r in jobs.score_sequences(spark, base).collect()}
    assert set(got) == set(scaled)
    for code, x in scaled.items():
        assert abs(got[code] - _plain_forward(w, x)) < 1e-9
