"""Distributed training: falling loss, partition-independent gradients, determinism,
and resuming from saved optimiser state."""

from __future__ import annotations

import os

import numpy as np

from cohortlens import jobs
from cohortlens.model import lstm
from cohortlens.model import training as T


def _scaled(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return jobs._workflow(spark, base).scaled_sequences


def test_loss_falls_and_history_is_recorded(spark):
    cfg = T.TrainConfig(hidden=16, epochs=120, record_every=40)
    m = T.train(spark, _scaled(spark), "school_code", cfg)
    epochs = [e for e, _ in m.history]
    assert epochs == [1, 41, 81]
    losses = [v for _, v in m.history]
    assert all(np.isfinite(losses)) and min(losses) >= 0
    assert losses[-1] < losses[0]
    assert m.final_mse < losses[0] and m.final_mse < 1.0
    names = [n for n, _ in lstm.param_shapes(13, 16, 2)]
    assert list(m.params) == names
    assert all(np.isfinite(v).all() for v in m.params.values())


def test_gradient_does_not_depend_on_partitioning(spark):
    scaled = _scaled(spark)
    one = T.TrainConfig(hidden=8, rows_per_partition=10_000)
    four = T.TrainConfig(hidden=8, rows_per_partition=10)
    b1, _ = T.stage_training_input(spark, scaled, "school_code", one)
    b4, _ = T.stage_training_input(spark, scaled, "school_code", four)
    assert b1.getNumPartitions() == 1 and b4.getNumPartitions() == 4
    shapes = lstm.param_shapes(13, 8, 2)
    order = [n for n, _ in shapes]
    theta = lstm.flatten(lstm.init_params(13, 8, 2, 0), order)
    g1, s1, n1 = T._evaluate(b1, spark.sparkContext, theta, shapes, order, 3, one, training=True)
    g4, s4, n4 = T._evaluate(b4, spark.sparkContext, theta, shapes, order, 3, four, training=True)
    assert n1 == n4
    assert abs(s1 - s4) < 1e-9 * max(1.0, s1)
    assert np.allclose(g1, g4, rtol=1e-9, atol=1e-12)
    # Past the threshold the sum runs in two ordered levels on the executors.
    many = T.TrainConfig(hidden=8, rows_per_partition=1, two_level_above=4)
    bm, _ = T.stage_training_input(spark, scaled, "school_code", many)
    assert bm.getNumPartitions() > 4
    gm, sm, nm = T._evaluate(bm, spark.sparkContext, theta, shapes, order, 3, many, training=True)
    gm2, _, _ = T._evaluate(bm, spark.sparkContext, theta, shapes, order, 3, many, training=True)
    assert nm == n1 and np.allclose(g1, gm, rtol=1e-9, atol=1e-12)
    assert np.array_equal(gm, gm2)


def test_same_seed_same_model_and_resume_equals_uninterrupted(spark, scratch_dir):
    scaled = _scaled(spark)
    cfg = T.TrainConfig(hidden=8, epochs=30, record_every=10)
    a = T.train(spark, scaled, "school_code", cfg)
    b = T.train(spark, scaled, "school_code", cfg)
    assert all(np.array_equal(a.params[k], b.params[k]) for k in a.params)
    state = os.path.join(scratch_dir, "state")
    # First run stops after epoch 20 (as if the driver had been lost there) ...
    T.train(spark, scaled, "school_code", T.TrainConfig(hidden=8, epochs=21, record_every=10,
                                                        save_every=20, state_dir=state))
    # ... and the full run resumes from the save at epoch 20.
    c = T.train(spark, scaled, "school_code", T.TrainConfig(hidden=8, epochs=30, record_every=10,
                                                           save_every=20, state_dir=state))
    assert all(np.allclose(a.params[k], c.params[k], rtol=1e-12, atol=1e-14) for k in a.params)
    assert [e for e, _ in c.history] == [1, 11, 21]


def _waves(spark, n):
    """``n`` sequences made up for the test."""
    return spark.range(n).selectExpr(
        "cast(id as string) AS school_code", "transform(sequence(0, 2), s -> transform(sequence(0, 12), i -> sin(id * 13 + s * 7 + i))) AS x",
        "cos(id) AS y",
    )


def test_a_small_set_trains_without_a_job_for_each_epoch(spark):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("few-jobs", "training")
    try:
        one = T.train(spark, _waves(spark, 40), cfg=T.TrainConfig(hidden=8, epochs=60, record_every=20))
        assert len(tracker.getJobIdsForGroup("few-jobs")) < 30
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    four = T.train(spark, _waves(spark, 40), cfg=T.TrainConfig(hidden=8, epochs=60, record_every=20, rows_per_partition=10))
    assert [e for e, _ in one.history] == [e for e, _ in four.history] == [1, 21, 41]
    assert all(np.allclose(one.params[k], four.params[k], rtol=1e-6, atol=1e-8) for k in one.params)


def test_single_precision_gives_nearly_the_same_gradient():
    rng = np.random.default_rng(1)
    block = np.arange(700), rng.normal(size=(700, 3, 13)), rng.normal(size=700)  # more than one chunk
    shapes = lstm.param_shapes(13, 8, 2)
    theta = lstm.flatten(lstm.init_params(13, 8, 2, 0), [n for n, _ in shapes])
    g64, s64, n64 = T._gradient(block, theta, shapes, 1, 0, 0.2, "float64")
    g32, s32, n32 = T._gradient(block, theta, shapes, 1, 0, 0.2, "float32")
    assert n64 == n32 == 700 and abs(s64 - s32) < 1e-4 * s64
    assert g32.dtype == np.float64 and np.abs(g64 - g32).max() < 1e-4 * np.abs(g64).max()
