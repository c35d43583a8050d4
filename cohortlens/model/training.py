"""Data-parallel full-batch training of the sequence model.

The full-batch gradient of the mean squared error is a sum over sequences, so it splits
exactly across partitions. Each epoch broadcasts the current weights (about 0.4 MB),
every partition runs the NumPy forward and backward pass on its cached block of
sequences, the per-partition (gradient, squared error, count) triples are summed, and the
driver takes one Adam step. Only weights and gradients travel; sequences stay on the
executors. A set so small that one block holds it needs no exchange between tasks, so its
task takes many steps before it returns, which saves the start of a Spark job for each.

The training input is first written to the session's shared checkpoint folder, so a
lost executor recomputes its block from that table rather than from the whole panel.
"""

from __future__ import annotations

import math
import sys
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.model import lstm
from cohortlens.model.shipping import ship_by_value
from cohortlens.session import checkpoint_root


#: Large sets are cut into about this many blocks, until a block reaches the most sequences that one may hold.
BLOCKS, BLOCK_ROWS = 24, 20_000


@dataclass
class TrainConfig:
    hidden: int = 64
    layers: int = 2
    dropout: float = 0.2
    lr: float = 1e-3
    epochs: int = 2000
    seed: int = 0
    record_every: int = 100
    rows_per_partition: int = 4000  # more when the set is large, see stage_training_input
    save_every: int = 100
    state_dir: str | None = None
    precision: str = "float64"  # of each sequence's gradient; sums, weights and optimiser are always float64
    two_level_above: int = BLOCKS  # partitions beyond which gradients are summed on executors


@dataclass
class TrainedModel:
    params: dict
    shapes: list
    history: list = field(default_factory=list)
    final_mse: float = float("nan")
    n_sequences: int = 0

    def weights_frame(self, spark: SparkSession) -> DataFrame:
        return weights_frame(spark, self.params, self.shapes)

    def history_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(int(e), float(v)) for e, v in self.history], "epoch int, loss double"
        )


def weights_frame(spark: SparkSession, params: dict, shapes: list) -> DataFrame:
    """One row per parameter: name, shape and row-major values."""
    rows = [(n, [int(d) for d in s], [float(v) for v in np.asarray(params[n]).ravel()]) for n, s in shapes]
    return spark.createDataFrame(rows, "param_name string, shape array<bigint>, param_values array<double>")


def params_from_frame(weights: DataFrame) -> dict:
    """Parameters from a (param_name, shape, param_values) table (a few hundred KB)."""
    return {
        r["param_name"]: np.asarray(r["param_values"], dtype=np.float64).reshape([int(d) for d in r["shape"]])
        for r in weights.collect()
    }


def _to_block(rows):
    rows = list(rows)
    if not rows:
        return
    keys = np.array([r[0] for r in rows], dtype=np.int64)
    x = np.array([r[1] for r in rows], dtype=np.float64)
    y = np.array([r[2] for r in rows], dtype=np.float64)
    yield keys, x, y


def _add(a, b):
    return a[0] + b[0], a[1] + b[1], a[2] + b[2]


def _ordered_sum(items):
    """Sum (index, (gradient, sse, n)) items in index order."""
    ordered = [v for _, v in sorted(items, key=lambda kv: kv[0])]
    total = ordered[0]
    for v in ordered[1:]:
        total = _add(total, v)
    return total


def stage_training_input(spark: SparkSession, scaled: DataFrame, key: str, cfg: TrainConfig):
    """Write the scaled sequences to the checkpoint folder and cache them as NumPy blocks.

    Returns (blocks RDD, number of sequences). Partitions hold about ``rows_per_partition``
    sequences each, or more (up to ``BLOCK_ROWS``) where that would make over ``BLOCKS`` of them.
    """
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/training-input-{uuid.uuid4().hex[:12]}"
    scaled.select(
        F.xxhash64(F.col(key)).alias("key_hash"), F.col("x"), F.col("y")
    ).write.parquet(path)
    staged = spark.read.parquet(path)
    n = staged.count()
    if n == 0:
        raise ValueError("no training sequences")
    # From the data alone, so results don't depend on the cluster.
    parts = math.ceil(n / max(cfg.rows_per_partition, min(BLOCK_ROWS, math.ceil(n / BLOCKS))))
    blocks = (
        staged.repartition(parts, "key_hash")
        .sortWithinPartitions("key_hash")  # a fixed order of addition, so reruns give the same weights
        .rdd.map(lambda r: (r[0], r[1], r[2]))
        .mapPartitions(_to_block)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return blocks, n


def _gradient(block, theta, shapes, epoch: int, seed: int, p: float, precision: str):
    """(gradient, sum of squared errors, count) of one block of sequences, added in a fixed order."""
    params = lstm.unflatten(theta.astype(precision), shapes)
    hidden, between = params["lstm.weight_hh_l0"].shape[1], range(lstm.n_layers(params) - 1)
    total = None
    for at in range(0, len(block[2]), lstm.CHUNK):
        keys, x, y = (values[at : at + lstm.CHUNK] for values in block)
        keep = [lstm.dropout_keep(keys, seed, epoch, k, x.shape[1], hidden, p) for k in between] if p > 0 else None
        sse, g = lstm.sse_and_grad(params, x.astype(precision), y.astype(precision), keep, p)
        part = lstm.flatten(g, [name for name, _ in shapes]).astype(np.float64), sse, len(y)
        total = part if total is None else _add(total, part)
    return total


def _descend(evaluate, theta, adam: lstm.Adam, epochs: range, record_every: int):
    """Take one Adam step for each of ``epochs``; returns the weights, the optimiser and the losses to record."""
    losses = []
    for epoch in epochs:
        g, sse, n = evaluate(theta, epoch)
        if (epoch - 1) % record_every == 0:
            losses.append((epoch, sse / n))
        theta = adam.step(theta, g / n)
    return theta, adam, losses


def _evaluate(blocks, sc, theta, shapes, order, epoch, cfg: TrainConfig, training: bool):
    # With few partitions the weights ride in the task closure and the driver adds the
    # results; with many, one broadcast is fetched once per executor instead of once per
    # task, and the executors add the gradients first.
    many = blocks.getNumPartitions() > cfg.two_level_above
    bc = sc.broadcast(theta) if many else None
    local = None if many else theta
    seed, precision, p = cfg.seed, cfg.precision, (cfg.dropout if training else 0.0)

    def grad(block):
        return _gradient(block, bc.value if bc is not None else local, shapes, epoch, seed, p, precision)

    if not many:
        # Few partitions: results come back in partition order and are added in that order.
        g, sse, n = blocks.map(grad).reduce(_add)
    else:
        # Many partitions: add in two levels on the executors, each in partition-index
        # order, so the sum (and so the trained weights) does not depend on which task
        # finished first.
        width = max(1, int(math.sqrt(blocks.getNumPartitions())))
        tagged = blocks.map(grad).mapPartitionsWithIndex(lambda i, it: [(i // width, (i, r)) for r in it])
        partial = tagged.groupByKey().mapValues(lambda items: _ordered_sum(items))
        g, sse, n = _ordered_sum(partial.collect())
    if bc is not None:
        bc.unpersist()
    return g, sse, n


def _descend_in_task(blocks, theta, adam: lstm.Adam, shapes, epochs: range, cfg: TrainConfig):
    """``_descend`` inside the task of the only block, with the same result as one job for each epoch."""
    seed, p, precision, record_every = cfg.seed, cfg.dropout, cfg.precision, cfg.record_every

    def run(block):
        return _descend(lambda now, epoch: _gradient(block, now, shapes, epoch, seed, p, precision), theta, adam, epochs, record_every)

    return blocks.map(run).first()


def _save_state(spark: SparkSession, state_dir: str, epoch: int, theta, adam: lstm.Adam, history) -> None:
    """Write the optimiser state after ``epoch`` as a one-row table (a new folder per save)."""
    row = [(
        epoch,
        adam.t,
        [float(v) for v in theta],
        [float(v) for v in adam.m],
        [float(v) for v in adam.v],
        [int(e) for e, _ in history],
        [float(v) for _, v in history],
    )]
    schema = ("epoch int, t int, theta array<double>, m array<double>, v array<double>, "
              "hist_epoch array<int>, hist_loss array<double>")
    # A stopped run may have left an unfinished folder for this epoch, so each save has its own name.
    path = f"{state_dir}/epoch={epoch:06d}-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(row, schema).coalesce(1).write.mode("error").parquet(path)


def _load_state(spark: SparkSession, state_dir: str):
    """The newest committed optimiser state under ``state_dir``, or None."""
    from cohortlens.sources.stores import list_children, path_exists

    saved = sorted(n for n in list_children(spark, state_dir) if n.startswith("epoch="))
    for name in reversed(saved):
        if path_exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{state_dir}/{name}").collect()[0]
    return None


def train(spark: SparkSession, scaled: DataFrame, key: str = "school_code", cfg: TrainConfig | None = None) -> TrainedModel:
    """Fit the LSTM on scaled sequences (``x`` array<array<double>>, ``y`` double).

    Full batch, Adam, mean squared error; dropout between layers while training. The loss
    of an epoch's forward pass (dropout active, before its update) is recorded at epochs
    1, 1 + every, 1 + 2 * every, ...

    With ``cfg.state_dir`` (a shared folder), the weights and optimiser state are saved
    every ``save_every`` epochs and a rerun resumes from the newest save; since dropout
    masks depend only on (seed, epoch, key), the resumed run equals an uninterrupted one.
    A lost executor only loses its cached block, which Spark rebuilds from the staged input.
    """
    cfg = cfg or TrainConfig()
    ship_by_value(lstm)
    ship_by_value(sys.modules[__name__])
    sc = spark.sparkContext
    blocks, n_seq = stage_training_input(spark, scaled, key, cfg)
    try:
        first = blocks.first()
        n_inputs = first[1].shape[2]
        shapes = lstm.param_shapes(n_inputs, cfg.hidden, cfg.layers)
        order = [nm for nm, _ in shapes]
        theta = lstm.flatten(lstm.init_params(n_inputs, cfg.hidden, cfg.layers, cfg.seed), order)
        adam = lstm.Adam(lr=cfg.lr)
        history = []
        start = 1
        saved = _load_state(spark, cfg.state_dir) if cfg.state_dir else None
        if saved is not None:
            theta = np.asarray(saved["theta"])
            adam.m, adam.v, adam.t = np.asarray(saved["m"]), np.asarray(saved["v"]), saved["t"]
            history = list(zip(saved["hist_epoch"], saved["hist_loss"]))
            start = saved["epoch"] + 1
        alone = blocks.getNumPartitions() == 1
        while start <= cfg.epochs:
            # Up to the next save, at a multiple of save_every.
            steps = range(start, min(cfg.epochs, start + cfg.save_every - 1 - (start - 1) % cfg.save_every) + 1)
            if alone:
                theta, adam, losses = _descend_in_task(blocks, theta, adam, shapes, steps, cfg)
            else:
                theta, adam, losses = _descend(
                    lambda now, epoch: _evaluate(blocks, sc, now, shapes, order, epoch, cfg, training=True),
                    theta, adam, steps, cfg.record_every,
                )
            history += losses
            start = steps[-1] + 1
            if cfg.state_dir and steps[-1] % cfg.save_every == 0 and steps[-1] < cfg.epochs:
                _save_state(spark, cfg.state_dir, steps[-1], theta, adam, history)
        _, sse, n = _evaluate(blocks, sc, theta, shapes, order, cfg.epochs + 1, cfg, training=False)
    finally:
        blocks.unpersist()
    return TrainedModel(lstm.unflatten(theta, shapes), shapes, history, sse / n, n_seq)
