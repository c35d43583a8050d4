"""Scoring sequences with frozen weights, on Arrow batches inside Spark tasks.

The weights (a few hundred KB) are broadcast once; each task runs the NumPy forward
pass without dropout over whole Arrow batches via ``mapInPandas``.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.model import lstm
from cohortlens.model.shipping import ship_by_value


def _scored(spark: SparkSession, df: DataFrame, params: dict, keep_cols: Sequence[str], x_col: str, out: T.StructField, predict) -> DataFrame:
    """``keep_cols`` and the field ``out``, which holds ``predict(params, x)`` for each batch of sequences."""
    ship_by_value(lstm)
    ship_by_value(sys.modules[__name__])
    bc = spark.sparkContext.broadcast(params)
    keep_cols = list(keep_cols)

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack([np.stack(v) for v in pdf[x_col]]).astype(np.float64)
            found = pdf[keep_cols].copy()
            found[out.name] = predict(bc.value, x)
            yield found

    return df.select(*keep_cols, x_col).mapInPandas(run, T.StructType([*df.select(*keep_cols).schema.fields, out]))


def score(
    spark: SparkSession,
    df: DataFrame,
    params: dict,
    keep_cols: Sequence[str],
    x_col: str = "x",
    out_col: str = "predicted_norm",
) -> DataFrame:
    """``keep_cols`` plus the model output for the sequences in ``x_col`` (array<array<double>>)."""
    return _scored(spark, df, params, keep_cols, x_col, T.StructField(out_col, T.DoubleType()), lstm.predict)


def without_each_input(params: dict, x: np.ndarray) -> list[np.ndarray]:
    """Outputs for each sequence as it is, then with its first, second, ... input set to 0 in all steps."""
    n, _, width = x.shape
    copies = np.repeat(x[:, None], width + 1, axis=1)
    copies[:, np.arange(1, width + 1), :, np.arange(width)] = 0.0
    return list(lstm.predict(params, copies.reshape(-1, *x.shape[1:])).reshape(n, width + 1))


def score_without_each_input(
    spark: SparkSession, df: DataFrame, params: dict, keep_cols: Sequence[str], x_col: str = "x", out_col: str = "predicted_norm"
) -> DataFrame:
    """``keep_cols`` plus an array of outputs: the plain one, then one for each input set to 0, its mean."""
    return _scored(spark, df, params, keep_cols, x_col, T.StructField(out_col, T.ArrayType(T.DoubleType())), without_each_input)


def score_local(params: dict, x: np.ndarray) -> np.ndarray:
    """Forward pass for an in-memory batch (used by tests)."""
    y, _ = lstm.forward(params, np.asarray(x, dtype=np.float64))
    return y
