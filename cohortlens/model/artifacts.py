"""One versioned set of model artifacts: vocabulary, imputer means, scaler, feature width,
fit years and weights, stored as small Parquet tables under ``<root>/v<NNNNNN>/``.

A version folder is complete once its ``_COMMITTED`` marker table exists; loading picks the
newest complete version, so a stopped save never shadows the previous set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.stores import list_children, path_exists

PARTS = ("vocabulary", "imputer", "scaler", "meta", "weights")


@dataclass
class Artifacts:
    version: str
    vocabulary: DataFrame | None
    imputer: DataFrame
    scaler: DataFrame
    meta: DataFrame
    weights: DataFrame
    history: DataFrame | None = None


def _versions(spark: SparkSession, root: str) -> list[str]:
    return sorted(n for n in list_children(spark, root) if n.startswith("v") and n[1:].isdigit())


def save_artifacts(
    spark: SparkSession,
    root: str,
    vocabulary: DataFrame,
    imputer: DataFrame,
    scaler: DataFrame,
    weights: DataFrame,
    feature_width: int,
    fit_years,
    history: DataFrame | None = None,
) -> str:
    """Write a new version and return its folder. ``history``: the losses of the training run."""
    existing = _versions(spark, root)
    n = int(existing[-1][1:]) + 1 if existing else 1
    folder = f"{root.rstrip('/')}/v{n:06d}"
    meta = spark.createDataFrame(
        [(f"v{n:06d}", int(feature_width), [int(y) for y in fit_years])],
        "version string, feature_width int, fit_years array<int>",
    )
    for name, df in (("vocabulary", vocabulary), ("imputer", imputer), ("scaler", scaler), ("weights", weights), ("meta", meta), ("history", history)):
        if df is None:
            continue
        df.coalesce(1).write.mode("error").parquet(f"{folder}/{name}")
    meta.coalesce(1).write.mode("error").parquet(f"{folder}/_COMMITTED")
    return folder


def load_artifacts(spark: SparkSession, root: str, version: str | None = None) -> Artifacts:
    """Load a version (default: the newest committed one). The vocabulary is optional."""
    candidates = [version] if version else list(reversed(_versions(spark, root)))
    for v in candidates:
        folder = f"{root.rstrip('/')}/{v}"
        if path_exists(spark, f"{folder}/_COMMITTED"):
            vocab = spark.read.parquet(f"{folder}/vocabulary") if path_exists(spark, f"{folder}/vocabulary") else None
            return Artifacts(
                v,
                vocab,
                spark.read.parquet(f"{folder}/imputer"),
                spark.read.parquet(f"{folder}/scaler"),
                spark.read.parquet(f"{folder}/meta"),
                spark.read.parquet(f"{folder}/weights"),
                spark.read.parquet(f"{folder}/history") if path_exists(spark, f"{folder}/history") else None,
            )
    raise FileNotFoundError(f"no committed artifact version under {root}")


def artifact_summary(a: Artifacts) -> DataFrame:
    """One row per stored part: its name, row count and the set's version."""
    parts = [("vocabulary", a.vocabulary), ("imputer", a.imputer), ("scaler", a.scaler), ("meta", a.meta), ("weights", a.weights), ("history", a.history)]
    out = None
    for name, df in parts:
        if df is None:
            continue
        s = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("artifact"), "n_rows", F.lit(a.version).alias("version")
        )
        out = s if out is None else out.unionByName(s)
    return out
