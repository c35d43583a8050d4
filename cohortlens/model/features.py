"""Model inputs: vocabulary, imputer means, feature rows, padded yearly sequences, scaler.

Encoders are fitted once on the training years and reused for scoring, so a label keeps
its index between the two. Everything is a DataFrame job; only the fitted statistics
(tens of numbers, and one row per vocabulary label) are small enough to travel as
literals or broadcast lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import censored_number


#: Labels of one column that are sent to every executor, a few MB at most.
BROADCAST_LABELS = 50_000


def labelled_rows(typed_panel: DataFrame, years: Sequence[int], target: str = P.TARGET) -> DataFrame:
    """Typed panel rows of ``years`` whose target reads (censored rule) as a number."""
    return (
        typed_panel.where(F.col("year").isin(list(years)))
        .withColumn("label", censored_number(target))
        .where(F.col("label").isNotNull())
    )


def fit_vocabulary(rows: DataFrame, columns: Sequence[str] = P.CATEGORICAL_INPUTS) -> DataFrame:
    """``(column, label, idx, n_rows, n_labels)``: labels by row count descending, then label.

    ``n_labels`` is also the index of null and unseen values.
    """
    pairs = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in columns]))
    ).select("col.column", "col.label")
    counts = pairs.where(F.col("label").isNotNull()).groupBy("column", "label").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # One window partition per categorical column over its distinct labels: the
    # vocabulary is what the encoder must hold anyway, so it is bounded by design.
    w = Window.partitionBy("column").orderBy(F.col("n_rows").desc(), F.col("label").asc())
    return counts.select(
        "column",
        "label",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        "n_rows",
        F.count(F.lit(1)).over(Window.partitionBy("column")).cast("int").alias("n_labels"),
    )


def fit_imputer(spark: SparkSession, rows: DataFrame, columns: Sequence[str] = P.NUMERIC_INPUTS) -> DataFrame:
    """``(column, pos, mean, n_values)``: the mean of each numeric input over non-null,
    non-NaN values. Raises ``ValueError`` naming a column that has no value."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        ok = v.isNotNull() & ~F.isnan(v)
        aggs += [F.avg(F.when(ok, v)).alias(f"m_{c}"), F.count_if(ok).alias(f"n_{c}")]
    stats = rows.agg(*aggs).collect()[0]
    empty = [c for c in columns if stats[f"n_{c}"] == 0]
    if empty:
        raise ValueError(f"no value to fit the imputer for column(s): {', '.join(empty)}")
    data = [(c, i, float(stats[f"m_{c}"]), int(stats[f"n_{c}"])) for i, c in enumerate(columns)]
    return spark.createDataFrame(data, "column string, pos int, mean double, n_values bigint")


def imputer_means(imputer: DataFrame) -> dict[str, float]:
    return {r["column"]: r["mean"] for r in imputer.collect()}


def encode(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str] = P.CATEGORICAL_INPUTS) -> DataFrame:
    """Adds ``<column>_idx`` for each categorical column: its vocabulary index, with null
    and unseen labels taking ``n_labels`` (0 for a column with no labels).

    Each lookup is an equi-join with that column's labels. Up to ``BROADCAST_LABELS`` labels
    are broadcast, so the rows are not moved; more are left to the planner.
    """
    sizes = vocabulary_sizes(vocabulary)
    out = df
    for c in columns:
        small = sizes.get(c, 0) <= BROADCAST_LABELS
        v = vocabulary.where(F.col("column") == c).select(
            F.col("label").alias(f"_v_{c}"), F.col("idx").alias(f"_i_{c}")
        )
        out = out.join(F.broadcast(v) if small else v, out[c] == v[f"_v_{c}"], "left")
        out = out.withColumn(
            f"{c}_idx", F.coalesce(F.col(f"_i_{c}"), F.lit(sizes.get(c, 0))).cast("double")
        ).drop(f"_v_{c}", f"_i_{c}")
    return out


def vocabulary_sizes(vocabulary: DataFrame) -> dict[str, int]:
    """Number of labels per column (one small row per categorical column)."""
    rows = vocabulary.groupBy("column").agg(F.max("n_labels").alias("n")).collect()
    return {r["column"]: int(r["n"]) for r in rows}


def impute(c: str, mean: float) -> Column:
    v = F.col(c).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(mean)).otherwise(v)


def feature_rows(
    labelled: DataFrame,
    vocabulary: DataFrame,
    means: dict[str, float],
    numeric: Sequence[str] = P.NUMERIC_INPUTS,
    categorical: Sequence[str] = P.CATEGORICAL_INPUTS,
) -> DataFrame:
    """13-value feature vectors (numerics imputed, then category indices) and the label."""
    enc = encode(labelled, vocabulary, categorical)
    feats = F.array(*[impute(c, means[c]) for c in numeric], *[F.col(f"{c}_idx") for c in categorical])
    return enc.select(
        "year",
        "source_file",
        "line_no",
        "received_at",
        "school_code",
        "grade",
        "subgroup",
        feats.alias("features"),
        "label",
    )


def last_row_order() -> list[Column]:
    """Order that picks a key's last row: arrival, then file and line, then content."""
    return [F.col(c) for c in ("received_at", "source_file", "line_no", "features", "label")]


def build_sequences(
    features: DataFrame,
    years: Sequence[int] = P.TRAIN_YEARS,
    key: str = "school_code",
    width: int = len(P.FEATURE_NAMES),
) -> DataFrame:
    """One padded sequence per key: for each year in order, the features of the key's last
    row of that year, or ``width`` zeros; the label of the last row of its latest year.

    Two aggregations: last row per (key, year) with a partial aggregate before the
    shuffle, then at most ``len(years)`` entries per key.
    """
    order = F.struct(*last_row_order())
    per_year = features.where(F.col("year").isin(list(years))).groupBy(key, "year").agg(
        F.max_by(F.struct("features", "label"), order).alias("_last")
    )
    per_key = per_year.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("year", "_last.features"))).alias("_by_year"),
        F.max_by("_last.label", "year").alias("label"),
        F.count(F.lit(1)).cast("int").alias("n_years"),
    )
    zeros = F.array_repeat(F.lit(0.0), width)
    steps = F.array(*[F.coalesce(F.try_element_at("_by_year", F.lit(y)), zeros) for y in years])
    return per_key.select(key, steps.alias("features"), "label", "n_years")


def sequence_coverage(sequences: DataFrame, n_steps: int = len(P.TRAIN_YEARS)) -> DataFrame:
    """Keys per number of years present, and the padding steps they need."""
    return sequences.groupBy("n_years").agg(F.count(F.lit(1)).alias("n_schools")).select(
        "n_years", "n_schools", (F.col("n_schools") * (n_steps - F.col("n_years"))).alias("n_padded_steps")
    )


def fit_scaler(sequences: DataFrame, names: Sequence[str] = P.FEATURE_NAMES) -> DataFrame:
    """``(pos, name, mean, std)`` per feature position over every step (padding included),
    plus pos -1 for the label; std is the population deviation plus 1e-8."""
    values = sequences.select(F.explode("features").alias("step")).select(
        F.posexplode("step").alias("pos", "value")
    )
    feats = values.groupBy("pos").agg(
        F.avg("value").alias("mean"), (F.stddev_pop("value") + F.lit(1e-8)).alias("std")
    )
    label = sequences.agg(
        F.avg("label").alias("mean"), (F.stddev_pop("label") + F.lit(1e-8)).alias("std")
    ).select(F.lit(-1).alias("pos"), "mean", "std")
    name_arr = F.array(*[F.lit(n) for n in names])
    both = feats.select(F.col("pos").cast("int").alias("pos"), "mean", "std").unionByName(
        label.select(F.col("pos").cast("int").alias("pos"), "mean", "std")
    )
    return both.select(
        "pos",
        F.when(F.col("pos") < 0, F.lit("label")).otherwise(F.get(name_arr, F.col("pos"))).alias("name"),
        "mean",
        "std",
    )


class ScalerStats:
    """Fitted scaler as driver-side numbers (13 + 1 pairs)."""

    def __init__(self, mean: list[float], std: list[float], y_mean: float, y_std: float):
        self.mean, self.std, self.y_mean, self.y_std = mean, std, y_mean, y_std

    @classmethod
    def from_frame(cls, scaler: DataFrame) -> ScalerStats:
        rows = sorted(scaler.collect(), key=lambda r: r["pos"])
        lab = rows[0]
        feats = rows[1:]
        return cls([r["mean"] for r in feats], [r["std"] for r in feats], lab["mean"], lab["std"])

    def scale_steps(self, col: str = "features") -> Column:
        """``(x - mean) / std`` per position, for an ``array<array<double>>`` column."""
        mean = F.array(*[F.lit(float(m)) for m in self.mean])
        std = F.array(*[F.lit(float(s)) for s in self.std])
        return F.transform(
            F.col(col),
            lambda step: F.transform(step, lambda v, i: (v - F.get(mean, i)) / F.get(std, i)),
        )

    def scale_label(self, col: str = "label") -> Column:
        return (F.col(col) - F.lit(self.y_mean)) / F.lit(self.y_std)

    def unscale(self, c: Column) -> Column:
        return c * F.lit(self.y_std) + F.lit(self.y_mean)
