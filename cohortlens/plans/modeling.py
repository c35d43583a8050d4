"""The model workflow over the typed panel: fit encoders and scaler on the training years,
build sequences, train, score, predict the scoring year and report errors.

``ModelWorkflow`` computes each fitted piece once per instance. Fitted statistics are
small and collected (vocabulary labels, 8 means, 14 scaler pairs); data rows never
leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import residual
from cohortlens.model import features as FT
from cohortlens.model.artifacts import Artifacts
from cohortlens.model.scoring import score, score_without_each_input
from cohortlens.model.training import TrainConfig, TrainedModel, params_from_frame, train
from cohortlens.plans.panel import typed_panel_from_tables

PREDICTION_KEYS = ("school_code", "grade", "subgroup")


class ModelWorkflow:
    def __init__(
        self,
        spark: SparkSession,
        typed_panel: DataFrame,
        train_years: Sequence[int] = P.TRAIN_YEARS,
        score_year: int = P.SCORE_YEAR,
    ):
        self.spark = spark
        self.typed_panel = typed_panel
        self.train_years = tuple(train_years)
        self.score_year = score_year

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kw) -> ModelWorkflow:
        return cls(spark, typed_panel_from_tables(spark, tables_dir), **kw)

    @classmethod
    def from_artifacts(cls, spark: SparkSession, typed_panel: DataFrame, saved: Artifacts, **kw) -> ModelWorkflow:
        """A workflow that scores with the encoders and scaler of a stored set; nothing is fitted again."""
        wf = cls(spark, typed_panel, saved.meta.first()["fit_years"], **kw)
        wf.vocabulary, wf.imputer, wf.scaler = saved.vocabulary, saved.imputer, saved.scaler
        return wf

    # --- fitted on the training years ------------------------------------------------

    @cached_property
    def train_rows(self) -> DataFrame:
        return FT.labelled_rows(self.typed_panel, self.train_years)

    @cached_property
    def score_rows(self) -> DataFrame:
        return FT.labelled_rows(self.typed_panel, [self.score_year])

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Fitted once, then held as a small local table so later joins reuse it."""
        fitted = FT.fit_vocabulary(self.train_rows)
        return self.spark.createDataFrame(fitted.collect(), fitted.schema)

    @cached_property
    def imputer(self) -> DataFrame:
        return FT.fit_imputer(self.spark, self.train_rows)

    @cached_property
    def means(self) -> dict[str, float]:
        return FT.imputer_means(self.imputer)

    def features_of(self, rows: DataFrame) -> DataFrame:
        return FT.feature_rows(rows, self.vocabulary, self.means)

    @cached_property
    def train_features(self) -> DataFrame:
        return self.features_of(self.train_rows)

    @cached_property
    def score_features(self) -> DataFrame:
        return self.features_of(self.score_rows)

    @cached_property
    def feature_rows(self) -> DataFrame:
        return self.train_features.unionByName(self.score_features)

    @cached_property
    def sequences(self) -> DataFrame:
        return FT.build_sequences(self.train_features, self.train_years)

    @cached_property
    def scaler(self) -> DataFrame:
        fitted = FT.fit_scaler(self.sequences)
        return self.spark.createDataFrame(fitted.collect(), fitted.schema)

    @cached_property
    def scaler_stats(self) -> FT.ScalerStats:
        return FT.ScalerStats.from_frame(self.scaler)

    @cached_property
    def scaled_sequences(self) -> DataFrame:
        s = self.scaler_stats
        return self.sequences.select(
            "school_code", s.scale_steps("features").alias("x"), s.scale_label("label").alias("y")
        )

    # --- training -----------------------------------------------------------------------

    def train(self, cfg: TrainConfig | None = None) -> TrainedModel:
        return train(self.spark, self.scaled_sequences, "school_code", cfg)

    # --- scoring with frozen weights ----------------------------------------------------------

    def score_sequences(self, weights: DataFrame) -> DataFrame:
        """Every training sequence scored: normalised and unscaled predictions."""
        scored = score(self.spark, self.scaled_sequences, params_from_frame(weights), ["school_code"])
        return scored.select(
            "school_code", "predicted_norm", self.scaler_stats.unscale(F.col("predicted_norm")).alias("predicted")
        )

    @cached_property
    def latest_score_rows(self) -> DataFrame:
        """The scoring year's last row per (school_code, grade, subgroup); null is a value."""
        order = F.struct(*FT.last_row_order())
        keys = list(PREDICTION_KEYS)
        return self.score_features.groupBy(*keys).agg(
            F.max_by(F.struct("features", "label"), order).alias("_last")
        ).select(*keys, "_last.features", "_last.label")

    def predict(self, weights: DataFrame) -> DataFrame:
        """Predictions for the scoring year: actual, predicted and residual per key."""
        s = self.scaler_stats
        steps = self.latest_score_rows.select(
            *PREDICTION_KEYS, "label", F.array(F.col("features")).alias("features")
        ).select(*PREDICTION_KEYS, "label", s.scale_steps("features").alias("x"))
        scored = score(self.spark, steps, params_from_frame(weights), [*PREDICTION_KEYS, "label"])
        pred = s.unscale(F.col("predicted_norm"))
        return scored.select(
            *PREDICTION_KEYS,
            F.col("label").alias("actual_pct_ccr"),
            pred.alias("predicted_pct_ccr"),
            residual(F.col("label"), pred).alias("residual"),
        )

    def input_importance(self, weights: DataFrame) -> DataFrame:
        """Errors of the scoring-year predictions when each input in turn is set to its mean, and when none is.

        All altered copies of a row are scored in one pass of the model. ``mean_shift`` is the mean
        absolute change of the prediction. One row per input; ``pos`` is -1 for ``none``.
        """
        s, params = self.scaler_stats, params_from_frame(weights)
        rows = self.latest_score_rows.select("label", F.array("features").alias("features")).select("label", s.scale_steps("features").alias("x"))
        names = ["none", *P.FEATURE_NAMES]
        shifted = score_without_each_input(self.spark, rows, params, ["label"]).select(
            "label", F.posexplode("predicted_norm").alias("_at", "_norm"), F.col("predicted_norm")[0].alias("_plain")
        )
        error = F.col("label") - s.unscale(F.col("_norm"))
        found = shifted.groupBy("_at").agg(
            F.count("*").alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(s.unscale(F.col("_norm")) - s.unscale(F.col("_plain")))).alias("mean_shift"),
        )
        named = F.get(F.array(*map(F.lit, names)), F.col("_at"))
        return found.select(named.alias("input"), (F.col("_at") - 1).alias("pos"), "n", "mae", "rmse", "mean_shift")


def error_metrics(df: DataFrame, by: Sequence[str] = (), col: str = "residual") -> DataFrame:
    """Row count, mean residual, mean absolute and root mean squared error."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(col).alias("mean_residual"),
        F.avg(F.abs(col)).alias("mae"),
        F.sqrt(F.avg(F.col(col) * F.col(col))).alias("rmse"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def write_predictions(predictions: DataFrame, path: str, mode: str = "error") -> dict:
    """Write predictions as CSV with a header and return their row count, MAE and RMSE.

    An existing ``path`` is an error unless ``mode`` says otherwise (``"overwrite"``).
    """
    predictions.write.mode(mode).option("header", True).csv(path)
    m = error_metrics(predictions).collect()[0]
    return {"n": m["n"], "mae": m["mae"], "rmse": m["rmse"]}
