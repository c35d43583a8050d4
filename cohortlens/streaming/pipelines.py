"""Incremental jobs on newly arriving result files (Structured Streaming).

* ``start_panel_ingest`` links arriving result rows to the directory and crime lookups
  (stream-static joins) and appends them to a year-partitioned panel table through the
  exactly-once file sink: a restart resumes from the checkpoint without loss or double
  count, and no row is dropped for arriving late, since nothing is windowed.
* ``start_scoring`` types, encodes (frozen vocabulary and means) and scores every
  arriving row of the scoring year with the frozen model; each micro-batch is written
  under its own batch id with dynamic partition overwrite, so a replayed batch replaces
  itself. The order columns are kept, and ``drained_predictions`` applies the last-row
  rule on read, so a key's latest row may arrive in any batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens import presets as P
from cohortlens.functions import residual
from cohortlens.model import features as FT
from cohortlens.model.scoring import score
from cohortlens.model.training import params_from_frame
from cohortlens.operators.linkage import latest_listing
from cohortlens.plans.panel import build_panel, type_panel
from cohortlens.session import checkpoint_root
from cohortlens.sources.stores import path_exists, write_partitions


def read_arrivals(spark: SparkSession, landing: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of result rows from Parquet files landing in ``landing``."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def start_panel_ingest(
    arrivals: DataFrame,
    directory: DataFrame,
    area_crime: DataFrame,
    aliases: DataFrame,
    panel_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append linked panel rows for every arriving result row, partitioned by year."""
    linked = build_panel(arrivals, directory, area_crime, aliases)
    w = (
        linked.writeStream.format("parquet")
        .partitionBy("year")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(panel_path)


SCORED_SCHEMA = (
    "school_code string, grade string, subgroup string, received_at timestamp, source_file string, line_no bigint, "
    "features array<double>, label double, predicted_pct_ccr double"
)
SCORED_COLUMNS = tuple(field.split()[0] for field in SCORED_SCHEMA.split(", "))


def start_scoring(
    spark: SparkSession,
    arrivals: DataFrame,
    directory: DataFrame,
    area_crime: DataFrame,
    aliases: DataFrame,
    vocabulary: DataFrame,
    means: dict,
    scaler: FT.ScalerStats,
    weights: DataFrame,
    out_path: str,
    checkpoint: str,
    year: int = P.SCORE_YEAR,
    available_now: bool = True,
) -> StreamingQuery:
    """Score every arriving row of ``year`` with frozen artifacts, one folder per batch.

    The latest listing of each name is chosen once, before the stream starts, not in every batch.
    """
    params = params_from_frame(weights)
    listings = f"{checkpoint_root(spark).rstrip('/')}/latest-listings-{uuid.uuid4().hex[:12]}"
    latest_listing(directory).write.parquet(listings)
    typed = type_panel(build_panel(arrivals, spark.read.parquet(listings), area_crime, aliases))
    rows = FT.labelled_rows(typed, [year])

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        feats = FT.feature_rows(batch, vocabulary, means).withColumn("_steps", F.array("features"))
        steps = feats.select(*SCORED_COLUMNS[:-1], scaler.scale_steps("_steps").alias("x"))
        scored = score(spark, steps, params, list(SCORED_COLUMNS[:-1]))
        out = scored.select(
            *SCORED_COLUMNS[:-1], scaler.unscale(F.col("predicted_norm")).alias("predicted_pct_ccr")
        ).withColumn("batch_id", F.lit(batch_id))
        write_partitions(out, out_path, "batch_id")

    w = rows.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def drained_predictions(spark: SparkSession, out_path: str) -> DataFrame:
    """Predictions per (school_code, grade, subgroup) from every stored batch: the key's
    last row by (received_at, source_file, line_no, features, label). No scored row gives no rows."""
    schema = T.StructType.fromDDL(SCORED_SCHEMA)
    stored = spark.read.schema(schema).parquet(out_path) if path_exists(spark, out_path) else spark.createDataFrame([], schema)
    keys = ["school_code", "grade", "subgroup"]
    order = F.struct(*FT.last_row_order())
    last = stored.groupBy(*keys).agg(F.max_by(F.struct("label", "predicted_pct_ccr"), order).alias("_l"))
    return last.select(
        *keys,
        F.col("_l.label").alias("actual_pct_ccr"),
        F.col("_l.predicted_pct_ccr").alias("predicted_pct_ccr"),
        residual(F.col("_l.label"), F.col("_l.predicted_pct_ccr")).alias("residual"),
    )
