"""What-if requests: complete each request from the school's own data, score it with the
frozen model, and set it beside the stored actual.

Every request is one row of a scenario table, so the whole table is completed and scored
in one plan: a first-row-per-school aggregate, equi-joins and one ``mapInPandas`` pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import residual
from cohortlens.model import features as FT
from cohortlens.model.scoring import score
from cohortlens.model.training import params_from_frame
from cohortlens.operators.rows import earliest_rows, first_per_key

KEYS = ("school_code", "grade", "subgroup")
FALLBACK = {"ratio": 15.0}  # fixed fallback of a numeric input with no value; 0 otherwise
DEFAULT_LABEL = "ALL"  # fallback of grade, subgroup and subject when the vocabulary is empty
NUMERIC = [c for c in P.NUMERIC_INPUTS if c != "year"]
OUT_COLUMNS = ("scenario_id", "school_code", *P.NUMERIC_INPUTS, *P.CATEGORICAL_INPUTS)


def first_school_rows(typed_year: DataFrame) -> DataFrame:
    """Each school's first row of the year: least (received_at, source_file, line_no),
    ties to the least lower-cased area name (nulls first), then the remaining inputs."""
    cols = [*NUMERIC, *P.CATEGORICAL_INPUTS]
    keyed = earliest_rows(typed_year, "school_code", "received_at").select(
        "school_code", "received_at", "source_file", "line_no", F.lower("area_name").alias("_area"), *cols,
    )
    first = first_per_key(
        keyed, ["school_code"], ["received_at", "source_file", "line_no", "_area", *cols]
    )
    return first.select("school_code", *[F.col(c).alias(f"_row_{c}") for c in cols])


def top_labels(vocabulary: DataFrame) -> dict[str, str]:
    """The index-0 label of each categorical column (one row per column)."""
    return {r["column"]: r["label"] for r in vocabulary.where(F.col("idx") == 0).collect()}


def scenario_defaults(
    scenarios: DataFrame, typed_year: DataFrame, vocabulary: DataFrame, year: int = P.SCORE_YEAR
) -> DataFrame:
    """Complete each request: its own inputs, else the school's first row of ``year``, else
    fixed fallbacks; categorical fallbacks come from the vocabulary."""
    top = top_labels(vocabulary)
    rows = first_school_rows(typed_year)
    j = scenarios.join(rows, "school_code", "left")
    out = {"year": F.coalesce(F.col("year"), F.lit(year)).cast("int")}
    for c in NUMERIC:
        out[c] = F.coalesce(F.col(c), F.col(f"_row_{c}"), F.lit(FALLBACK.get(c, 0.0))).cast("double")
    for c in ("grade", "subgroup", "subject"):
        out[c] = F.coalesce(F.col(c), F.lit(top.get(c, DEFAULT_LABEL)))
    for c in ("county", "city"):
        out[c] = F.coalesce(F.col(c), F.col(f"_row_{c}"))
    done = j.select("scenario_id", "school_code", *[v.alias(k) for k, v in out.items()])
    # A county or city that is null or outside the vocabulary becomes the index-0 label.
    for c in ("county", "city"):
        known = vocabulary.where(F.col("column") == c).select(F.col("label").alias(f"_k_{c}"))
        done = done.join(known, done[c] == known[f"_k_{c}"], "left").withColumn(
            c, F.when(F.col(f"_k_{c}").isNotNull(), F.col(c)).otherwise(F.lit(top.get(c)))
        ).drop(f"_k_{c}")
    return done.select(*OUT_COLUMNS)


def earliest_actuals(log: DataFrame) -> DataFrame:
    """Per (school_code, grade, subgroup): the stored row with the earliest scored_at,
    ties to the least run_id, then the least predicted value."""
    first = first_per_key(
        log.select(*KEYS, "actual_pct_ccr", "run_id", "scored_at", "predicted_pct_ccr"),
        list(KEYS),
        ["scored_at", "run_id", "predicted_pct_ccr", "actual_pct_ccr"],
    )
    return first.select(*KEYS, "actual_pct_ccr", "run_id")


def scenario_actuals(scenarios: DataFrame, log: DataFrame) -> DataFrame:
    """The stored actual of each request's school, grade and subgroup (exact text; a null
    grade or subgroup never matches)."""
    a = earliest_actuals(log).withColumn("_hit", F.lit(True))
    j = scenarios.select("scenario_id", *KEYS).join(a, list(KEYS), "left")
    return j.select(
        "scenario_id", F.coalesce("_hit", F.lit(False)).alias("matched"), "actual_pct_ccr", "run_id"
    )


def score_scenarios(
    spark: SparkSession,
    defaults: DataFrame,
    vocabulary: DataFrame,
    scaler: FT.ScalerStats,
    weights: DataFrame,
    log: DataFrame,
) -> DataFrame:
    """Predict each completed request with one step of the frozen model.

    A null numeric takes the scaler mean of its position (so it scales to 0); unseen
    categories take ``n_labels``.
    """
    enc = FT.encode(defaults, vocabulary, P.CATEGORICAL_INPUTS)
    nums = [
        F.coalesce(F.col(c).cast("double"), F.lit(float(scaler.mean[i])))
        for i, c in enumerate(P.NUMERIC_INPUTS)
    ]
    feats = F.array(*nums, *[F.col(f"{c}_idx") for c in P.CATEGORICAL_INPUTS])
    steps = enc.select("scenario_id", *KEYS, F.array(feats).alias("features")).select(
        "scenario_id", *KEYS, scaler.scale_steps("features").alias("x")
    )
    scored = score(spark, steps, params_from_frame(weights), ["scenario_id", *KEYS])
    pred = scaler.unscale(F.col("predicted_norm"))
    actual = earliest_actuals(log).select(*KEYS, "actual_pct_ccr")
    j = scored.withColumn("predicted_pct_ccr", pred).join(actual, list(KEYS), "left")
    return j.select(
        "scenario_id",
        "predicted_pct_ccr",
        "actual_pct_ccr",
        residual("actual_pct_ccr", "predicted_pct_ccr").alias("residual"),
    )


# Specification SQL (DuckDB dialect): the stored actual of each request.
SCENARIO_ACTUALS_SQL = (
    "WITH first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY school_code, grade, subgroup "
    "ORDER BY scored_at, run_id, predicted_pct_ccr, actual_pct_ccr) AS rn FROM prediction_log) WHERE rn = 1) "
    "SELECT s.scenario_id, f.school_code IS NOT NULL AS matched, f.actual_pct_ccr, f.run_id FROM scenarios s "
    "LEFT JOIN first f ON f.school_code = s.school_code AND f.grade = s.grade AND f.subgroup = s.subgroup"
)


def _scenario_defaults_sql() -> str:
    from cohortlens.model.features_sql import _BASE

    nums = [c for c in P.NUMERIC_INPUTS if c != "year"]
    cats = list(P.CATEGORICAL_INPUTS)
    return (
        _BASE
        + ", y AS (SELECT * FROM tp WHERE year = 2024), "
        "fr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY school_code ORDER BY received_at, source_file, "
        "line_no, lower(area_name) NULLS FIRST, "
        + ", ".join(f"{c} NULLS FIRST" for c in nums + cats)
        + ") AS rn FROM y) WHERE rn = 1), "
        "top AS (SELECT "
        + ", ".join(f"(SELECT label FROM vocab WHERE col = '{c}' AND idx = 0) AS t_{c}" for c in cats)
        + "), "
        "d AS (SELECT s.scenario_id, s.school_code, CAST(coalesce(s.year, 2024) AS INTEGER) AS year, "
        + ", ".join(
            f"CAST(coalesce(s.{c}, r.{c}, {FALLBACK.get(c, 0.0)}) AS DOUBLE) AS {c}" for c in nums
        )
        + ", "
        + ", ".join(f"coalesce(s.{c}, t.t_{c}, 'ALL') AS {c}" for c in ("grade", "subgroup", "subject"))
        + ", "
        + ", ".join(f"coalesce(s.{c}, r.{c}) AS {c}_raw" for c in ("county", "city"))
        + ", t.t_county, t.t_city FROM scenarios s LEFT JOIN fr r ON r.school_code = s.school_code CROSS JOIN top t) "
        "SELECT scenario_id, school_code, year, "
        + ", ".join(nums)
        + ", grade, subgroup, "
        "CASE WHEN EXISTS (SELECT 1 FROM vocab v WHERE v.col = 'county' AND v.label = d.county_raw) THEN county_raw ELSE t_county END AS county, "
        "CASE WHEN EXISTS (SELECT 1 FROM vocab v WHERE v.col = 'city' AND v.label = d.city_raw) THEN city_raw ELSE t_city END AS city, "
        "subject FROM d"
    )


SCENARIO_DEFAULTS_SQL = _scenario_defaults_sql()
