"""Exploring stored predictions: the current prediction per key, filters, a repeatable
sample, error summaries, residual bounds and rankings, and choice lists.

The rankings are global top-k (``TakeOrderedAndProject``) or windows over small
aggregated frames (one row per subgroup or per choice value), never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import entity_label, residual
from cohortlens.operators.ranking import dense_positions, top_k
from cohortlens.operators.rows import earliest_rows, first_per_key, last_per_key
from cohortlens.plans.modeling import error_metrics

KEYS = ("school_code", "grade", "subgroup")
PRED_COLS = (*KEYS, "actual_pct_ccr", "predicted_pct_ccr", "residual")


def current_predictions(log: DataFrame) -> DataFrame:
    """Latest stored prediction per (school_code, grade, subgroup): greatest scored_at,
    then greatest run_id, then least predicted value; with its residual."""
    latest = last_per_key(
        log.select(*KEYS, "actual_pct_ccr", "predicted_pct_ccr", "run_id", "scored_at"),
        list(KEYS),
        [F.col("scored_at"), F.col("run_id"), -F.col("predicted_pct_ccr"), F.col("actual_pct_ccr")],
    )
    return latest.select(
        *KEYS,
        "actual_pct_ccr",
        "predicted_pct_ccr",
        residual("actual_pct_ccr", "predicted_pct_ccr").alias("residual"),
        "run_id",
        "scored_at",
    )


def filter_predictions(
    current: DataFrame,
    q: str = "^01",
    grades: Sequence[str] = ("03", "04"),
    subgroups: Sequence[str] = (),
    lo: float = -10.0,
    hi: float = 10.0,
) -> DataFrame:
    """Rows whose school code matches regex ``q`` (case ignored, anywhere), whose grade and
    subgroup are in the lists (an empty list means no filter), and ``lo <= residual <= hi``."""
    cond = F.col("school_code").rlike("(?i)" + q) & F.col("residual").between(lo, hi)
    if grades:
        cond = cond & F.col("grade").isin(list(grades))
    if subgroups:
        cond = cond & F.col("subgroup").isin(list(subgroups))
    return current.where(cond).select(*PRED_COLS)


def sample_order(seed: int, keys: Sequence[str]) -> list[Column]:
    """A seeded pseudo-random total order on key columns: a hash of the key, then the key."""
    return [F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), *[F.col(k) for k in keys]]


def prediction_sample(current: DataFrame, n: int = 5000, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows, the same for the same seed however the input is split.

    The key hash spreads rows uniformly, so no school, grade or subgroup is favoured.
    """
    cols = [*KEYS, "actual_pct_ccr", "predicted_pct_ccr"]
    return current.orderBy(*sample_order(seed, KEYS)).limit(n).select(*cols)


def prediction_error_metrics(log: DataFrame) -> DataFrame:
    """Error summary per scoring run over every stored row, plus run 'CURRENT' over the
    current predictions."""
    with_res = log.withColumn("residual", residual("actual_pct_ccr", "predicted_pct_ccr"))
    per_run = error_metrics(with_res, ["run_id"])
    cur = error_metrics(current_predictions(log)).select(F.lit("CURRENT").alias("run_id"), "*")
    return per_run.unionByName(cur)


def residual_bounds(current: DataFrame) -> DataFrame:
    """Floor of the least residual, ceiling of the greatest, and rows with a residual."""
    return current.agg(
        F.floor(F.min("residual")).cast("bigint").alias("residual_floor"),
        F.ceil(F.max("residual")).cast("bigint").alias("residual_ceil"),
        F.count("residual").alias("n"),
    )


def school_index(panel_year: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct school codes sorted as text, with the name of each code's first row and a
    display label. Falls back to the prediction log's codes when the year has no rows."""
    if panel_year.isEmpty():
        codes = log.select("school_code").distinct().withColumn("name", F.lit(None).cast("string"))
    else:
        codes = first_per_key(
            earliest_rows(panel_year, "school_code", "received_at").select("school_code", "name", "received_at", "source_file", "line_no"),
            ["school_code"],
            ["received_at", "source_file", "line_no", "name"],
        ).select("school_code", "name")
    return codes.select("school_code", "name", entity_label("school_code", "name").alias("label")).orderBy(
        "school_code"
    )


def residual_rank_school(current: DataFrame, index: DataFrame, k: int = 10) -> DataFrame:
    """The k schools with the highest and the k with the lowest mean residual, named."""
    per_school = current.groupBy("school_code").agg(
        F.avg("residual").alias("mean_residual"), F.count(F.lit(1)).alias("n")
    )
    top = top_k(per_school, [F.col("mean_residual").desc(), F.col("school_code").asc()], k).withColumn(
        "direction", F.lit("top")
    )
    bottom = top_k(per_school, [F.col("mean_residual").asc(), F.col("school_code").asc()], k).withColumn(
        "direction", F.lit("bottom")
    )
    both = top.unionByName(bottom)
    names = index.select("school_code", "name")
    return both.join(names, "school_code", "left").select(
        "direction", F.col("rank").cast("int").alias("rank"), "school_code", "name", "mean_residual", "n"
    )


def residual_rank_subgroup(current: DataFrame) -> DataFrame:
    """Subgroups ranked by mean residual, highest (most under-predicted) first."""
    per = current.groupBy("subgroup").agg(F.avg("residual").alias("mean_residual"), F.count(F.lit(1)).alias("n"))
    # One row per subgroup: a small categorical set, so a whole-frame window is cheap.
    w = Window.orderBy(F.col("mean_residual").desc(), F.col("subgroup").asc())
    return per.select("subgroup", F.row_number().over(w).cast("int").alias("rank"), "mean_residual", "n")


def residual_rank_by_column(current: DataFrame, column: str = "grade", k: int = 5, descending: bool = True) -> DataFrame:
    """The ``k`` groups of a column with the highest mean residual, or the lowest if not ``descending``."""
    mean = F.col("mean_residual")
    per = current.groupBy(F.col(column).alias("value")).agg(F.avg("residual").alias("mean_residual"), F.count(F.lit(1)).alias("n"))
    ranked = top_k(per, [mean.desc() if descending else mean.asc(), F.col("value").asc()], k)
    return ranked.select(F.lit(column).alias("column"), "value", F.col("rank").cast("int").alias("rank"), "mean_residual", "n")


def prediction_filter_options(current: DataFrame, columns: Sequence[str] = ("grade", "subgroup")) -> DataFrame:
    """Distinct values per choice column, numbered from 0 in text order, with row counts."""
    pairs = current.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    ).select("col.column", "col.value")
    counted = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return dense_positions(counted, ["column"], [F.col("value").asc()], "pos").select(
        "column", "value", "pos", "n_rows"
    )


# Specification SQL (DuckDB dialect) over the prediction log and the linked panel.
_CURRENT_CTE = (
    "cur AS (SELECT school_code, grade, subgroup, actual_pct_ccr, predicted_pct_ccr, "
    "actual_pct_ccr - predicted_pct_ccr AS residual, run_id, scored_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY school_code, grade, subgroup ORDER BY scored_at DESC, "
    "run_id DESC, predicted_pct_ccr ASC, actual_pct_ccr DESC) AS rn FROM prediction_log) WHERE rn = 1)"
)

CURRENT_PREDICTIONS_SQL = "WITH " + _CURRENT_CTE + " SELECT * FROM cur"

FILTER_PREDICTIONS_SQL = (
    "WITH " + _CURRENT_CTE + " SELECT school_code, grade, subgroup, actual_pct_ccr, predicted_pct_ccr, residual "
    "FROM cur WHERE regexp_matches(school_code, '^01', 'i') AND grade IN ('03', '04') AND residual BETWEEN -10 AND 10"
)

_METRICS = (
    "count(*) AS n, avg(r) AS mean_residual, avg(abs(r)) AS mae, sqrt(avg(r * r)) AS rmse"
)
PREDICTION_ERROR_METRICS_SQL = (
    "WITH " + _CURRENT_CTE + " SELECT run_id, " + _METRICS + " FROM (SELECT run_id, actual_pct_ccr - predicted_pct_ccr AS r "
    "FROM prediction_log) GROUP BY run_id UNION ALL SELECT 'CURRENT', " + _METRICS + " FROM (SELECT residual AS r FROM cur)"
)

RESIDUAL_BOUNDS_SQL = (
    "WITH " + _CURRENT_CTE + " SELECT CAST(floor(min(residual)) AS BIGINT) AS residual_floor, "
    "CAST(ceil(max(residual)) AS BIGINT) AS residual_ceil, count(residual) AS n FROM cur"
)


def _school_index_sql() -> str:
    from cohortlens.plans.panel import LINKED_PANEL_CTE

    return (
        "WITH " + LINKED_PANEL_CTE + ", y AS (SELECT * FROM panel WHERE year = 2024), "
        "f AS (SELECT school_code, name FROM (SELECT school_code, name, row_number() OVER (PARTITION BY school_code "
        "ORDER BY received_at, source_file, line_no, name NULLS FIRST) AS rn FROM y) WHERE rn = 1), "
        "codes AS (SELECT * FROM f UNION ALL SELECT DISTINCT school_code, CAST(NULL AS VARCHAR) FROM prediction_log "
        "WHERE NOT EXISTS (SELECT 1 FROM y)) "
        "SELECT school_code, name, CASE WHEN name IS NULL OR trim(name) = '' THEN school_code "
        "ELSE school_code || ' — ' || name END AS label FROM codes"
    )


SCHOOL_INDEX_SQL = _school_index_sql()

RESIDUAL_RANK_SCHOOL_SQL = (
    "WITH " + _CURRENT_CTE + ", idx AS (" + SCHOOL_INDEX_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + ")), "
    "per AS (SELECT school_code, avg(residual) AS mean_residual, count(*) AS n FROM cur GROUP BY school_code), "
    "ranked AS (SELECT 'top' AS direction, CAST(row_number() OVER (ORDER BY mean_residual DESC, school_code) AS INTEGER) AS rank, * FROM per "
    "UNION ALL SELECT 'bottom', CAST(row_number() OVER (ORDER BY mean_residual ASC, school_code) AS INTEGER), * FROM per) "
    "SELECT r.direction, r.rank, r.school_code, i.name, r.mean_residual, r.n FROM ranked r "
    "LEFT JOIN idx i ON i.school_code = r.school_code WHERE r.rank <= 10"
)

RESIDUAL_RANK_SUBGROUP_SQL = (
    "WITH " + _CURRENT_CTE + ", per AS (SELECT subgroup, avg(residual) AS mean_residual, count(*) AS n FROM cur GROUP BY subgroup) "
    "SELECT subgroup, CAST(row_number() OVER (ORDER BY mean_residual DESC, subgroup) AS INTEGER) AS rank, mean_residual, n FROM per"
)

RESIDUAL_RANK_BY_COLUMN_SQL = (
    "WITH " + _CURRENT_CTE + ", per AS (SELECT grade AS value, avg(residual) AS mean_residual, count(*) AS n FROM cur GROUP BY grade) "
    "SELECT 'grade' AS \"column\", value, CAST(row_number() OVER (ORDER BY mean_residual DESC, value) AS INTEGER) AS rank, "
    "mean_residual, n FROM per ORDER BY rank LIMIT 5"
)

PREDICTION_FILTER_OPTIONS_SQL = (
    "WITH " + _CURRENT_CTE + ", v AS (SELECT 'grade' AS col, grade AS value FROM cur UNION ALL SELECT 'subgroup', subgroup FROM cur), "
    "c AS (SELECT col, value, count(*) AS n_rows FROM v GROUP BY col, value) "
    "SELECT col AS \"column\", value, CAST(row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS INTEGER) AS pos, n_rows FROM c"
)
