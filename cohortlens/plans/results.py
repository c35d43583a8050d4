"""Cleaning the delivered result rows: dropping repeated rows and keeping the current
version of re-sent lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import presets as P
from cohortlens.operators.rows import drop_all_duplicates, last_per_key
from cohortlens.sources.stores import merge_by_key


def drop_repeated_rows(assessments: DataFrame) -> DataFrame:
    """Rows that occur exactly once; every copy of a repeated row is removed."""
    return drop_all_duplicates(assessments)


def current_result_rows(assessments: DataFrame) -> DataFrame:
    """For each (source_file, line_no), its latest received version.

    Among versions received at the same time the greatest ``pct_ccr`` text wins (null
    lowest); the remaining columns break any further tie, so exact repeats collapse to
    one and the result is the same however the input is split. Idempotent.

    Most lines are delivered once, so rows are gathered after the shuffle only.
    """
    keys = ["source_file", "line_no"]
    rest = [c for c in assessments.columns if c not in keys + ["received_at", "pct_ccr"]]
    return last_per_key(assessments.repartition(*keys), keys, ["received_at", "pct_ccr", *rest])


def current_readiness(assessments: DataFrame) -> DataFrame:
    """``current_result_rows`` with the columns up to ``subgroup`` and college readiness only.

    The other columns come last in the order of versions. They decide only between versions that are
    equal in all columns kept here, so they need not be shuffled.
    """
    kept = P.ASSESSMENT_COLUMNS[: P.ASSESSMENT_COLUMNS.index("subgroup") + 1]
    return current_result_rows(assessments.select(*kept, P.TARGET))


def merge_current_results(spark: SparkSession, updates: DataFrame, table_dir: str) -> str:
    """Upsert newly delivered rows into the stored current-results table."""
    return merge_by_key(spark, updates.select(*P.ASSESSMENT_COLUMNS), table_dir, current_result_rows)


# Specification SQL (DuckDB dialect): every row that occurs exactly once (null equals null).
DROP_REPEATED_ROWS_SQL = (
    "SELECT * EXCLUDE (copies) FROM (SELECT *, count(*) OVER (PARTITION BY "
    + ", ".join(P.ASSESSMENT_COLUMNS)
    + ") AS copies FROM assessments) WHERE copies = 1"
)

# Specification SQL: the latest version of each delivered line.
CURRENT_RESULT_ROWS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY "
    + ", ".join(
        f"{c} DESC NULLS LAST"
        for c in ["received_at", "pct_ccr"]
        + [c for c in P.ASSESSMENT_COLUMNS if c not in ("source_file", "line_no", "received_at", "pct_ccr")]
    )
    + ") AS rn FROM assessments) WHERE rn = 1"
)
