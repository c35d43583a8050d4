"""Specification SQL (DuckDB dialect) of the model inputs, used by the tests to check the
vocabulary, imputer, feature rows, sequences, their coverage and the scaler."""

from __future__ import annotations

from cohortlens import presets as P
from cohortlens.plans.panel import CENSORED_SQL, TYPED_PANEL_SQL

_TRAIN = ", ".join(str(y) for y in P.TRAIN_YEARS)
_ALL = ", ".join(str(y) for y in (*P.TRAIN_YEARS, P.SCORE_YEAR))

_BASE = (
    "WITH tp AS (" + TYPED_PANEL_SQL + "), "
    "lab AS (SELECT *, " + CENSORED_SQL.format(c="pct_ccr") + " AS label FROM tp), "
    f"trl AS (SELECT * FROM lab WHERE year IN ({_TRAIN}) AND label IS NOT NULL), "
    f"allrows AS (SELECT * FROM lab WHERE year IN ({_ALL}) AND label IS NOT NULL), "
    "pairs AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS label FROM trl" for c in P.CATEGORICAL_INPUTS)
    + "), counted AS (SELECT col, label, count(*) AS n_rows FROM pairs WHERE label IS NOT NULL GROUP BY col, label), "
    "vocab AS (SELECT col, label, CAST(row_number() OVER (PARTITION BY col ORDER BY n_rows DESC, label ASC) - 1 AS INTEGER) AS idx, "
    "n_rows, CAST(count(*) OVER (PARTITION BY col) AS INTEGER) AS n_labels FROM counted), "
    "means AS (SELECT "
    + ", ".join(
        f"avg(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS m_{c}, "
        f"count(*) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS n_{c}"
        for c in P.NUMERIC_INPUTS
    )
    + " FROM trl), "
    "sizes AS (SELECT "
    + ", ".join(
        f"coalesce((SELECT max(n_labels) FROM vocab WHERE col = '{c}'), 0) AS s_{c}" for c in P.CATEGORICAL_INPUTS
    )
    + "), "
    "feat AS (SELECT r.year, r.source_file, r.line_no, r.received_at, r.school_code, r.grade, r.subgroup, ["
    + ", ".join(
        f"coalesce(CASE WHEN isnan(CAST(r.{c} AS DOUBLE)) THEN NULL ELSE CAST(r.{c} AS DOUBLE) END, m.m_{c})"
        for c in P.NUMERIC_INPUTS
    )
    + ", "
    + ", ".join(f"CAST(coalesce(v_{c}.idx, s.s_{c}) AS DOUBLE)" for c in P.CATEGORICAL_INPUTS)
    + "] AS features, r.label FROM allrows r CROSS JOIN means m CROSS JOIN sizes s "
    + " ".join(
        f"LEFT JOIN vocab v_{c} ON v_{c}.col = '{c}' AND v_{c}.label = r.{c}" for c in P.CATEGORICAL_INPUTS
    )
    + "), "
    f"lastrow AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY school_code, year ORDER BY "
    "received_at DESC, source_file DESC, line_no DESC, features DESC, label DESC) AS rn "
    f"FROM feat WHERE year IN ({_TRAIN})) WHERE rn = 1), "
    "seq AS (SELECT school_code, ["
    + ", ".join(
        f"coalesce(max(features) FILTER (WHERE year = {y}), list_resize([]::DOUBLE[], 13, 0.0))" for y in P.TRAIN_YEARS
    )
    + "] AS features, arg_max(label, year) AS label, CAST(count(*) AS INTEGER) AS n_years FROM lastrow GROUP BY school_code)\n"
)

# Labels per categorical input, most frequent first.
FIT_VOCABULARY_SQL = _BASE + 'SELECT col AS "column", label, idx, n_rows, n_labels FROM vocab'

# Training mean of each numeric input.
FIT_IMPUTER_SQL = _BASE + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i} AS pos, m_{c} AS mean, n_{c} AS n_values FROM means"
    for i, c in enumerate(P.NUMERIC_INPUTS)
)

# Feature vectors of training and scoring rows.
FEATURE_ROWS_SQL = _BASE + "SELECT * FROM feat"

# One padded sequence per school.
TRAINING_SEQUENCES_SQL = _BASE + "SELECT * FROM seq"

# Schools per number of years present.
SEQUENCE_COVERAGE_SQL = (
    _BASE + "SELECT n_years, count(*) AS n_schools, count(*) * (3 - n_years) AS n_padded_steps FROM seq GROUP BY n_years"
)

# Per-position mean and population std (+1e-8) over all steps, and the label's.
FIT_SCALER_SQL = (
    _BASE
    + ", steps AS (SELECT unnest(features) AS step FROM seq), "
    "vals AS (SELECT generate_subscripts(step, 1) - 1 AS pos, unnest(step) AS v FROM steps), "
    "names AS (SELECT unnest(["
    + ", ".join(f"'{n}'" for n in P.FEATURE_NAMES)
    + "]) AS name, generate_subscripts(["
    + ", ".join(f"'{n}'" for n in P.FEATURE_NAMES)
    + "], 1) - 1 AS pos) "
    "SELECT CAST(v.pos AS INTEGER) AS pos, n.name, avg(v.v) AS mean, stddev_pop(v.v) + 1e-8 AS std "
    "FROM vals v JOIN names n ON n.pos = v.pos GROUP BY v.pos, n.name "
    "UNION ALL SELECT -1, 'label', avg(label), stddev_pop(label) + 1e-8 FROM seq"
)
