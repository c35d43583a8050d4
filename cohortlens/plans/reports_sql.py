"""Specification SQL (DuckDB dialect) of the correlation and cohort reports.

Each constant states what one report returns over the delivered tables, registered as
views under their names; the tests compare the Spark reports with them. They are
written for clarity, one ``corr`` per pair, not for speed.
"""

from __future__ import annotations

from cohortlens import presets as P
from cohortlens.plans.panel import DIGITS_SQL, LINKED_PANEL_CTE


def _r(x: str, y: str) -> str:
    return f"CASE WHEN isnan(corr({x}, {y})) THEN NULL ELSE corr({x}, {y}) END"


def _measure_cte(where: str) -> str:
    digits = ", ".join(DIGITS_SQL.format(c=m) + f" AS {m}" for m in P.MEASURES)
    complete = " AND ".join(f"{m} IS NOT NULL" for m in P.MEASURES)
    return (
        "WITH "
        + LINKED_PANEL_CTE
        + f""",
measured AS (
    SELECT year, name, area_type, grade_span, subject, subgroup, grade, type, {digits}
    FROM panel WHERE {where}
),
mrows AS (SELECT * FROM measured WHERE {complete})
"""
    )


HEADLINE = "subgroup = 'ALL' AND grade = 'ALL' AND type = 'ALL' AND area_type = 'Municipality'"
MUNICIPAL_DETAIL = "type = 'ALL' AND area_type = 'Municipality'"
DETAIL = "type = 'ALL'"
TOTALS = "subgroup = 'ALL' AND grade = 'ALL' AND type = 'ALL'"

CRIME_EDU = [(c, e) for c in P.CRIME for e in P.EDU]
EDU_CRIME = [(e, c) for e in P.EDU for c in P.CRIME]


def _pairs_union(pairs, by: list[str], src: str, min_rows: int, xname="x", yname="y") -> str:
    keys = ", ".join(by)
    sel_keys = (keys + ", ") if by else ""
    group = f"GROUP BY {keys}" if by else ""
    having = f"HAVING count(*) >= {min_rows}" if min_rows else ""
    parts = [
        f"SELECT {sel_keys}'{x}' AS {xname}, '{y}' AS {yname}, {_r(x, y)} AS r, count(*) AS n "
        f"FROM {src} {group} {having}"
        for x, y in pairs
    ]
    return "\nUNION ALL\n".join(parts)


def _impact(crime: str) -> str:
    rs = [_r(crime, e) for e in P.EDU]
    num = " + ".join(f"coalesce(abs({r}), 0)" for r in rs)
    den = " + ".join(f"CAST(({r}) IS NOT NULL AS INTEGER)" for r in rs)
    return f"(({num}) / NULLIF({den}, 0))"


MATRIX = [(x, y) for x in P.MEASURES for y in P.MEASURES]

# Per year, all 64 ordered measure pairs over headline rows.
YEARLY_CORR_MATRIX_SQL = _measure_cte(HEADLINE) + _pairs_union(MATRIX, ["year"], "mrows", 0)

# Per year, the five headline pairs with label and sign.
KEY_CORRELATIONS_SQL = (
    _measure_cte(HEADLINE)
    + ", k AS ("
    + _pairs_union(P.KEY_PAIRS, ["year"], "mrows", 0)
    + ") SELECT year, x, y, x || ' vs ' || y AS label, r, "
    "CASE WHEN r < 0 THEN 'negative' WHEN r >= 0 THEN 'non-negative' END AS sign, n FROM k"
)

# One row per year, a column per headline pair.
CORRELATION_TREND_SQL = (
    _measure_cte(HEADLINE)
    + "SELECT year, "
    + ", ".join(f"{_r(x, y)} AS {x}_vs_{y}" for x, y in P.KEY_PAIRS)
    + " FROM mrows GROUP BY year"
)

# Crime against education per (subject, grade span), municipal type-ALL rows.
SPAN_SUBJECT_CORR_SQL = _measure_cte(MUNICIPAL_DETAIL) + _pairs_union(
    CRIME_EDU, ["subject", "grade_span"], "mrows", 3, "crime", "edu_metric"
)

# The 8 x 8 matrix per grade span, municipal type-ALL rows.
SPAN_CORR_MATRIX_SQL = _measure_cte(MUNICIPAL_DETAIL) + _pairs_union(MATRIX, ["grade_span"], "mrows", 3)

# Impact of each crime per (grade span, subject), municipal type-ALL rows.
SPAN_SUBJECT_IMPACT_SQL = (
    _measure_cte(MUNICIPAL_DETAIL)
    + "SELECT grade_span, subject, "
    + ", ".join(f"{_impact(c)} AS {c}" for c in P.CRIME)
    + " FROM mrows GROUP BY grade_span, subject HAVING count(*) >= 3"
)

# The 8 x 8 matrix per (area type, grade span), type-ALL rows.
AREA_SPAN_CORR_MATRIX_SQL = _measure_cte(DETAIL) + _pairs_union(MATRIX, ["area_type", "grade_span"], "mrows", 3)

# Impact of each crime per (area type, grade span, subject).
AREA_SPAN_SUBJECT_IMPACT_SQL = (
    _measure_cte(DETAIL)
    + "SELECT area_type, grade_span, subject, "
    + ", ".join(f"{_impact(c)} AS {c}" for c in P.CRIME)
    + " FROM mrows GROUP BY area_type, grade_span, subject HAVING count(*) >= 3"
)

# Labelled education-versus-crime r per (area type, grade span, subject).
SUBJECT_COMPARISON_SQL = (
    _measure_cte(DETAIL)
    + ", k AS ("
    + _pairs_union(EDU_CRIME, ["area_type", "grade_span", "subject"], "mrows", 3)
    + ") SELECT area_type, grade_span, subject, x || ' vs ' || y AS pair, r, n FROM k"
)

# Mean level and impact of each crime per (area type, grade span).
LEVEL_VS_IMPACT_SQL = (
    _measure_cte(DETAIL)
    + "\nUNION ALL\n".join(
        f"SELECT area_type, grade_span, '{c}' AS crime, avg({c}) AS mean_value, {_impact(c)} AS impact "
        f"FROM mrows GROUP BY area_type, grade_span HAVING count(*) >= 3"
        for c in P.CRIME
    )
)

# Top 20 names per (area type, crime) by mean crime, with impact per grade span.
TOP_ENTITY_IMPACT_SQL = (
    _measure_cte(DETAIL)
    + ", means AS (SELECT area_type, name, count(*) AS n, "
    + ", ".join(f"avg({c}) AS {c}" for c in P.CRIME)
    + " FROM mrows GROUP BY area_type, name HAVING count(*) >= 3),"
    + " long AS ("
    + " UNION ALL ".join(f"SELECT area_type, name, '{c}' AS crime, {c} AS mean_value FROM means" for c in P.CRIME)
    + "), ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY area_type, crime "
    "ORDER BY mean_value DESC, name ASC) AS INTEGER) AS rank FROM long),"
    " kept AS (SELECT * FROM ranked WHERE rank <= 20),"
    " spans AS (SELECT DISTINCT area_type, grade_span FROM mrows),"
    " imp AS ("
    + " UNION ALL ".join(
        f"SELECT area_type, name, grade_span, '{c}' AS crime, "
        f"CASE WHEN count(*) >= 3 THEN {_impact(c)} END AS impact "
        f"FROM mrows GROUP BY area_type, name, grade_span"
        for c in P.CRIME
    )
    + ") SELECT k.area_type, k.crime, k.rank, k.name, k.mean_value, s.grade_span, i.impact "
    "FROM kept k JOIN spans s ON s.area_type = k.area_type "
    "LEFT JOIN imp i ON i.area_type = k.area_type AND i.name = k.name "
    "AND i.grade_span IS NOT DISTINCT FROM s.grade_span AND i.crime = k.crime"
)

_COHORT_CTE = (
    _measure_cte(TOTALS)
    + ", scores AS (SELECT area_type, name, count(*) AS n_rows, "
    + ", ".join(f"avg({c}) AS {c}" for c in P.CRIME)
    + ", "
    + " + ".join(f"avg({c})" for c in P.CRIME)
    + " AS score FROM mrows GROUP BY area_type, name),"
    " ordered AS (SELECT *, row_number() OVER (PARTITION BY area_type ORDER BY score, name) AS up,"
    " row_number() OVER (PARTITION BY area_type ORDER BY score DESC, name DESC) AS down FROM scores),"
    " members AS (SELECT area_type, 'safest' AS cohort, CAST(up AS INTEGER) AS rank, name, score, n_rows, "
    + ", ".join(P.CRIME)
    + " FROM ordered WHERE up <= 10 UNION ALL SELECT area_type, 'most_dangerous', CAST(down AS INTEGER), name, score, n_rows, "
    + ", ".join(P.CRIME)
    + " FROM ordered WHERE down <= 10),"
    " crows AS (SELECT r.*, m.cohort FROM mrows r JOIN members m ON r.area_type = m.area_type AND r.name = m.name)\n"
)

# Safest and most dangerous names per area type.
COHORT_MEMBERS_SQL = _COHORT_CTE + "SELECT area_type, cohort, rank, name, score, n_rows FROM members"

# Long-form crime means of each member.
COHORT_PROFILE_SQL = _COHORT_CTE + " UNION ALL ".join(
    f"SELECT area_type, cohort, name, '{c}' AS crime, {c} AS mean_value FROM members" for c in P.CRIME
)

# Education means over member rows per cohort.
COHORT_OUTCOMES_SQL = _COHORT_CTE + " UNION ALL ".join(
    f"SELECT area_type, cohort, '{e}' AS edu_metric, avg({e}) AS mean_value, count(*) AS n_rows "
    f"FROM crows GROUP BY area_type, cohort"
    for e in P.EDU
)

# Impact per cohort and grade span.
COHORT_IMPACT_SQL = (
    _COHORT_CTE
    + "SELECT area_type, cohort, grade_span, "
    + ", ".join(f"{_impact(c)} AS {c}" for c in P.CRIME)
    + " FROM crows GROUP BY area_type, cohort, grade_span HAVING count(*) >= 3"
)

# Signed r per grade span, cohorts side by side.
COHORT_CONTRAST_SQL = (
    _COHORT_CTE
    + ", pr AS ("
    + _pairs_union(CRIME_EDU, ["area_type", "grade_span", "cohort"], "crows", 3, "crime", "edu_metric")
    + ") SELECT area_type, grade_span, crime, edu_metric, "
    "max(CASE WHEN cohort = 'safest' THEN r END) AS r_safest, "
    "max(CASE WHEN cohort = 'most_dangerous' THEN r END) AS r_most_dangerous "
    "FROM pr GROUP BY area_type, grade_span, crime, edu_metric"
)

# The 8 x 8 matrix per (area type, cohort).
COHORT_CORR_MATRIX_SQL = _COHORT_CTE + _pairs_union(MATRIX, ["area_type", "cohort"], "crows", 3)

_CLASS_CTE = (
    _measure_cte(TOTALS)
    + ", classed AS ("
    "SELECT *, 'Counties' AS area_class FROM mrows WHERE area_type LIKE '%County%' OR area_type LIKE '%county%' "
    "UNION ALL SELECT *, 'Cities' FROM mrows WHERE area_type LIKE '%Municipality%' OR area_type LIKE '%municipality%' "
    "OR area_type LIKE '%City%' OR area_type LIKE '%city%'),"
    " both_present AS (SELECT count(DISTINCT area_class) = 2 AS ok FROM classed)\n"
)

# Counties against cities on each measure's mean.
AREA_CLASS_MEANS_SQL = _CLASS_CTE + " UNION ALL ".join(
    f"SELECT area_class, '{m}' AS measure, avg({m}) AS mean_value, count(*) AS n_rows "
    f"FROM classed WHERE (SELECT ok FROM both_present) GROUP BY area_class"
    for m in P.MEASURES
)

# Impact per grade span and crime, the two classes side by side.
AREA_CLASS_IMPACT_SQL = (
    _CLASS_CTE
    + ", imp AS ("
    + " UNION ALL ".join(
        f"SELECT area_class, grade_span, '{c}' AS crime, {_impact(c)} AS impact FROM classed "
        f"WHERE (SELECT ok FROM both_present) GROUP BY area_class, grade_span HAVING count(*) >= 3"
        for c in P.CRIME
    )
    + ") SELECT grade_span, crime, max(CASE WHEN area_class = 'Counties' THEN impact END) AS counties, "
    "max(CASE WHEN area_class = 'Cities' THEN impact END) AS cities FROM imp GROUP BY grade_span, crime"
)


# Cohorts ranked within each result year and area type.
COHORT_MEMBERS_BY_YEAR_SQL = (
    _measure_cte(TOTALS)
    + ", scores AS (SELECT year, area_type, name, count(*) AS n_rows, "
    + " + ".join(f"avg({c})" for c in P.CRIME)
    + " AS score FROM mrows GROUP BY year, area_type, name),"
    " ordered AS (SELECT *, row_number() OVER (PARTITION BY year, area_type ORDER BY score, name) AS up,"
    " row_number() OVER (PARTITION BY year, area_type ORDER BY score DESC, name DESC) AS down FROM scores) "
    "SELECT year, area_type, 'safest' AS cohort, CAST(up AS INTEGER) AS rank, name, score, n_rows FROM ordered WHERE up <= 10 "
    "UNION ALL SELECT year, area_type, 'most_dangerous', CAST(down AS INTEGER), name, score, n_rows FROM ordered WHERE down <= 10"
)

# Yearly changes of crime against yearly changes of college readiness, per area type.
_CHANGING = (*P.CRIME, P.TARGET)
CRIME_CHANGE_CORRELATIONS_SQL = (
    "WITH " + LINKED_PANEL_CTE + ", m AS (SELECT school_code, subject, grade, subgroup, year, "
    "regexp_replace(area_type, '^\\s+|\\s+$', '', 'g') AS area_type, " + ", ".join(DIGITS_SQL.format(c=c) + f" AS {c}" for c in _CHANGING)
    + " FROM panel WHERE type = 'ALL'), y AS (SELECT school_code, subject, grade, subgroup, area_type, year, "
    + ", ".join(f"avg({c}) AS {c}" for c in _CHANGING)
    + " FROM m WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in (*_CHANGING, "year", "subject", "grade", "subgroup"))
    + " GROUP BY ALL), d AS (SELECT a.area_type, " + ", ".join(f"a.{c} - b.{c} AS {c}" for c in _CHANGING)
    + " FROM y a JOIN y b ON a.year = b.year + 1 AND "
    + " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in ("school_code", "subject", "grade", "subgroup", "area_type")) + ") "
    + " UNION ALL ".join(
        f"SELECT area_type, '{c}' AS crime, {_r(c, P.TARGET)} AS r, count(*) AS n FROM d GROUP BY area_type HAVING count(*) >= 3" for c in P.CRIME
    )
)
