"""Schools, subgroups and predictions set against a yardstick: the county's own crime counts, all
students of the same test, or last year's result. Also the county of every school name.

Every table is averaged or reduced to one row per key before it is joined, so that joins move
groups and not delivered rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.enrich.county import APPLY_COUNTY_ANSWERS_SQL, apply_county_answers
from cohortlens.functions import censored_number, digits_number, strip_ws, year_from_name
from cohortlens.plans.panel import CENSORED_SQL, DIGITS_SQL, LINKED_PANEL_CTE, school_county_map
from cohortlens.plans.predictions import CURRENT_PREDICTIONS_SQL, KEYS
from cohortlens.plans.results import CURRENT_RESULT_ROWS_SQL


def _county_key(name: Column | str) -> Column:
    """``name`` in lower case, without space around it and without a final " county"; null if blank."""
    key = F.regexp_replace(strip_ws(F.lower(name)), " county$", "")
    return F.when(key != "", key)


def county_year_summary(results: DataFrame, directory: DataFrame, area_crime: DataFrame) -> DataFrame:
    """Per county and year: number of schools, mean college readiness and the county's own crime counts.

    ``results`` holds the current version of each delivered row; only rows over all students, grades
    and types count. Schools need a listing with a county, but no crime report of their town.
    """
    counties = school_county_map(directory).select("name", _county_key("county").alias("county")).where("county IS NOT NULL")
    rows = results.where("subgroup = 'ALL' AND grade = 'ALL' AND type = 'ALL'").select(
        F.lower("name").alias("name"), year_from_name("source_file").alias("year"), "school_code", digits_number(P.TARGET).alias(P.TARGET)
    )
    schools = rows.where("year IS NOT NULL").join(counties, "name").groupBy("county", "year").agg(
        F.countDistinct("school_code").alias("n_schools"), F.avg(P.TARGET).alias("mean_pct_ccr")
    )
    totals = ["violent_crime_total", "property_crime_total"]
    crime = area_crime.where("area_type LIKE '%County%' OR area_type LIKE '%county%'").distinct()
    crime = crime.groupBy(_county_key("area_name").alias("county"), "year").agg(*[F.sum(digits_number(c)).alias(c) for c in totals])
    return schools.join(crime, ["county", "year"], "left").select("county", "year", "n_schools", "mean_pct_ccr", *totals)


def model_vs_last_year(current: DataFrame, results: DataFrame, last_year: int = P.SCORE_YEAR - 1) -> DataFrame:
    """Per grade: how far the current predictions are off, and how far last year's results would have been.

    Last year's result is the mean of the same school, grade and subgroup. Predictions without one
    are counted in ``n_without`` and nowhere else. ``model_wins`` counts strictly better predictions.
    """
    before = results.where(year_from_name("source_file") == last_year).groupBy(*KEYS).agg(F.avg(censored_number(P.TARGET)).alias("_last"))
    both = current.join(before, list(KEYS), "left")
    model = F.abs(F.col("actual_pct_ccr") - F.col("predicted_pct_ccr"))
    simple = F.abs(F.col("actual_pct_ccr") - F.col("_last"))
    known = F.col("_last").isNotNull()
    return both.groupBy("grade").agg(
        F.count_if(known).alias("n"),
        F.count_if(~known).alias("n_without"),
        F.avg(F.when(known, model)).alias("model_mae"),
        F.avg(simple).alias("last_year_mae"),
        F.count_if(model < simple).alias("model_wins"),
    )


def subgroup_gaps(panel: DataFrame, least_cells: int = 3) -> DataFrame:
    """Per year and subgroup: the mean gap to all students, and how it goes with local crime.

    A gap is the difference in college readiness from subgroup ALL of the same school, subject, grade
    and type. ``r_crime`` is its Pearson correlation with the violent crimes of the school's town,
    null for fewer than ``least_cells`` gaps with a crime count, or if all gaps or all counts are equal.
    """
    cell = ["school_code", "year", "subject", "grade", "type"]
    in_town = F.when(strip_ws("area_type") == "Municipality", digits_number("violent_crime_total"))
    groups = panel.dropna(subset=cell).groupBy(*cell, "subgroup").agg(
        F.avg(digits_number(P.TARGET)).alias("value"), F.sum(in_town).alias("crimes"), F.count(in_town).alias("reports")
    )
    whole = Window.partitionBy(*cell)  # a row for each subgroup
    gaps = groups.select(
        "year", "subgroup",
        (F.col("value") - F.max(F.when(F.col("subgroup") == "ALL", F.col("value"))).over(whole)).alias("gap"),
        F.try_divide(F.sum("crimes").over(whole), F.sum("reports").over(whole)).alias("crime"),
    ).where("subgroup <> 'ALL' AND gap IS NOT NULL")
    paired = F.when(F.col("crime").isNotNull(), F.col("gap"))
    varied = (F.min(paired) < F.max(paired)) & (F.min("crime") < F.max("crime"))
    r = F.try_divide(F.covar_pop("gap", "crime"), F.stddev_pop(paired) * F.stddev_pop("crime"))  # corr fails on equal values
    return gaps.groupBy("year", "subgroup").agg(
        F.count("*").alias("n"), F.avg("gap").alias("mean_gap"), F.when((F.count("crime") >= least_cells) & varied, r).alias("r_crime")
    )


def complete_school_counties(results: DataFrame, directory: DataFrame, replies: DataFrame) -> DataFrame:
    """The county of every school name: the directory's, else the one a text generator answered.

    ``source`` says which was taken. Of several answers with a county, the last request's counts.
    """

    def county(c: str) -> Column:
        value = F.upper(strip_ws(c))
        return F.when(value != "", value)

    names = results.where("name IS NOT NULL").select(F.lower("name").alias("name")).distinct()
    listed = school_county_map(directory).select("name", county("county").alias("directory_county"))
    answers = apply_county_answers(replies).where("parsed").groupBy(F.lower("school_name").alias("name")).agg(
        F.max(F.struct("request_id", county("county").alias("county")))["county"].alias("reply_county")
    )
    source = F.when(F.col("directory_county").isNotNull(), "directory").when(F.col("reply_county").isNotNull(), "reply").otherwise("none")
    return names.join(listed, "name", "left").join(answers, "name", "left").select(
        "name", "directory_county", "reply_county", F.coalesce("directory_county", "reply_county").alias("county"), source.alias("source")
    )


# Specification SQL (DuckDB dialect).
_TRIMMED = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_COUNTY_KEY = "NULLIF(regexp_replace(" + _TRIMMED.format(c="lower({c})") + ", ' county$', ''), '')"
_YEAR = "TRY_CAST(NULLIF(regexp_extract(source_file, '[0-9]{4}', 0), '') AS INTEGER)"

COUNTY_YEAR_SUMMARY_SQL = (
    "WITH " + LINKED_PANEL_CTE + ", cur AS (" + CURRENT_RESULT_ROWS_SQL + "), s AS (SELECT "
    + _COUNTY_KEY.format(c="l.county_name") + f" AS county, {_YEAR} AS year, count(DISTINCT school_code) AS n_schools, avg("
    + DIGITS_SQL.format(c="pct_ccr") + ") AS mean_pct_ccr FROM cur JOIN panel_listing l ON lower(cur.name) = l.name_key "
    "WHERE subgroup = 'ALL' AND grade = 'ALL' AND type = 'ALL' GROUP BY 1, 2), c AS (SELECT "
    + _COUNTY_KEY.format(c="area_name") + " AS county, year, "
    + ", ".join(f"sum({DIGITS_SQL.format(c=c)}) AS {c}" for c in ("violent_crime_total", "property_crime_total"))
    + " FROM (SELECT DISTINCT * FROM area_crime) WHERE contains(area_type, 'County') OR contains(area_type, 'county') GROUP BY 1, 2) "
    "SELECT county, year, n_schools, mean_pct_ccr, violent_crime_total, property_crime_total FROM s LEFT JOIN c USING (county, year) "
    "WHERE county IS NOT NULL AND year IS NOT NULL"
)

MODEL_VS_LAST_YEAR_SQL = (
    "WITH p AS (" + CURRENT_PREDICTIONS_SQL + "), cur AS (" + CURRENT_RESULT_ROWS_SQL + "), b AS (SELECT school_code, grade, subgroup, avg("
    + CENSORED_SQL.format(c="pct_ccr") + f") AS last FROM cur WHERE {_YEAR} = {P.SCORE_YEAR - 1} GROUP BY ALL), "
    "e AS (SELECT p.grade, last, abs(actual_pct_ccr - predicted_pct_ccr) AS m, abs(actual_pct_ccr - last) AS s "
    "FROM p LEFT JOIN b USING (school_code, grade, subgroup)) "
    "SELECT grade, count(last) AS n, count(*) - count(last) AS n_without, avg(m) FILTER (last IS NOT NULL) AS model_mae, "
    "avg(s) AS last_year_mae, count(*) FILTER (m < s) AS model_wins FROM e GROUP BY grade"
)

SUBGROUP_GAPS_SQL = (
    "WITH " + LINKED_PANEL_CTE + ", v AS (SELECT school_code, year, subject, grade, type, subgroup, avg("
    + DIGITS_SQL.format(c="pct_ccr") + ") AS v FROM panel GROUP BY ALL), k AS (SELECT school_code, year, subject, grade, type, avg("
    + DIGITS_SQL.format(c="violent_crime_total") + ") AS crime FROM panel WHERE " + _TRIMMED.format(c="area_type")
    + " = 'Municipality' GROUP BY ALL), g AS (SELECT a.year, a.subgroup, a.v - b.v AS gap, crime FROM v a "
    "JOIN v b USING (school_code, year, subject, grade, type) LEFT JOIN k USING (school_code, year, subject, grade, type) "
    "WHERE a.subgroup <> 'ALL' AND b.subgroup = 'ALL' AND a.v - b.v IS NOT NULL), "
    "r AS (SELECT year, subgroup, corr(gap, crime) AS r FROM g WHERE crime IS NOT NULL GROUP BY ALL "
    "HAVING count(*) >= 3 AND min(gap) < max(gap) AND min(crime) < max(crime)) "
    "SELECT year, subgroup, count(*) AS n, avg(gap) AS mean_gap, any_value(r) AS r_crime FROM g LEFT JOIN r USING (year, subgroup) GROUP BY ALL"
)

COMPLETE_SCHOOL_COUNTIES_SQL = (
    "WITH " + LINKED_PANEL_CTE + ", a AS (" + APPLY_COUNTY_ANSWERS_SQL + "), r AS (SELECT lower(school_name) AS name, "
    "upper(max(struct_pack(i := request_id, c := county)).c) AS reply_county FROM a WHERE parsed GROUP BY 1), "
    "d AS (SELECT name_key AS name, NULLIF(upper(" + _TRIMMED.format(c="county_name") + "), '') AS directory_county FROM panel_listing) "
    "SELECT n.name, directory_county, reply_county, coalesce(directory_county, reply_county) AS county, "
    "CASE WHEN directory_county IS NOT NULL THEN 'directory' WHEN reply_county IS NOT NULL THEN 'reply' ELSE 'none' END AS source "
    "FROM (SELECT DISTINCT lower(name) AS name FROM assessments WHERE name IS NOT NULL) n LEFT JOIN d USING (name) LEFT JOIN r USING (name)"
)
