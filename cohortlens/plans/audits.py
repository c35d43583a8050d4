"""Data-quality audits and cleaning jobs over the raw and linked tables.

Each is one grouped aggregation (partial aggregation before the shuffle), so a school or
area that holds a large share of the rows adds one buffer per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import (
    censored_number,
    digits_number,
    normalize_key,
    plain_number,
    strip_ws,
    year_from_name,
)
from cohortlens.operators.linkage import attach_aliases, match_class
from cohortlens.operators.rows import last_per_key
from cohortlens.operators.similar_names import closest_names, compared_form
from cohortlens.plans.panel import (
    CENSORED_SQL,
    DIGITS_SQL,
    LINKED_PANEL_CTE,
    PLAIN_SQL,
    TYPED_PANEL_SQL,
    link_directory,
    result_rows,
)


def municipality_count_audit(typed_panel: DataFrame) -> DataFrame:
    """Per year: rows whose trimmed area type is 'Municipality', against rows matching it
    exactly with no null in any column."""
    no_null = F.lit(True)
    for c in typed_panel.columns:
        no_null = no_null & F.col(c).isNotNull()
    return typed_panel.groupBy("year").agg(
        F.count_if(strip_ws("area_type") == "Municipality").alias("n_trimmed"),
        F.count_if((F.col("area_type") == "Municipality") & no_null).alias("n_complete"),
    )


def area_type_values(panel: DataFrame) -> DataFrame:
    """Distinct area types per year (exact text, null included) with their row counts."""
    return panel.groupBy("year", "area_type").agg(F.count(F.lit(1)).alias("n_rows"))


def school_area_match_audit(
    assessments: DataFrame, directory: DataFrame, area_crime: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Per year, schools classed by how many crime areas their city key matches.

    A school-year's city key comes from its latest row by (received_at, source_file,
    line_no); matches count distinct (lower(area_name), area_type) pairs of that year.
    """
    keyed = attach_aliases(link_directory(result_rows(assessments), directory), aliases)
    latest = last_per_key(
        keyed.select("year", "school_code", "received_at", "source_file", "line_no", "city_merge_key"),
        ["year", "school_code"],
        ["received_at", "source_file", "line_no", "city_merge_key"],
    )
    areas = (
        area_crime.select(F.lower("area_name").alias("_key"), "area_type", F.col("year").alias("_year"))
        .distinct()
        .groupBy("_key", "_year")
        .agg(F.count(F.lit(1)).alias("_matches"))
    )
    j = latest.join(
        areas, (latest["city_merge_key"] == areas["_key"]) & (latest["year"] == areas["_year"]), "left"
    )
    cls = match_class(F.coalesce(F.col("_matches"), F.lit(0)))
    return j.groupBy("year", cls.alias("match_class")).agg(F.count(F.lit(1)).alias("n_schools"))


def directory_name_audit(assessments: DataFrame, directory: DataFrame) -> DataFrame:
    """Per year, result rows classed by how many listings share their lower-cased name."""
    listings = (
        directory.where(F.col("school_name").isNotNull())
        .groupBy(normalize_key("school_name").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_listings"))
    )
    rows = assessments.select(year_from_name("source_file").alias("year"), normalize_key("name").alias("_name"))
    j = rows.join(listings, rows["_name"] == listings["_key"], "left")
    cls = match_class(F.coalesce(F.col("_listings"), F.lit(0)))
    return j.groupBy("year", cls.alias("match_class")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_name").alias("n_names")
    )


def measure_parsers(assessments: DataFrame, columns=P.RESULT_MEASURES) -> DataFrame:
    """Each distinct raw measure text with its value under the three number rules."""
    vals = assessments.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("raw")).where(
        F.col("raw").isNotNull()
    )
    counted = vals.groupBy("raw").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        "raw",
        censored_number("raw").alias("censored"),
        digits_number("raw").alias("digits"),
        plain_number("raw").alias("plain"),
        "n_rows",
    )


def crime_typed(area_crime: DataFrame) -> DataFrame:
    """Crime counts as numbers (digits rule), area key lower-cased, area type trimmed;
    rows equal in every typed column collapse to one with ``n_copies``."""
    typed = area_crime.select(
        F.lower("area_name").alias("area_key"),
        strip_ws("area_type").alias("area_type"),
        "year",
        *[digits_number(c).alias(c) for c in P.CRIME_COUNTS],
    )
    return typed.groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def area_types_all_years(area_crime: DataFrame) -> DataFrame:
    """Distinct non-null area types with the number of years and rows carrying each."""
    return (
        area_crime.where(F.col("area_type").isNotNull())
        .groupBy("area_type")
        .agg(F.count_distinct("year").alias("n_years"), F.count(F.lit(1)).alias("n_rows"))
    )


# Specification SQL (DuckDB dialect) of the audits over the delivered tables.

MUNICIPALITY_COUNT_AUDIT_SQL = (
    "WITH tp AS (" + TYPED_PANEL_SQL + ") SELECT year, "
    "count(*) FILTER (WHERE regexp_replace(area_type, '^\\s+|\\s+$', '', 'g') = 'Municipality') AS n_trimmed, "
    "count(*) FILTER (WHERE area_type = 'Municipality' AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in P.PANEL_COLUMNS)
    + ") AS n_complete FROM tp GROUP BY year"
)

AREA_TYPE_VALUES_SQL = "WITH " + LINKED_PANEL_CTE + "SELECT year, area_type, count(*) AS n_rows FROM panel GROUP BY year, area_type"

SCHOOL_AREA_MATCH_AUDIT_SQL = (
    "WITH " + LINKED_PANEL_CTE + ", latest AS (SELECT year, school_code, city_merge_key FROM ("
    "SELECT *, row_number() OVER (PARTITION BY year, school_code ORDER BY received_at DESC, source_file DESC, "
    "line_no DESC, city_merge_key DESC NULLS LAST) AS rn FROM panel_keyed) WHERE rn = 1), "
    "areas AS (SELECT k, year, count(*) AS m FROM (SELECT DISTINCT lower(area_name) AS k, area_type, year FROM area_crime) GROUP BY k, year), "
    "cls AS (SELECT l.year, CASE WHEN coalesce(a.m, 0) = 0 THEN 'missing' WHEN a.m = 1 THEN 'found' ELSE 'duplicate' END AS match_class "
    "FROM latest l LEFT JOIN areas a ON a.k = l.city_merge_key AND a.year = l.year) "
    "SELECT year, match_class, count(*) AS n_schools FROM cls GROUP BY year, match_class"
)

DIRECTORY_NAME_AUDIT_SQL = (
    "WITH d AS (SELECT lower(school_name) AS k, count(*) AS c FROM school_directory WHERE school_name IS NOT NULL GROUP BY 1), "
    "r AS (SELECT TRY_CAST(NULLIF(regexp_extract(source_file, '[0-9]{4}', 0), '') AS INTEGER) AS year, lower(name) AS nm FROM assessments), "
    "cls AS (SELECT r.year, r.nm, CASE WHEN coalesce(d.c, 0) = 0 THEN 'missing' WHEN d.c = 1 THEN 'found' ELSE 'duplicate' END AS match_class "
    "FROM r LEFT JOIN d ON d.k = r.nm) "
    "SELECT year, match_class, count(*) AS n_rows, count(DISTINCT nm) AS n_names FROM cls GROUP BY year, match_class"
)

MEASURE_PARSERS_SQL = (
    "WITH v AS (SELECT unnest([" + ", ".join(P.RESULT_MEASURES) + "]) AS raw FROM assessments), "
    "c AS (SELECT raw, count(*) AS n_rows FROM v WHERE raw IS NOT NULL GROUP BY raw) "
    "SELECT raw, " + CENSORED_SQL.format(c="raw") + " AS censored, " + DIGITS_SQL.format(c="raw") + " AS digits, "
    + PLAIN_SQL.format(c="raw") + " AS plain, n_rows FROM c"
)

CRIME_TYPED_SQL = (
    "WITH t AS (SELECT lower(area_name) AS area_key, regexp_replace(area_type, '^\\s+|\\s+$', '', 'g') AS area_type, year, "
    + ", ".join(DIGITS_SQL.format(c=c) + f" AS {c}" for c in P.CRIME_COUNTS)
    + " FROM area_crime) SELECT *, count(*) AS n_copies FROM t GROUP BY ALL"
)

AREA_TYPES_ALL_YEARS_SQL = (
    "SELECT area_type, count(DISTINCT year) AS n_years, count(*) AS n_rows FROM area_crime "
    "WHERE area_type IS NOT NULL GROUP BY area_type"
)

DIRECTORY_RATIO_LONG_SQL = (
    "WITH u AS (SELECT listing_no, lower(school_name) AS school_name, unnest(["
    + ", ".join(f"{{'year': {y}, 'ratio_text': pupil_teacher_ratio_{y}_{(y + 1) % 100:02d}}}" for y in range(2019, 2025))
    + "]) AS e FROM school_directory) SELECT listing_no, school_name, e.year AS year, "
    "printf('%d-%02d', e.year, (e.year + 1) % 100) AS season, e.ratio_text AS ratio_text, "
    + PLAIN_SQL.format(c="e.ratio_text") + " AS ratio FROM u"
)


def panel_quality_report(assessments: DataFrame, columns=P.RESULT_MEASURES) -> DataFrame:
    """Per result year and measure: rows, values present, and how many of them each number
    rule can read. A drop in a year's readable share points at a delivery problem before
    the reports silently lose those rows."""
    rows = assessments.select(year_from_name("source_file").alias("year"), *columns)
    long = rows.select(
        "year",
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("raw")) for c in columns])).alias("m"),
    ).select("year", "m.measure", "m.raw")
    # Raw texts repeat heavily, so count each distinct (year, measure, text) first and run
    # the three number rules on those few values, not on every row.
    texts = long.groupBy("year", "measure", "raw").agg(F.count(F.lit(1)).alias("_k"))

    def readable(rule):
        return F.sum(F.when(rule("raw").isNotNull(), F.col("_k")).otherwise(0))

    return texts.groupBy("year", "measure").agg(
        F.sum("_k").alias("n_rows"),
        F.sum(F.when(F.col("raw").isNotNull(), F.col("_k")).otherwise(0)).alias("n_present"),
        readable(plain_number).alias("n_plain"),
        readable(censored_number).alias("n_censored"),
        readable(digits_number).alias("n_digits"),
    )


PANEL_QUALITY_REPORT_SQL = (
    "WITH r AS (SELECT TRY_CAST(NULLIF(regexp_extract(source_file, '[0-9]{4}', 0), '') AS INTEGER) AS year, "
    + ", ".join(P.RESULT_MEASURES)
    + " FROM assessments), l AS ("
    + " UNION ALL ".join(f"SELECT year, '{c}' AS measure, {c} AS raw FROM r" for c in P.RESULT_MEASURES)
    + ") SELECT year, measure, count(*) AS n_rows, count(raw) AS n_present, count("
    + PLAIN_SQL.format(c="raw") + ") AS n_plain, count(" + CENSORED_SQL.format(c="raw") + ") AS n_censored, count("
    + DIGITS_SQL.format(c="raw") + ") AS n_digits FROM l GROUP BY year, measure"
)


def suggest_directory_names(assessments: DataFrame, directory: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each school name without a directory listing, the closest listed name within ``max_edits`` edits.

    ``name`` is lower-cased; ``suggestion`` and ``distance`` are null if no listed name is close. The
    comparison ignores case and white space at the ends; ``n_rows`` counts the result rows concerned.
    """
    listed = directory.where(F.col("school_name").isNotNull())
    exact = listed.select(normalize_key("school_name").alias("name")).distinct()
    counted = assessments.groupBy(normalize_key("name").alias("name")).agg(F.count("*").alias("n_rows")).where("name is not null")
    missing = counted.join(exact, "name", "left_anti").withColumn("_form", compared_form("name"))
    found = closest_names(
        missing.select(F.col("_form").alias("name")).distinct(), exact.select(compared_form("name").alias("name")).distinct(), max_edits
    ).withColumnRenamed("name", "_form")
    return missing.join(found, "_form", "left").select("name", "suggestion", "distance", "n_rows")


_COMPARED_SQL = "trim(regexp_replace(lower({c}), '[ \\t\\n\\r\\f\\v]+', ' ', 'g'))"
SUGGEST_DIRECTORY_NAMES_SQL = (
    "WITH d AS (SELECT DISTINCT " + _COMPARED_SQL.format(c="school_name") + " AS s FROM school_directory WHERE school_name IS NOT NULL), "
    "m AS (SELECT lower(name) AS name, count(*) AS n_rows FROM assessments WHERE name IS NOT NULL AND lower(name) NOT IN "
    "(SELECT lower(school_name) FROM school_directory WHERE school_name IS NOT NULL) GROUP BY 1), "
    "p AS (SELECT m.name, d.s, levenshtein(" + _COMPARED_SQL.format(c="m.name") + ", d.s) AS k FROM m, d), "
    "b AS (SELECT name, s, k FROM p WHERE k <= 2 QUALIFY row_number() OVER (PARTITION BY name ORDER BY k, s) = 1) "
    "SELECT m.name, b.s AS suggestion, CAST(b.k AS INTEGER) AS distance, m.n_rows FROM m LEFT JOIN b ON b.name = m.name"
)
