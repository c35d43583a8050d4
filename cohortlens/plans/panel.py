"""The linked panel: yearly result rows joined to the directory and to crime counts.

``build_panel`` is one lazy plan: the result scan (only the columns a caller keeps
reach ``ReadSchema``), a lookup of the latest directory listing per lower-cased name with a pick of
the season by the row's own year, and lookups of the city's alias and of its crime rows of that
year. Rows are multiplied only where an area really is listed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import normalize_key, plain_number, strip_ws, year_from_name
from cohortlens.operators.linkage import (
    RATIO_PREFIX,
    attach_aliases,
    latest_listing,
    season_columns,
    season_value,
)
from cohortlens.sources.tables import Tables
from cohortlens.sources.text_files import (
    PARSED_RESULT_LINES_SQL,
    RESULT_FILE_CONFORMANCE_SQL,
    conforming_lines,
    parse_result_lines,
    result_file_conformance,
)


#: A listing takes about 200 bytes of memory, so these take 200 MB in each executor.
BROADCAST_LISTINGS = 1_000_000


def result_rows(assessments: DataFrame) -> DataFrame:
    """Result rows with ``year`` from the file name and the school name lower-cased."""
    return assessments.select(
        year_from_name("source_file").alias("year"),
        *[normalize_key(c).alias(c) if c == "name" else F.col(c) for c in P.ASSESSMENT_COLUMNS],
    )


def link_directory(rows: DataFrame, directory: DataFrame, prefix: str = RATIO_PREFIX) -> DataFrame:
    """Adds county, city and the season's ratio text from the latest listing of the name.

    A row without a listing gets county 'Not Found', city 'not found' and a null ratio;
    a matched null stays null. A ``directory`` that has a ``name_key`` already holds one
    listing per name, as ``latest_listing`` returns them. Up to ``BROADCAST_LISTINGS`` listings are
    broadcast, so that the rows, of which one name can have many, aren't shuffled.
    """
    seasons = season_columns(directory.columns, prefix)
    latest = directory if "name_key" in directory.columns else latest_listing(directory)
    listing = latest.select(
        F.col("name_key").alias("_d_key"),
        F.col("county_name").alias("_d_county"),
        F.col("location_city").alias("_d_city"),
        *[F.col(c).alias("_d_" + c) for c in seasons.values()],
    )
    few = directory.count() <= BROADCAST_LISTINGS
    j = rows.join(F.broadcast(listing) if few else listing, rows["name"] == listing["_d_key"], "left")
    matched = F.col("_d_key").isNotNull()
    return j.select(
        *rows.columns,
        F.when(matched, F.col("_d_county")).otherwise(F.lit(P.NOT_FOUND_COUNTY)).alias("county"),
        season_value(F.col("year"), seasons, prefix="_d_").alias("ratio"),
        F.when(matched, F.lower("_d_city")).otherwise(F.lit(P.NOT_FOUND_CITY)).alias("city"),
    )


def prefer_area_type(area_crime: DataFrame, area_type: str) -> DataFrame:
    """Crime rows without those of other types where an area and year also has ``area_type``.

    Areas of one name and year are what a city can match, so a city listed as a town and as a
    county keeps only its town, and a city that is listed as a county alone keeps the county.
    """
    is_type = strip_ws("area_type") == F.lit(area_type)
    of_type = F.max(F.coalesce(is_type, F.lit(False))).over(Window.partitionBy(F.lower("area_name"), "year"))
    return area_crime.withColumn("_of_type", of_type).where(~F.col("_of_type") | is_type).drop("_of_type")


def crime_lookup(area_crime: DataFrame) -> DataFrame:
    """Crime rows keyed by lower-cased area name and year, every count still text."""
    return area_crime.select(
        F.lower("area_name").alias("_c_key"),
        F.col("year").alias("_c_year"),
        "area_name",
        "area_type",
        *P.CRIME_COUNTS,
    )


def build_panel(
    assessments: DataFrame,
    directory: DataFrame,
    area_crime: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Link every result row (repeats kept) to its listing and same-year crime rows.

    One output row per result row and matching crime row; a row matching no crime area
    keeps null area and count columns. Values are copied as text.
    """
    return link_areas(result_rows(assessments), directory, area_crime, aliases).select(*P.PANEL_COLUMNS)


def link_areas(rows: DataFrame, directory: DataFrame, area_crime: DataFrame, aliases: DataFrame) -> DataFrame:
    """``rows`` (with ``year`` and lower-cased ``name``) with their listing's and crime rows' columns.

    The merge keys of the directory's cities and the crime rows of these keys are few, so both are
    broadcast. The rows stay where they are, also if one school or city has a large part of them.
    """
    nowhere = rows.sparkSession.range(1).select(F.lit(P.NOT_FOUND_CITY).alias("_city"))
    cities = directory.select(F.lower("location_city").alias("_city")).union(nowhere).where("_city IS NOT NULL").distinct()
    keys = attach_aliases(cities, aliases, "_city", "city_merge_key")
    crime = crime_lookup(area_crime)
    crime = crime.join(keys.select(F.col("city_merge_key").alias("_key")), F.col("_c_key") == F.col("_key"), "left_semi")
    listed = link_directory(rows, directory)
    keyed = listed.join(F.broadcast(keys), listed["city"] == keys["_city"], "left")
    linked = keyed.join(
        F.broadcast(crime), (keyed["city_merge_key"] == crime["_c_key"]) & (keyed["year"] == crime["_c_year"]), "left"
    )
    return linked.select(*listed.columns, "city_merge_key", "area_name", "area_type", *P.CRIME_COUNTS)


def raw_files_panel(
    lines: DataFrame, directory: DataFrame, area_crime: DataFrame, aliases: DataFrame, area_type: str = "Municipality"
) -> DataFrame:
    """The linked panel of raw yearly result files, given as lines.

    Files that lack a required column are left out, and so are rows that a file repeats (every
    copy). Crime rows that are equal in everything count once. A row whose city matches areas of
    several types keeps those of ``area_type``, if there are any; no row is lost.
    """
    parsed = parse_result_lines(conforming_lines(lines))
    once = parsed.groupBy("file_name", *P.RESULT_COLUMNS).agg(
        F.count("*").alias("_copies"), F.first("line_no").alias("line_no"), F.first("year").alias("year")
    ).where("_copies = 1")
    rows = once.withColumn("name", normalize_key("name"))
    crime = prefer_area_type(area_crime.distinct(), area_type)
    return link_areas(rows, directory, crime, aliases).select(*P.RAW_PANEL_COLUMNS)


def write_raw_files_panel(
    lines: DataFrame, directory: DataFrame, area_crime: DataFrame, aliases: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``raw_files_panel`` to ``folder``/panel, by year, and the files left out to ``folder``/skipped_files.

    Returns both tables, read from there.
    """
    spark = lines.sparkSession
    skipped, panel = (f"{folder.rstrip('/')}/{name}" for name in ("skipped_files", "panel"))
    report = result_file_conformance(lines)
    report.write.parquet(skipped)
    raw_files_panel(lines, directory, area_crime, aliases).write.partitionBy("year").parquet(panel)
    schema = P.panel_schema(P.RAW_PANEL_COLUMNS)
    return spark.read.schema(schema).parquet(panel).select(*P.RAW_PANEL_COLUMNS), spark.read.schema(report.schema).parquet(skipped)


def type_panel(panel: DataFrame) -> DataFrame:
    """The panel with the model's numeric inputs read by the plain rule; nothing else changes."""
    return panel.withColumns({c: plain_number(c) for c in P.TYPED_NUMERIC})


def panel_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """``build_panel`` over the delivered tables in ``base_dir``."""
    t = Tables(spark, base_dir)
    return build_panel(t.assessments, t.school_directory, t.area_crime, t.area_aliases)


def typed_panel_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_panel(panel_from_tables(spark, base_dir))


# Specification SQL (DuckDB dialect) of the linked panel over the delivered tables, used by
# the tests to check ``build_panel``. ``LINKED_PANEL_CTE`` is reusable as a WITH clause.
LINKED_PANEL_CTE = """
panel_listing AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, lower(school_name) AS name_key,
               row_number() OVER (PARTITION BY lower(school_name) ORDER BY listing_no DESC) AS rn
        FROM school_directory WHERE school_name IS NOT NULL)
    WHERE rn = 1
),
panel_rows AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(source_file, '[0-9]{4}', 0), '') AS INTEGER) AS year,
           source_file, line_no, received_at, school_code, lower(name) AS name, grade_span,
           subject, grade, type, subgroup, num_tested, pct_notprof, pct_l1, pct_l2, pct_l3,
           pct_l4, pct_l5, pct_ccr, pct_glp, avg_score
    FROM assessments
),
panel_linked AS (
    SELECT r.*,
           CASE WHEN l.name_key IS NULL THEN 'Not Found' ELSE l.county_name END AS county,
           CASE r.year
               WHEN 2019 THEN l.pupil_teacher_ratio_2019_20
               WHEN 2020 THEN l.pupil_teacher_ratio_2020_21
               WHEN 2021 THEN l.pupil_teacher_ratio_2021_22
               WHEN 2022 THEN l.pupil_teacher_ratio_2022_23
               WHEN 2023 THEN l.pupil_teacher_ratio_2023_24
               WHEN 2024 THEN l.pupil_teacher_ratio_2024_25
           END AS ratio,
           CASE WHEN l.name_key IS NULL THEN 'not found' ELSE lower(l.location_city) END AS city
    FROM panel_rows r LEFT JOIN panel_listing l ON r.name = l.name_key
),
panel_keyed AS (
    SELECT p.*, coalesce(a.area_name, p.city) AS city_merge_key
    FROM panel_linked p LEFT JOIN area_aliases a ON a.city_name = p.city
),
panel AS (
    SELECT k.year, k.source_file, k.line_no, k.received_at, k.school_code, k.name, k.grade_span,
           k.subject, k.grade, k.type, k.subgroup, k.num_tested, k.pct_notprof, k.pct_l1,
           k.pct_l2, k.pct_l3, k.pct_l4, k.pct_l5, k.pct_ccr, k.pct_glp, k.avg_score, k.county,
           k.ratio, k.city, k.city_merge_key, c.area_name, c.area_type, c.violent_crime_total,
           c.murder_nonnegligent_manslaughter, c.rape, c.robbery, c.aggravated_assault,
           c.property_crime_total, c.burglary, c.larceny_theft, c.motor_vehicle_theft, c.arson
    FROM panel_keyed k
    LEFT JOIN area_crime c ON lower(c.area_name) = k.city_merge_key AND c.year = k.year
)
"""

LINKED_PANEL_SQL = "WITH " + LINKED_PANEL_CTE + "SELECT * FROM panel"

# Plain number rule in DuckDB: trimmed optional sign, digits and optional fraction.
PLAIN_SQL = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
    "THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)
# Digits rule in DuckDB: keep only digits and dots, then read as a number if well formed.
DIGITS_SQL = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '[^0-9.]', '', 'g'), '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
    "THEN CAST(regexp_replace({c}, '[^0-9.]', '', 'g') AS DOUBLE) END"
)
# Censored rule in DuckDB: drop '<' and '>', then the plain rule.
CENSORED_SQL = PLAIN_SQL.replace("{c}", "replace(replace({c}, '<', ''), '>', '')")

TYPED_PANEL_SQL = (
    "WITH " + LINKED_PANEL_CTE + "SELECT * REPLACE ("
    + ", ".join(PLAIN_SQL.format(c=c) + f" AS {c}" for c in P.TYPED_NUMERIC)
    + ") FROM panel"
)


def write_panel(panel: DataFrame, path: str, years=None) -> None:
    """Write the panel partitioned by year; only the years written are replaced."""
    from cohortlens.sources.stores import write_partitions

    df = panel if years is None else panel.where(F.col("year").isin(list(years)))
    write_partitions(df, path, "year")


def school_county_map(directory: DataFrame) -> DataFrame:
    """Lower-cased school name to county and city, from each name's latest listing."""
    return latest_listing(directory).select(
        F.col("name_key").alias("name"), F.col("county_name").alias("county"), F.lower("location_city").alias("city")
    )


def write_school_county_map(directory: DataFrame, path: str) -> None:
    """Write the school-to-county mapping once; an existing mapping is left untouched."""
    from cohortlens.sources.stores import write_once

    write_once(school_county_map(directory), path)


def convert_typed_years(spark: SparkSession, panel: DataFrame, dest: str, years=None) -> list:
    """Write the typed panel by year, converting only years not yet present in ``dest``.

    A stopped run leaves only committed years behind, so a rerun resumes where it ended.
    Returns the years written by this call.
    """
    from cohortlens.sources.stores import write_missing_partitions

    return write_missing_partitions(spark, type_panel(panel), dest, "year", values=years)


# Specification SQL of the panel from raw result files.
_RAW_MATCH = "lower(c.area_name) = k.city_merge_key AND c.year = k.year"
RAW_FILES_PANEL_SQL = (
    "WITH " + LINKED_PANEL_CTE.split("panel_rows AS (")[0]
    + "parsed AS (" + PARSED_RESULT_LINES_SQL + "), skipped AS (" + RESULT_FILE_CONFORMANCE_SQL + "), "
    "counted AS (SELECT *, count(*) OVER (PARTITION BY file_name, " + ", ".join(P.RESULT_COLUMNS) + ") AS copies "
    "FROM parsed WHERE file_name NOT IN (SELECT file_name FROM skipped)), "
    "panel_rows AS (SELECT * EXCLUDE (copies) REPLACE (lower(name) AS name) FROM counted WHERE copies = 1), "
    "panel_linked AS (" + LINKED_PANEL_CTE.split("panel_linked AS (")[1].split("panel AS (")[0].rstrip().rstrip(",")
    + ", crime AS (SELECT DISTINCT * FROM area_crime), "
    "matched AS (SELECT k.*, c.* EXCLUDE (year), c.area_name IS NOT NULL AND "
    "regexp_replace(c.area_type, '^\\s+|\\s+$', '', 'g') = 'Municipality' AS town FROM panel_keyed k LEFT JOIN crime c ON " + _RAW_MATCH + "), "
    "best AS (SELECT *, max(coalesce(town, false)) OVER (PARTITION BY file_name, line_no) AS has_town FROM matched) "
    "SELECT " + ", ".join(P.RAW_PANEL_COLUMNS) + " FROM best WHERE town OR NOT has_town"
)
