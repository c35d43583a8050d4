"""Correlation, ranking and cohort reports over the linked panel.

Each report is the table behind one chart of the analysis: one lazy plan, one grouped
aggregation pass per table, no loop over groups on the driver. The eight measures are
read by the digits rule and rows with any null measure are dropped before a report.

Three slices of the panel feed the reports:

* headline: ``subgroup``, ``grade`` and ``type`` all ``ALL`` and area type exactly
  ``Municipality``, one group per year;
* detail: ``type = ALL``, years pooled, either for ``Municipality`` only or grouped by
  area type;
* totals: ``subgroup``, ``grade`` and ``type`` all ``ALL``, any area type, years pooled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import area_classes, digits_number, pair_label, sign_class, strip_ws
from cohortlens.operators.correlation import (
    corr_expr,
    corr_impact_wide,
    corr_matrix,
    corr_pairs,
    corr_stats,
    pair_rows,
)
from cohortlens.operators.ranking import top_k_per_group

MUNICIPALITY = "Municipality"


def measure_rows(
    panel: DataFrame,
    keep: Sequence[str] = (),
    measures: Sequence[str] = P.MEASURES,
    **equals: str,
) -> DataFrame:
    """Panel rows of a slice with the measures read as doubles; incomplete rows dropped.

    ``equals`` are exact-text conditions such as ``type='ALL'``; ``keep`` are the extra
    columns carried along (group keys). Only these columns reach the scan.
    """
    df = panel
    for c, v in equals.items():
        df = df.where(F.col(c) == F.lit(v))
    df = df.select(*keep, *[digits_number(m).alias(m) for m in measures])
    return df.dropna(subset=list(measures))


def headline_rows(panel: DataFrame) -> DataFrame:
    return measure_rows(
        panel, ["year"], subgroup="ALL", grade="ALL", type="ALL", area_type=MUNICIPALITY
    )


def municipal_detail_rows(panel: DataFrame) -> DataFrame:
    return measure_rows(panel, ["grade_span", "subject"], type="ALL", area_type=MUNICIPALITY)


def detail_rows(panel: DataFrame, keep: Sequence[str] = ("area_type", "grade_span", "subject", "name")) -> DataFrame:
    return measure_rows(panel, list(keep), type="ALL")


def totals_rows(panel: DataFrame, keep: Sequence[str] = ("area_type", "grade_span", "name")) -> DataFrame:
    return measure_rows(panel, list(keep), subgroup="ALL", grade="ALL", type="ALL")


def _crime_edu_pairs(edu_first: bool = False) -> list[tuple[str, str]]:
    if edu_first:
        return [(e, c) for e in P.EDU for c in P.CRIME]
    return [(c, e) for c in P.CRIME for e in P.EDU]


# --- headline reports: per year, municipal all-student rows ---------------------------


def yearly_corr_matrix(panel: DataFrame) -> DataFrame:
    """Per year, the 8 x 8 Pearson matrix of the measures (no minimum row count)."""
    return corr_matrix(headline_rows(panel), P.MEASURES, by=["year"])


def key_correlations(panel: DataFrame) -> DataFrame:
    """Per year, the five headline pairs with a ``x vs y`` label and the sign of r."""
    r = corr_pairs(headline_rows(panel), P.KEY_PAIRS, by=["year"])
    return r.select(
        "year", "x", "y", pair_label("x", "y").alias("label"), "r", sign_class("r").alias("sign"), "n"
    )


def correlation_trend(panel: DataFrame) -> DataFrame:
    """One row per year, one column of r per headline pair."""
    stats = corr_stats(headline_rows(panel), P.KEY_PAIRS, by=["year"])
    cols = list(dict.fromkeys(c for pair in P.KEY_PAIRS for c in pair))
    return stats.select(
        "year", *[corr_expr(x, y, cols).alias(f"{x}_vs_{y}") for x, y in P.KEY_PAIRS]
    )


# --- municipal detail: type ALL, Municipality, years pooled ---------------------------


def span_subject_corr(panel: DataFrame, min_rows: int = 3) -> DataFrame:
    """Each crime against each education measure per (subject, grade span)."""
    return corr_pairs(
        municipal_detail_rows(panel),
        _crime_edu_pairs(),
        by=["subject", "grade_span"],
        min_rows=min_rows,
        x_name="crime",
        y_name="edu_metric",
    )


def span_corr_matrix(panel: DataFrame, min_rows: int = 3) -> DataFrame:
    """The 8 x 8 matrix per grade span for municipal rows."""
    return corr_matrix(municipal_detail_rows(panel), P.MEASURES, by=["grade_span"], min_rows=min_rows)


def span_subject_impact(panel: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per (grade span, subject), each crime's impact: mean |r| with the education measures."""
    w = corr_impact_wide(
        municipal_detail_rows(panel), P.CRIME, P.EDU, by=["grade_span", "subject"], min_rows=min_rows
    )
    return w.drop("n")


# --- detail by area type: type ALL, years pooled --------------------------------------


def area_span_corr_matrix(panel: DataFrame, min_rows: int = 3) -> DataFrame:
    """The 8 x 8 matrix per (area type, grade span)."""
    return corr_matrix(
        detail_rows(panel, ["area_type", "grade_span"]),
        P.MEASURES,
        by=["area_type", "grade_span"],
        min_rows=min_rows,
    )


def area_span_subject_impact(panel: DataFrame, min_rows: int = 3) -> DataFrame:
    """Crime impact per (area type, grade span, subject), a column per crime."""
    by = ["area_type", "grade_span", "subject"]
    return corr_impact_wide(detail_rows(panel, by), P.CRIME, P.EDU, by=by, min_rows=min_rows).drop("n")


def subject_comparison(panel: DataFrame, min_rows: int = 3) -> DataFrame:
    """Labelled ``<edu> vs <crime>`` correlations per (area type, grade span, subject)."""
    by = ["area_type", "grade_span", "subject"]
    r = corr_pairs(detail_rows(panel, by), _crime_edu_pairs(edu_first=True), by=by, min_rows=min_rows)
    return r.select(*by, pair_label("x", "y").alias("pair"), "r", "n")


def level_vs_impact(panel: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per (area type, grade span) and crime: the crime's mean level beside its impact."""
    by = ["area_type", "grade_span"]
    rows = detail_rows(panel, by)
    pairs = _crime_edu_pairs()
    means = [f"_mean__{c}" for c in P.CRIME]
    stats = corr_stats(rows, pairs, by, extra_aggs=[F.avg(c).alias(m) for c, m in zip(P.CRIME, means)])
    long = pair_rows(stats.where(F.col("n") >= min_rows), pairs, [*by, *means])
    level = F.coalesce(*[F.when(F.col("x") == c, F.col(m)) for c, m in zip(P.CRIME, means)])
    return long.groupBy(*by, F.col("x").alias("crime"), level.alias("mean_value")).agg(
        F.avg(F.abs("r")).alias("impact")
    )


def top_entity_impact(
    panel: DataFrame, k: int = 20, min_rows: int = 3, entity: str = "name"
) -> DataFrame:
    """Per area type and crime, the k entities with the highest mean of that crime, with the
    crime's impact per grade span over the entity's rows (null under ``min_rows`` rows).

    Entities need ``min_rows`` rows in the area type. Every grade span present among the
    area type's rows gets a row for each kept entity.
    """
    rows = detail_rows(panel, ["area_type", "grade_span", entity])
    means = (
        rows.groupBy("area_type", entity)
        .agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in P.CRIME])
        .where(F.col("_n") >= min_rows)
    )
    long = means.select(
        "area_type",
        entity,
        F.inline(F.array(*[F.struct(F.lit(c).alias("crime"), F.col(c).alias("mean_value")) for c in P.CRIME])),
    )
    ranked = top_k_per_group(
        long, ["area_type", "crime"], [F.col("mean_value").desc(), F.col(entity).asc()], k, "rank"
    )
    # The kept entities are at most k per (area type, crime): a bounded set, so the join
    # back to the panel rows is a broadcast semi-join.
    kept_names = ranked.select("area_type", entity).distinct()
    member_rows = rows.join(F.broadcast(kept_names), ["area_type", entity], "left_semi")
    by = ["area_type", entity, "grade_span"]
    pairs = _crime_edu_pairs()
    per_span = pair_rows(corr_stats(member_rows, pairs, by), pairs, by)
    span_impact = per_span.groupBy(*by, F.col("x").alias("crime"), "n").agg(
        F.avg(F.abs("r")).alias("_impact")
    ).select(*by, "crime", F.when(F.col("n") >= min_rows, F.col("_impact")).alias("impact"))
    spans = rows.select("area_type", "grade_span").distinct()
    grid = ranked.join(spans, "area_type", "inner")
    # A missing grade span is a span of its own, so it must match itself.
    span_impact = span_impact.withColumnRenamed("grade_span", "_span")
    keys = ["area_type", entity, "crime"]
    same = [grid[c] == span_impact[c] for c in keys] + [grid["grade_span"].eqNullSafe(span_impact["_span"])]
    return grid.join(span_impact, same, "left").select(
        grid["area_type"], grid["crime"], "rank", grid[entity], "mean_value", "grade_span", "impact"
    )


# --- cohorts: totals slice, within area type ------------------------------------------


def entity_scores(rows: DataFrame, by: Sequence[str], entity: str = "name") -> DataFrame:
    """Per entity: the mean of each crime, their sum (``score``) and the row count."""
    agg = rows.groupBy(*by, entity).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(c) for c in P.CRIME]
    )
    score = sum((F.col(c) for c in P.CRIME[1:]), F.col(P.CRIME[0]))
    return agg.withColumn("score", score)


def cohort_members(
    panel: DataFrame, n: int = 10, entity: str = "name", by: Sequence[str] = ()
) -> DataFrame:
    """Per area type, the n safest (lowest score) and n most dangerous (highest) entities.

    Both cohorts come from one total order, (score, name), and its exact reverse, so
    with fewer than 2n entities the cohorts overlap. Each entity's scores are computed
    once and listed under both cohorts; one window per (area type, cohort) then ranks
    them with sort keys that flip for the dangerous end, so a single ``WindowGroupLimit``
    keeps at most n rows per cohort before the shuffle. ``by`` adds grouping keys in
    front of the area type (for example the result year).
    """
    groups = [*by, "area_type"]
    scores = entity_scores(totals_rows(panel, [*groups, entity]), groups, entity)
    both = scores.withColumn("cohort", F.explode(F.array(F.lit("safest"), F.lit("most_dangerous"))))
    safe = F.col("cohort") == "safest"
    order = [
        F.when(safe, F.col("score")).otherwise(-F.col("score")).asc(),
        F.when(safe, F.col(entity)).asc_nulls_last(),
        F.when(~safe, F.col(entity)).desc_nulls_last(),
    ]
    ranked = top_k_per_group(both, [*groups, "cohort"], order, n, "rank")
    return ranked.select(*groups, "cohort", "rank", entity, "score", "n_rows", *P.CRIME)


def cohort_rows(rows: DataFrame, members: DataFrame, entity: str = "name") -> DataFrame:
    """Panel rows of cohort members, labelled with the cohort (a name in both counts twice).

    Members are at most 2n per area type, so they are broadcast.
    """
    m = members.select("area_type", "cohort", entity)
    return rows.join(F.broadcast(m), ["area_type", entity], "inner")


def cohort_profile(members: DataFrame, entity: str = "name") -> DataFrame:
    """Long form: each member's mean of each crime."""
    return members.select(
        "area_type",
        "cohort",
        entity,
        F.inline(F.array(*[F.struct(F.lit(c).alias("crime"), F.col(c).alias("mean_value")) for c in P.CRIME])),
    )


def cohort_outcomes(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Per area type and cohort, each education measure's mean over the members' rows."""
    cr = cohort_rows(rows, members)
    agg = cr.groupBy("area_type", "cohort").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(e).alias(e) for e in P.EDU]
    )
    return agg.select(
        "area_type",
        "cohort",
        F.inline(F.array(*[F.struct(F.lit(e).alias("edu_metric"), F.col(e).alias("mean_value")) for e in P.EDU])),
        "n_rows",
    )


def cohort_impact(rows: DataFrame, members: DataFrame, min_rows: int = 3) -> DataFrame:
    """Crime impact per (area type, cohort, grade span), a column per crime."""
    by = ["area_type", "cohort", "grade_span"]
    return corr_impact_wide(cohort_rows(rows, members), P.CRIME, P.EDU, by=by, min_rows=min_rows).drop("n")


def cohort_contrast(rows: DataFrame, members: DataFrame, min_rows: int = 3) -> DataFrame:
    """Signed crime-versus-education r per grade span, the two cohorts side by side."""
    r = corr_pairs(
        cohort_rows(rows, members),
        _crime_edu_pairs(),
        by=["area_type", "grade_span", "cohort"],
        min_rows=min_rows,
        x_name="crime",
        y_name="edu_metric",
    )
    keys = ["area_type", "grade_span", "crime", "edu_metric"]
    return r.groupBy(*keys).agg(
        F.max(F.when(F.col("cohort") == "safest", F.col("r"))).alias("r_safest"),
        F.max(F.when(F.col("cohort") == "most_dangerous", F.col("r"))).alias("r_most_dangerous"),
    )


def cohort_corr_matrix(rows: DataFrame, members: DataFrame, min_rows: int = 3) -> DataFrame:
    """The 8 x 8 matrix per (area type, cohort) over the members' rows."""
    return corr_matrix(cohort_rows(rows, members), P.MEASURES, by=["area_type", "cohort"], min_rows=min_rows)


# --- area classes: totals slice, counties against cities ------------------------------


def area_class_rows(panel: DataFrame) -> DataFrame:
    """Totals rows with one copy per area class the row's area type belongs to."""
    rows = totals_rows(panel, ["area_type", "grade_span"])
    return rows.select("*", F.explode(area_classes("area_type")).alias("area_class"))


def _classes_present() -> Column:
    """Number of distinct area classes over the whole (small, aggregated) frame."""
    return F.size(F.collect_set("area_class").over(Window.partitionBy()))


def area_class_means(panel: DataFrame) -> DataFrame:
    """Per class and measure: the mean over the class's rows; empty unless both exist."""
    rows = area_class_rows(panel)
    agg = rows.groupBy("area_class").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(m).alias(m) for m in P.MEASURES]
    )
    # ``agg`` has at most two rows, so the guard's whole-frame window is trivially small.
    agg = agg.withColumn("_classes", _classes_present()).where("_classes = 2")
    return agg.select(
        "area_class",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("mean_value")) for m in P.MEASURES])),
        "n_rows",
    )


def area_class_impact(panel: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per grade span and crime, each class's impact side by side; empty unless both exist."""
    w = corr_impact_wide(area_class_rows(panel), P.CRIME, P.EDU, by=["area_class", "grade_span"])
    # One row per (class, grade span): a small frame, so the presence guard's window is cheap.
    w = w.withColumn("_classes", _classes_present()).where("_classes = 2").where(F.col("n") >= min_rows)
    long = w.select(
        "area_class",
        "grade_span",
        F.inline(F.array(*[F.struct(F.lit(c).alias("crime"), F.col(c).alias("impact")) for c in P.CRIME])),
    )
    return long.groupBy("grade_span", "crime").agg(
        F.max(F.when(F.col("area_class") == "Counties", F.col("impact"))).alias("counties"),
        F.max(F.when(F.col("area_class") == "Cities", F.col("impact"))).alias("cities"),
    )


def crime_change_correlations(panel: DataFrame, min_changes: int = 3) -> DataFrame:
    """Per area type and crime: how yearly changes in crime go with changes in college readiness.

    A unit is a school, subject, grade, subgroup and area type. Its rows of a year are averaged, and a
    change is the difference from the calendar year before; a missing year gives none.
    """
    keys = ["school_code", "subject", "grade", "subgroup", "area_type"]
    measures = [*P.CRIME, P.TARGET]
    rows = measure_rows(panel, ["year", *keys], measures, type="ALL").withColumn("area_type", strip_ws("area_type"))
    yearly = rows.dropna(subset=["year", "subject", "grade", "subgroup"]).groupBy(*keys, "year").agg(*[F.avg(c).alias(c) for c in measures])
    unit = Window.partitionBy(*keys).orderBy("year")  # a row for each year at most
    changes = yearly.select(
        "area_type", (F.col("year") - F.lag("year").over(unit)).alias("_years"), *[(F.col(c) - F.lag(c).over(unit)).alias(c) for c in measures]
    ).where("_years = 1")
    r = corr_pairs(changes, [(c, P.TARGET) for c in P.CRIME], ["area_type"], min_rows=min_changes, x_name="crime")
    return r.select("area_type", "crime", "r", "n")


COHORT_TABLES = (
    "cohort_profile",
    "cohort_outcomes",
    "cohort_impact",
    "cohort_contrast",
    "cohort_corr_matrix",
    "area_class_means",
    "area_class_impact",
)


def write_cohort_report(panel: DataFrame, out_dir: str, n: int = 10, mode: str = "error") -> dict[str, str]:
    """The cohort report: pick the cohorts once, store them, then write every table built
    on them (and the area-class tables) under ``out_dir``. Returns table name -> path.

    The stored member list (at most 2n rows per area type) is read back, so each table's
    plan starts from it instead of re-ranking the panel.
    """
    spark = panel.sparkSession
    root = out_dir.rstrip("/")
    paths = {"cohort_members": f"{root}/cohort_members"}
    cohort_members(panel, n).write.mode(mode).parquet(paths["cohort_members"])
    members = spark.read.parquet(paths["cohort_members"])
    rows = totals_rows(panel)
    tables = {
        "cohort_profile": cohort_profile(members),
        "cohort_outcomes": cohort_outcomes(rows, members),
        "cohort_impact": cohort_impact(rows, members),
        "cohort_contrast": cohort_contrast(rows, members),
        "cohort_corr_matrix": cohort_corr_matrix(rows, members),
        "area_class_means": area_class_means(panel),
        "area_class_impact": area_class_impact(panel),
    }
    for name, df in tables.items():
        paths[name] = f"{root}/{name}"
        df.write.mode(mode).parquet(paths[name])
    return paths
