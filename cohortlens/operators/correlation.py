"""Grouped Pearson correlation, in one aggregation pass per report.

Every pair of a report is computed in a single ``groupBy().agg``: a count, per column its
deviation, min and max, and per pair its covariance. Deviations and covariances are kept as
centred moments, which merge across partitions (so a group's rows are never gathered in one
place) and stay precise however far the values lie from zero.

A column whose min equals its max has a deviation of exactly 0, so ``r`` is null there
rather than a rounding artefact of merged moments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stat_name(kind: str, a: str, b: str | None = None) -> str:
    return f"_{kind}__{a}" if b is None else f"_{kind}__{a}__{b}"


def _canon(x: str, y: str, cols: Sequence[str]) -> tuple[str, str]:
    return (x, y) if cols.index(x) <= cols.index(y) else (y, x)


def corr_stats(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    count_name: str = "n",
    extra_aggs: Sequence = (),
) -> DataFrame:
    """One row per group with the row count and the moments the pairs need.

    ``extra_aggs`` (such as means) are computed in the same aggregation pass.
    """
    cols: list[str] = []
    for x, y in pairs:
        for c in (x, y):
            if c not in cols:
                cols.append(c)
    # Built as SQL expression text: one JVM call per aggregate instead of one per operator,
    # which matters when a report asks for dozens of them.
    aggs = [F.count(F.lit(1)).alias(count_name), *extra_aggs]
    for c in cols:
        v = f"CAST(`{c}` AS DOUBLE)"
        aggs += [
            F.expr(f"stddev_pop({v})").alias(_stat_name("sd", c)),
            F.expr(f"min({v})").alias(_stat_name("lo", c)),
            F.expr(f"max({v})").alias(_stat_name("hi", c)),
        ]
    seen = set()
    for x, y in pairs:
        a, b = _canon(x, y, cols)
        if a != b and (a, b) not in seen:
            seen.add((a, b))
            aggs.append(
                F.expr(f"covar_pop(CAST(`{a}` AS DOUBLE), CAST(`{b}` AS DOUBLE))").alias(_stat_name("cov", a, b))
            )
    stats = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return stats


def _spread(sd: Column, lo: Column, hi: Column) -> Column:
    """The deviation, or null when the column is constant."""
    return F.when((lo < hi) & (sd > 0), sd)


def _r(cov: Column, sx, lox, hix, sy, loy, hiy) -> Column:
    r = cov / (_spread(sx, lox, hix) * _spread(sy, loy, hiy))
    # Rounding can push |r| a hair past 1 for collinear columns. (greatest and least skip
    # nulls, so the clamp applies only where r exists.)
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def corr_expr(x: str, y: str, cols: Sequence[str]) -> Column:
    """Pearson r of x and y from the columns ``corr_stats`` made; null if a deviation is 0."""
    parts = [[F.col(_stat_name(kind, c)) for kind in ("sd", "lo", "hi")] for c in (x, y)]
    if x == y:
        return F.when(_spread(*parts[0]).isNotNull(), F.lit(1.0))
    return _r(F.col(_stat_name("cov", *_canon(x, y, cols))), *parts[0], *parts[1])


def _pair_cols(pairs: Sequence[tuple[str, str]]) -> list[str]:
    cols: list[str] = []
    for x, y in pairs:
        for c in (x, y):
            if c not in cols:
                cols.append(c)
    return cols


_LONG = ("cov", "sx", "lox", "hix", "sy", "loy", "hiy")


def pair_rows(stats: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str], x_name="x", y_name="y") -> DataFrame:
    """Long table ``(by..., x, y, r, n)`` from a ``corr_stats`` frame.

    The unpivot copies plain column references only, and r is one expression evaluated
    per long row, which keeps the generated code small however many pairs there are.
    """
    cols = _pair_cols(pairs)

    def entry(x, y):
        cov = _stat_name("sd", x) if x == y else _stat_name("cov", *_canon(x, y, cols))
        refs = [cov] + [_stat_name(k, c) for c in (x, y) for k in ("sd", "lo", "hi")]
        fields = ", ".join(f"'{k}', `{ref}`" for k, ref in zip(_LONG, refs))
        return f"named_struct('{x_name}', '{x}', '{y_name}', '{y}', {fields})"

    # One SQL expression for the whole unpivot rather than one call per field.
    unpivot = F.expr(f"inline(array({', '.join(entry(x, y) for x, y in pairs)}))")
    long = stats.select(*by, "n", unpivot)
    same = F.col(x_name) == F.col(y_name)
    diag = F.when(_spread(F.col("sx"), F.col("lox"), F.col("hix")).isNotNull(), F.lit(1.0))
    r = F.when(same, diag).otherwise(_r(*[F.col(k) for k in _LONG]))
    return long.select(*by, x_name, y_name, r.alias("r"), "n")


def corr_pairs(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    min_rows: int = 0,
    x_name: str = "x",
    y_name: str = "y",
) -> DataFrame:
    """Long table ``(by..., x, y, r, n)``: Pearson r of each named pair per group.

    Groups with fewer than ``min_rows`` rows are omitted. Input rows must be complete
    in the pair columns (drop nulls first).
    """
    stats = corr_stats(df, pairs, by)
    if min_rows:
        stats = stats.where(F.col("n") >= min_rows)
    return pair_rows(stats, pairs, by, x_name, y_name)


def corr_matrix(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), min_rows: int = 0
) -> DataFrame:
    """Long table ``(by..., x, y, r, n)`` with all ordered pairs of ``cols``, diagonal included."""
    pairs = [(x, y) for x in cols for y in cols]
    return corr_pairs(df, pairs, by, min_rows)


def impact_long(
    pair_table: DataFrame,
    by: Sequence[str],
    driver_col: str = "x",
    driver_name: str = "crime",
) -> DataFrame:
    """``(by..., crime, impact)``: mean |r| over a driver's pairs, skipping null r; null
    when all are null (``avg`` ignores nulls). Input is a small per-group pair table."""
    return pair_table.groupBy(*by, driver_col).agg(F.avg(F.abs("r")).alias("impact")).withColumnRenamed(
        driver_col, driver_name
    )


def corr_impact_wide(
    df: DataFrame,
    drivers: Sequence[str],
    outcomes: Sequence[str],
    by: Sequence[str] = (),
    min_rows: int = 0,
) -> DataFrame:
    """One row per group; a column per driver holds its impact on the outcomes, and ``n``."""
    pairs = [(d, o) for d in drivers for o in outcomes]
    stats = corr_stats(df, pairs, by)
    if min_rows:
        stats = stats.where(F.col("n") >= min_rows)
    long = pair_rows(stats, pairs, by)
    imp = long.groupBy(*by, "n").pivot("x", list(drivers)).agg(F.avg(F.abs("r")))
    return imp.select(*by, *[F.col(d) for d in drivers], "n")
