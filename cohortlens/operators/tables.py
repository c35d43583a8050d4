"""Small table-shaping operators used around the jobs: header cleaning, area filters,
unions across file layouts, distinct values, long-to-wide means and sorted previews."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import strip_ws


def snake_name(name: str) -> str:
    """'Violent Crime Total' -> 'violent_crime_total'; 'Larceny-theft' -> 'larceny_theft';
    surrounding white space and line ends are dropped."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def clean_headers(df: DataFrame, drop: Iterable[str] = ()) -> DataFrame:
    """Rename columns to trimmed snake_case and drop the named columns (matched after
    cleaning), for delivered files whose headers carry spaces, dashes or line ends."""
    dropped = {snake_name(d) for d in drop}
    renamed = df.toDF(*[snake_name(c) for c in df.columns])
    return renamed.drop(*[c for c in renamed.columns if c in dropped])


def filter_area(df: DataFrame, area_type: str, col: str = "area_type") -> DataFrame:
    """Rows whose area type equals ``area_type`` after trimming white space."""
    return df.where(strip_ws(col) == F.lit(area_type))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all, aligning columns by name; a column one frame lacks is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(frames: Sequence[DataFrame], col: str) -> DataFrame:
    """Distinct non-null values of ``col`` across all frames."""
    return union_by_name([f.select(col) for f in frames]).where(F.col(col).isNotNull()).distinct()


def pivot_mean(
    df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence | None = None
) -> DataFrame:
    """Long to wide: one row per index, one column per ``column`` value holding the mean of
    ``value`` (colliding rows are averaged). Give ``values`` to skip the distinct pass."""
    g = df.groupBy(*index)
    g = g.pivot(column, list(values)) if values is not None else g.pivot(column)
    return g.agg(F.avg(value))


def sorted_head(df: DataFrame, order_by: Sequence[str | Column], n: int | None = None) -> DataFrame:
    """Multi-key sort, optionally keeping the first n rows (a preview)."""
    out = df.orderBy(*order_by)
    return out.limit(n) if n is not None else out


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "error") -> None:
    """CSV with a header. An existing ``path`` is an error by default; ``mode='ignore'``
    writes only if nothing is there yet, ``mode='overwrite'`` replaces it."""
    w = df.write.mode(mode).option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def distinct_values(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), keep_null: bool = False
) -> DataFrame:
    """``(by..., column, value)``: the distinct values of each column (as text), overall or
    per ``by`` group; nulls are dropped unless ``keep_null``."""
    pairs = df.select(
        *by, F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]))
    ).select(*by, "col.column", "col.value")
    if not keep_null:
        pairs = pairs.where(F.col("value").isNotNull())
    return pairs.distinct()


def group_means(df: DataFrame, cols: Sequence[str], by: Sequence[str], min_rows: int = 1) -> DataFrame:
    """Row-weighted means of ``cols`` per group with the group's row count ``n_rows``;
    groups under ``min_rows`` rows are dropped."""
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(c) for c in cols])
    return agg.where(F.col("n_rows") >= min_rows) if min_rows > 1 else agg


def value_bounds(df: DataFrame, col: str) -> DataFrame:
    """Floor of the least and ceiling of the greatest value of ``col``, and how many are set."""
    return df.agg(
        F.floor(F.min(col)).cast("bigint").alias(f"{col}_floor"),
        F.ceil(F.max(col)).cast("bigint").alias(f"{col}_ceil"),
        F.count(col).alias("n"),
    )
