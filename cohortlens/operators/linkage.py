"""Lookup operators that link result rows to the school directory and to crime areas.

All are equi-joins. No join side is forced to broadcast: the planner broadcasts a side
whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE converts a
sort-merge join to a broadcast join once a shuffled side turns out small, so a lookup
table that grows past the threshold falls back to a shuffle join instead of
overflowing executor memory.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import normalize_key, plain_number, season_label
from cohortlens.operators.rows import last_per_key

RATIO_PREFIX = "pupil_teacher_ratio_"
_SEASON_COL = re.compile(r"^(.*)_(\d{4})_(\d{2})$")


def season_columns(columns: Sequence[str], prefix: str = RATIO_PREFIX) -> dict[int, str]:
    """Map first year -> column for per-season columns named ``<prefix>YYYY_ZZ``.

    Only well-formed seasons count: ZZ must be (YYYY + 1) mod 100.
    """
    out = {}
    for c in columns:
        if not c.startswith(prefix):
            continue
        m = _SEASON_COL.match(c)
        if m and int(m.group(3)) == (int(m.group(2)) + 1) % 100:
            out[int(m.group(2))] = c
    return dict(sorted(out.items()))


def season_value(year: Column, by_year: dict[int, str], prefix: str = "") -> Column:
    """The value of the column of the row's own season, null for a season not delivered."""
    expr = None
    for y, c in by_year.items():
        expr = (F.when(year == y, F.col(prefix + c)) if expr is None
                else expr.when(year == y, F.col(prefix + c)))
    return expr if expr is not None else F.lit(None).cast("string")


def latest_listing(
    directory: DataFrame, name_col: str = "school_name", order_col: str = "listing_no"
) -> DataFrame:
    """One directory listing per lower-cased name: the one with the highest ``order_col``.

    Null names are dropped, since they can never match. The key column is ``name_key``.
    """
    keyed = directory.where(F.col(name_col).isNotNull()).withColumn(
        "name_key", normalize_key(name_col)
    )
    return last_per_key(keyed, ["name_key"], [order_col])


def directory_ratio_long(
    directory: DataFrame, prefix: str = RATIO_PREFIX
) -> DataFrame:
    """Per-season ratios as one row per listing and season, with raw text and plain number."""
    seasons = season_columns(directory.columns, prefix)
    entries = F.array(
        *[
            F.struct(F.lit(y).alias("year"), F.col(c).alias("ratio_text"))
            for y, c in seasons.items()
        ]
    )
    return directory.select(
        "listing_no", normalize_key("school_name").alias("school_name"), F.inline(entries)
    ).select(
        "listing_no",
        "school_name",
        "year",
        season_label(F.col("year")).alias("season"),
        "ratio_text",
        plain_number("ratio_text").alias("ratio"),
    )


def attach_aliases(
    df: DataFrame, aliases: DataFrame, city_col: str = "city", out_col: str = "city_merge_key"
) -> DataFrame:
    """``out_col`` = the alias of ``city_col`` from (city_name -> area_name), else the city."""
    a = aliases.select(F.col("city_name").alias("_alias_city"), F.col("area_name").alias("_alias_area"))
    j = df.join(a, df[city_col] == a["_alias_city"], "left")
    return j.withColumn(out_col, F.coalesce("_alias_area", city_col)).drop("_alias_city", "_alias_area")


def match_class(n: Column) -> Column:
    """'missing' for 0 matches, 'found' for 1, 'duplicate' for more."""
    return F.when(n == 0, "missing").when(n == 1, "found").otherwise("duplicate")
