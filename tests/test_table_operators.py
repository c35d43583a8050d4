"""Table-shaping operators on small built inputs (made up for the tests)."""

from __future__ import annotations

import os

from cohortlens.operators import tables as TO


def test_clean_headers_and_area_filter(spark):
    df = spark.createDataFrame(
        [("Ash", " Municipality", 2021, "3", "1"), ("Elm", "Municipality ", 2021, "4", "2"), ("Oak", "County", 2021, "5", "3")],
        ["Area Name", "Area Type", "Year", "Larceny-theft", "Arson\n"],
    )
    clean = TO.clean_headers(df, drop=["Year"])
    assert clean.columns == ["area_name", "area_type", "larceny_theft", "arson"]
    assert sorted(r["area_name"] for r in TO.filter_area(clean, "Municipality").collect()) == ["Ash", "Elm"]


def test_union_by_name_aligns_layouts_and_union_distinct(spark):
    a = spark.createDataFrame([("010303", "40", "7")], "school_code string, pct_ccr string, pct_glp string")
    b = spark.createDataFrame([("010404", "1", "50")], "school_code string, pct_l1 string, pct_ccr string")
    u = TO.union_by_name([a, b])
    rows = {r["school_code"]: r for r in u.collect()}
    assert rows["010303"]["pct_ccr"] == "40" and rows["010303"]["pct_l1"] is None
    assert rows["010404"]["pct_ccr"] == "50" and rows["010404"]["pct_glp"] is None
    c = spark.createDataFrame([("010303",), (None,)], "school_code string")
    assert sorted(r[0] for r in TO.union_distinct([a, b, c], "school_code").collect()) == ["010303", "010404"]


def test_pivot_mean_and_sorted_head(spark, scratch_dir):
    df = spark.createDataFrame(
        [("K-05", "violent", 0.2), ("K-05", "violent", 0.4), ("K-05", "larceny", 0.5), ("06-08", "larceny", 0.1)],
        "span string, crime string, impact double",
    )
    wide = {r["span"]: r for r in TO.pivot_mean(df, ["span"], "crime", "impact", ["violent", "larceny"]).collect()}
    assert abs(wide["K-05"]["violent"] - 0.3) < 1e-12 and wide["06-08"]["violent"] is None
    head = TO.sorted_head(df, ["span", "impact"], 2).collect()
    assert [r["span"] for r in head] == ["06-08", "K-05"] and head[1]["impact"] == 0.2
    out = os.path.join(scratch_dir, "csv")
    TO.write_csv(df, out, partition_by=["span"])
    TO.write_csv(df.limit(1), out, mode="ignore")
    assert spark.read.csv(out, header=True).count() == 4


def test_distinct_values_group_means_bounds(spark):
    df = spark.createDataFrame(
        [(2021, "Municipality", 1.5), (2021, None, 2.5), (2022, "County", None), (2022, "County", -0.5)],
        "year int, area_type string, v double",
    )
    d = {(r["year"], r["value"]) for r in TO.distinct_values(df, ["area_type"], ["year"], keep_null=True).collect()}
    assert d == {(2021, "Municipality"), (2021, None), (2022, "County")}
    assert TO.distinct_values(df, ["area_type"]).count() == 2
    m = {r["year"]: (r["n_rows"], r["v"]) for r in TO.group_means(df, ["v"], ["year"], min_rows=2).collect()}
    assert m == {2021: (2, 2.0), 2022: (2, -0.5)}
    b = TO.value_bounds(df, "v").collect()[0]
    assert (b["v_floor"], b["v_ceil"], b["n"]) == (-1, 3, 3)


def test_read_csv_keeps_codes_and_read_years_prunes(spark, scratch_dir):
    from cohortlens.sources.stores import read_years
    from cohortlens.sources.text_files import read_csv

    path = os.path.join(scratch_dir, "dir.csv")
    with open(path, "w") as fh:
        # Made-up directory lines; the header cell holds a quoted line end.
        fh.write('school_code,"Arson\n",ratio\n010303,2,14.5\n020404,3,13.0\n')
    df = read_csv(spark, path, string_cols=["school_code"])
    rows = {r["school_code"]: r for r in df.collect()}
    assert set(rows) == {"010303", "020404"} and dict(df.dtypes)["ratio"] == "double"
    out = os.path.join(scratch_dir, "years")
    spark.createDataFrame([(2021, 1), (2022, 2), (2023, 3)], "year int, v int").write.partitionBy("year").parquet(out)
    assert sorted(r["year"] for r in read_years(spark, out, [2021, 2023]).collect()) == [2021, 2023]
    assert read_years(spark, os.path.join(scratch_dir, "none"), [2021], optional=True, schema="year int, v int").count() == 0
