"""Reading raw result files from disk gives the same lines table, and the same parse."""

from __future__ import annotations

import os

from cohortlens.sources.tables import read_table
from cohortlens.sources.text_files import parse_result_lines, read_csv_tolerant, read_lines
from tests.conftest import data_root


def test_files_round_trip_to_lines_and_rows(spark, scratch_dir):
    base = os.path.join(data_root(), "sf0.01")
    lines = read_table(spark, base, "assessment_lines")
    by_file: dict[str, list] = {}
    for r in lines.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    folder = os.path.join(scratch_dir, "files")
    os.makedirs(folder)
    for name, rows in by_file.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            for _, text in sorted(rows):
                fh.write(text if text.endswith("\n") else text + "\n")
    # Small split size so one file spans several splits.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, folder, glob="*.txt")
        assert got.rdd.getNumPartitions() > len(by_file)
        want = {(f, n, t.rstrip("\r\n")) for f, rows in by_file.items() for n, t in rows}
        have = {(r["file_name"], r["line_no"], r["line"].rstrip("\r")) for r in got.collect()}
        assert have == want
        a = sorted(map(tuple, parse_result_lines(got).collect()))
        b = sorted(map(tuple, parse_result_lines(lines).collect()))
        assert a == b
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_tolerant_csv_skips_long_lines_and_pads_short_ones(spark, scratch_dir):
    long_value = 'a,"b"\n' * 4000
    lines = ["id,note,city", f'1,"{long_value.replace(chr(34), chr(34) * 2)}",x', "2,n,y,extra", "3", ",n,z"]
    path = os.path.join(scratch_dir, "tolerant.csv")
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    got = read_csv_tolerant(spark, path, ["id", "note", "city"])
    assert got.count() == 3
    assert {tuple(r) for r in got.collect()} == {("1", long_value, "x"), ("3", None, None), (None, "n", "z")}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held
