"""The reader of yearly CSV folders, on files made up for the test."""

from __future__ import annotations

import gzip
import os

from cohortlens.sources.text_files import read_yearly_csv


def test_headers_differ_and_values_stay_exact(spark, scratch_dir):
    files = {
        "r2021.csv": b' code , name \n001,"a, ""b""\r\nc"\n002,\n',
        "r2022_x.csv.gz": gzip.compress(b'name,extra,code\n x ,1,003\n'),
        "plain.csv": b"code\n004\n",
        "empty2023.csv": b"",
        "notes.txt": b"code\nnot read\n",
    }
    for name, content in files.items():
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(content)
    got = {tuple(r) for r in read_yearly_csv(spark, scratch_dir, ["code", "name"]).collect()}
    assert got == {(2021, "001", 'a, "b"\r\nc'), (2021, "002", None), (2022, "003", " x "), (None, "004", None)}
    assert read_yearly_csv(spark, os.path.join(scratch_dir, "absent"), ["code"]).count() == 0
