"""Readers for the delivered text formats.

* Ragged tab-separated yearly result files whose header is split on white space and
  whose rows are cut or padded to the header's first 15 names (``parse_result_lines``).
* A conformance report on their headers (``result_file_conformance``).
* Semicolon text with a header, every field kept as text (``read_delimited_text``).
* Folders of yearly CSV files whose headers differ (``read_yearly_csv``).
* CSV that skips over-long lines and pads short ones (``read_csv_tolerant``).

Raw result files arrive as a table of lines (file name, line number, text), so the
parser is a join of each data line with its own file's header: header rows are one per
file, a side small enough for Spark to broadcast in most deliveries.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import presets as P
from cohortlens.functions import year_from_name
from cohortlens.sources.stores import list_children


def header_names(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """``(file_name, names)``: each file's line 0 split on runs of white space, empties dropped."""
    return lines.where(F.col("line_no") == 0).select(
        F.col(file_col).alias(file_col),
        F.filter(F.split(F.col("line"), r"\s+"), lambda x: x != "").alias("names"),
    )


def data_fields(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Data lines (line_no >= 1) without trailing line ends, split on single tabs."""
    return lines.where(F.col("line_no") >= 1).select(
        file_col,
        "line_no",
        F.split(F.regexp_replace("line", r"[\r\n]+$", ""), "\t", -1).alias("fields"),
    )


def parse_result_lines(
    lines: DataFrame,
    columns: Sequence[str] = P.RESULT_COLUMNS,
    min_fields: int = 13,
    max_fields: int = 15,
    file_col: str = "file_name",
) -> DataFrame:
    """One row per kept data line with every field as text, aligned to its file's header.

    Lines under ``min_fields`` fields are dropped and longer lines are cut to
    ``max_fields``; only the header's first ``max_fields`` names count, and a column the
    header lacks is null. ``year`` is the first four-digit run of the file name.
    """
    heads = header_names(lines, file_col).select(
        F.col(file_col).alias("_h_file"), F.slice("names", 1, max_fields).alias("_names")
    )
    data = data_fields(lines, file_col).where(F.size("fields") >= min_fields)
    data = data.withColumn("fields", F.slice("fields", 1, max_fields))
    j = data.join(heads, data[file_col] == heads["_h_file"], "inner")
    picked = []
    for c in columns:
        pos = F.array_position("_names", c)
        picked.append(F.when(pos > 0, F.get("fields", (pos - 1).cast("int"))).alias(c))
    return j.select(
        file_col,
        "line_no",
        year_from_name(file_col).alias("year"),
        *picked,
    )


def result_file_conformance(
    lines: DataFrame,
    required: Sequence[str] = P.REQUIRED_RESULT_COLUMNS,
    file_col: str = "file_name",
) -> DataFrame:
    """One row per file whose header lacks a required column: the missing names, in the
    required order, and how many data lines are skipped with it."""
    heads = header_names(lines, file_col)
    n_lines = lines.groupBy(file_col).agg(F.count_if(F.col("line_no") >= 1).alias("n_lines"))
    req = F.array(*[F.lit(c) for c in required])
    j = n_lines.join(heads, file_col, "left")
    missing = F.array_except(req, F.coalesce(F.col("names"), F.array().cast("array<string>")))
    return (
        j.select(file_col, missing.alias("missing"), "n_lines")
        .where(F.size("missing") > 0)
    )


def conforming_lines(
    lines: DataFrame,
    required: Sequence[str] = P.REQUIRED_RESULT_COLUMNS,
    file_col: str = "file_name",
) -> DataFrame:
    """The lines of files whose header carries every required column."""
    bad = result_file_conformance(lines, required, file_col).select(file_col)
    return lines.join(bad, file_col, "left_anti")


def write_result_rows(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Parsed result rows, one folder per year; an existing ``path`` is an error unless
    ``mode`` says otherwise."""
    rows.write.mode(mode).partitionBy("year").parquet(path)


def read_delimited_text(spark: SparkSession, paths, sep: str = ";") -> DataFrame:
    """Text with a header line and ``sep``-separated fields, no quoting; all values text.

    Header names are trimmed of white space and line ends, an empty field stays '' and
    a short line leaves its missing fields null. Each file's header line (equal to the
    first file's) is dropped wherever it appears, so many files can be read at once.
    """
    raw = spark.read.text(paths)
    first = raw.limit(1).collect()
    if not first:
        return spark.createDataFrame([], T.StructType([]))
    header = first[0][0]
    names = [n.strip() for n in header.split(sep)]
    fields = F.split(F.col("value"), "\\Q" + sep + "\\E", -1)
    rows = raw.where(F.col("value") != F.lit(header)).select(fields.alias("_f"))
    return rows.select(*[F.get("_f", i).alias(n) for i, n in enumerate(names)])


def csv_field_count(raw) -> "F.Column":
    """Number of fields in a CSV record, ignoring separators inside double quotes."""
    unquoted = F.regexp_replace(raw, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def read_csv_tolerant(spark: SparkSession, paths, columns: Sequence[str]) -> DataFrame:
    """CSV with a header where lines with too many fields are skipped and short lines are
    padded with null; empty fields are null and every value is text.

    Quoted values may hold commas, quotes and newlines.
    """
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in columns] + [T.StructField("_corrupt", T.StringType())]
    )
    df = spark.read.csv(
        paths,
        schema=schema,
        header=True,
        multiLine=True,
        escape='"',
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="_corrupt",
    )
    # Spark refuses a CSV scan that reads only the corrupt-record column, as a bare count()
    # would, so the condition reads a data column too. Its length is never negative.
    read = F.coalesce(F.length(F.col(f"`{columns[0]}`")), F.lit(0)) >= 0
    ok = F.col("_corrupt").isNull() | (csv_field_count(F.col("_corrupt")) <= len(columns))
    return df.where(read & ok).select(*columns)


# Specification SQL (DuckDB dialect) of the result-file parser over the table of raw lines.
_RESULT_VALUE = "CASE WHEN list_position(h.names, '{c}') > 0 THEN d.fields[list_position(h.names, '{c}')] END AS {c}"
PARSED_RESULT_LINES_SQL = (
    "WITH h AS (SELECT file_name, list_slice(list_filter(string_split_regex(line, '\\s+'), lambda x: x <> ''), 1, 15) AS names "
    "FROM assessment_lines WHERE line_no = 0), "
    "d0 AS (SELECT file_name, line_no, string_split(regexp_replace(line, '[\\r\\n]+$', ''), '\t') AS fields "
    "FROM assessment_lines WHERE line_no >= 1), "
    "d AS (SELECT file_name, line_no, list_slice(fields, 1, 15) AS fields FROM d0 WHERE len(fields) >= 13) "
    "SELECT d.file_name, d.line_no, TRY_CAST(NULLIF(regexp_extract(d.file_name, '[0-9]{4}', 0), '') AS INTEGER) AS year, "
    + ", ".join(_RESULT_VALUE.format(c=c) for c in P.RESULT_COLUMNS)
    + " FROM d JOIN h ON d.file_name = h.file_name"
)

# Specification SQL of the conformance report.
RESULT_FILE_CONFORMANCE_SQL = (
    "WITH h AS (SELECT file_name, list_filter(string_split_regex(line, '\\s+'), lambda x: x <> '') AS names "
    "FROM assessment_lines WHERE line_no = 0), "
    "n AS (SELECT file_name, count(*) FILTER (WHERE line_no >= 1) AS n_lines FROM assessment_lines GROUP BY file_name), "
    "m AS (SELECT n.file_name, list_filter(["
    + ", ".join(f"'{c}'" for c in P.REQUIRED_RESULT_COLUMNS)
    + "], lambda x: NOT list_contains(coalesce(h.names, []), x)) AS missing, n.n_lines FROM n LEFT JOIN h USING (file_name)) "
    "SELECT file_name, missing, n_lines FROM m WHERE len(missing) > 0"
)


def read_lines(spark: SparkSession, paths, glob: str | None = None) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files at ``paths``.

    Line numbers are exact without reading a file in one task: every split counts its
    lines, a small per-split table gives each split's offset within its file (a running
    sum over the splits before it), and a line's number is that offset plus its position
    in the split. Line ends are removed by the reader; line 0 is each file's first line.
    """
    r = spark.read.option("pathGlobFilter", glob) if glob else spark.read
    raw = r.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    j = raw.join(offsets, ["file_name", "_block"], "inner")
    return j.select("file_name", (F.col("_offset") + F.col("_id") - F.col("_first")).alias("line_no"), "line")


def read_csv(
    spark: SparkSession, paths, schema: T.StructType | None = None, string_cols: Sequence[str] = ()
) -> DataFrame:
    """CSV with a header. With ``schema`` the types are fixed; without it they are inferred,
    except ``string_cols``, which always stay text so codes keep their leading zeros.
    Quoted values may span lines (a header cell can hold a line end)."""
    r = spark.read.options(header=True, multiLine=True, escape='"')
    if schema is not None:
        return r.schema(schema).csv(paths)
    inferred = r.option("inferSchema", True).csv(paths).schema
    fields = [
        T.StructField(f.name, T.StringType() if f.name.strip() in set(string_cols) else f.dataType)
        for f in inferred.fields
    ]
    return r.schema(T.StructType(fields)).csv(paths)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, compressed or not, without reading the rest; None if it is empty."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    if codec is not None:
        stream = codec.createInputStream(stream)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def read_yearly_csv(
    spark: SparkSession, folder: str, columns: Sequence[str] = P.RESULT_COLUMNS, suffixes: Sequence[str] = (".csv", ".csv.gz")
) -> DataFrame:
    """The CSV files of a folder as one table: ``year``, from each file's name, and ``columns`` as text.

    Headers may differ: names are trimmed and columns found by name. A column that a file lacks is null,
    and so is an empty field. Other values stay exact, line breaks and quotes included. Files with one
    header are read by one scan. Files of other kinds and other columns are ignored.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for name in sorted(list_children(spark, folder)):
        if name.endswith(tuple(suffixes)) and not name.startswith(("_", ".")):
            path = f"{folder.rstrip('/')}/{name}"
            header = first_line(spark, path)
            if header:
                layouts.setdefault(tuple(c.strip() for c in next(csv.reader([header]))), []).append(path)
    found = [
        spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in names]))
        .csv(paths, header=True, multiLine=True, escape='"')
        .select(
            year_from_name("_metadata.file_name").alias("year"),
            *[(F.nullif(F.col(f"`{c}`"), F.lit("")) if c in names else F.lit(None).cast("string")).alias(c) for c in columns],
        )
        for names, paths in layouts.items()
    ]
    empty = spark.createDataFrame([], "year int, " + ", ".join(f"`{c}` string" for c in columns))
    return reduce(DataFrame.unionByName, found, empty)
