"""Writing tables: year-partitioned Parquet that resumes, write-once tables, and a
versioned "current" table that merges updates by key.

Paths can be any Hadoop-compatible URI (HDFS, S3, a shared mount). Partition folders
appear only when a write job commits, so a stopped job leaves no half-written year;
rerunning converts only the years still missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


#: Folder value of the partition whose rows have no value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def existing_partitions(spark: SparkSession, path: str, column: str = "year") -> set[str]:
    """Values of ``column`` that already have a partition folder under ``path``."""
    pat = re.compile(rf"^{re.escape(column)}=(.*)$")
    return {m.group(1) for n in list_children(spark, path) if (m := pat.match(n))}


#: Bytes of a row group where a task writes several partitions at once, each from its own buffer.
ROW_GROUP = 32 * 1024 * 1024


@contextmanager
def unsorted_partitions(spark: SparkSession, most: int = 16):
    """Within this context, tasks write up to ``most`` partitions side by side instead of sorting their rows.

    Sorting holds or spills all rows of a task at full width. Rows of further partitions are sorted as usual.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_partitions(df: DataFrame, path: str, column: str = "year", fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .format(fmt)
        .save(path)
    )


def write_missing_partitions(
    spark: SparkSession, df: DataFrame, path: str, column: str = "year", values: Iterable | None = None
) -> list:
    """Write only the partitions of ``df`` not yet present under ``path``; returns them.

    Each partition is committed by itself, so a stopped run keeps those it finished. Rows
    without a value form a partition too, written last.

    ``values`` lists the candidate partition values (for example the years to convert);
    when omitted they are read from ``df`` itself.
    """
    done = existing_partitions(spark, path, column)
    if values is None:
        values = [r[0] for r in df.select(column).distinct().collect()]
    todo = sorted(
        (v for v in values if (NO_VALUE if v is None else str(v)) not in done), key=lambda v: (v is None, v)
    )
    for v in todo:
        write_partitions(df.where(F.col(column).eqNullSafe(F.lit(v))), path, column)
    return todo


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` only if nothing exists at ``path`` yet (``mode('ignore')``)."""
    df.write.mode("ignore").format(fmt).save(path)


_VERSION = re.compile(r"^v(\d{6})$")


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed version of a versioned table, or None."""
    versions = sorted(
        n for n in list_children(spark, table_dir) if _VERSION.match(n)
        and path_exists(spark, f"{table_dir}/{n}/_SUCCESS")
    )
    return f"{table_dir}/{versions[-1]}" if versions else None


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    table_dir: str,
    resolve,
) -> str:
    """Merge ``updates`` into the versioned table at ``table_dir`` and commit a new version.

    ``resolve(df)`` picks the surviving row per key from stored and new rows together;
    it must be idempotent so that replaying an update changes nothing. The previous
    version stays readable until the new one commits.
    """
    current = latest_version(spark, table_dir)
    merged = updates
    if current is not None:
        merged = spark.read.parquet(current).select(*updates.columns).unionByName(updates)
    out = resolve(merged)
    # A stopped run may have left an unfinished folder; its number is not used again.
    n = max((int(m.group(1)) for c in list_children(spark, table_dir) if (m := _VERSION.match(c))), default=0)
    target = f"{table_dir}/v{n + 1:06d}"
    out.write.mode("error").parquet(target)
    return target


def read_versioned(spark: SparkSession, table_dir: str) -> DataFrame | None:
    v = latest_version(spark, table_dir)
    return spark.read.parquet(v) if v else None


def read_years(
    spark: SparkSession, path: str, years: Iterable | None = None, optional: bool = False, schema=None
) -> DataFrame:
    """A year-partitioned Parquet table, keeping only ``years`` (partition pruning: other
    years' folders are never listed into the scan). A missing ``optional`` table reads as
    empty with ``schema``."""
    if not path_exists(spark, path):
        if optional and schema is not None:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(path)
    df = spark.read.parquet(path)
    return df.where(F.col("year").isin(list(years))) if years is not None else df
