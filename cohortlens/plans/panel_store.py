"""The linked panel, built once and stored for the reports that read it.

Building the panel joins every result row to the directory and crime tables; a set of
reports over the same tables should pay that once. ``stored_panel`` writes the panel as
year-partitioned Parquet under the session's shared checkpoint folder and returns a
scan of it, so later plans prune columns, push filters into the scan and skip years by
partition. The folder name is derived from the source files' paths, sizes and
modification times: changed inputs get a new folder, and a folder counts only once its
write has committed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens import presets as P
from cohortlens.plans.panel import panel_from_tables
from cohortlens.session import checkpoint_root
from cohortlens.sources.stores import ROW_GROUP, list_children, path_exists, unsorted_partitions
from cohortlens.sources.tables import table_path

SOURCES = ("assessments", "school_directory", "area_crime", "area_aliases")


def source_signature(spark: SparkSession, tables_dir: str, names=SOURCES) -> str:
    """A digest of the source tables' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for n in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, n))
        fs = p.getFileSystem(conf)
        files = fs.listFiles(p, True)  # at any depth
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def stored_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linked panel of ``tables_dir``, written once per source version and read back.

    A committed folder (one holding ``_SUCCESS``) for the same source version is reused;
    otherwise the panel goes to a new folder, so a folder left incomplete by a stopped
    run is never read and never written over.
    """
    root = checkpoint_root(spark).rstrip("/")
    prefix = f"linked-panel-{source_signature(spark, tables_dir)}"
    done = sorted(
        n for n in list_children(spark, root)
        if n.startswith(prefix) and path_exists(spark, f"{root}/{n}/_SUCCESS")
    )
    if done:
        path = f"{root}/{done[0]}"
    else:
        path = f"{root}/{prefix}-{uuid.uuid4().hex[:8]}"
        with unsorted_partitions(spark):
            panel_from_tables(spark, tables_dir).write.mode("error").option("parquet.block.size", ROW_GROUP).partitionBy("year").parquet(path)
    return spark.read.schema(P.panel_schema()).parquet(path).select(*P.PANEL_COLUMNS)
