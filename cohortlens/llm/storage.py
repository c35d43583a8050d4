"""Intermediate tables in the folder that the session names in ``spark.checkpoint.dir``.

A written table cuts the lineage: when an executor is lost, its rows are read again from
shared storage instead of being computed from the corpus once more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import checkpoint_root


def fresh_path(spark, label: str) -> str:
    """A new, unused path under the session's shared folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet, with the writer's ``options``, to a fresh shared path and read it back."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Within this context, Python functions in tasks get up to ``rows`` rows at once.

    Whole texts are long. A batch of the usual 10,000 is held several times over, by the task and by its Python worker.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Workspace:
    """Intermediate tables that are deleted when the ``with`` block ends.

    What the block returns must be stored outside it, as later reads would miss these tables.
    """

    def __init__(self) -> None:
        self._written: list[tuple[SparkSession, str]] = []

    def stored(self, df: DataFrame, label: str) -> DataFrame:
        """Like ``stored``, for the time of the block."""
        path = fresh_path(df.sparkSession, label)
        df.write.parquet(path)
        self._written.append((df.sparkSession, path))
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *failure) -> None:
        for spark, path in self._written:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._written.clear()
