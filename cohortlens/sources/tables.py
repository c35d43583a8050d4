"""Reading the delivered Parquet tables.

Every job takes the folder holding the tables as an argument; a table is
``<folder>/<name>.parquet``. Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "assessments",
    "assessment_lines",
    "school_directory",
    "area_crime",
    "area_aliases",
    "model_weights",
    "scenarios",
    "prediction_log",
    "county_replies",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One delivered table as a DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


# Tables that grow with the data; their scans are spread over the task slots when a
# small delivery arrives as fewer splits than the cluster has slots.
GROWING = ("assessments", "assessment_lines")


def spread_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that fills at most half of the cluster's task slots.

    Larger inputs read as about one split for each slot or more, so there this is a no-op and no
    row is moved; it only helps when a small table arrives as one or two row groups and would
    otherwise keep most cores idle through the parsing, joins and aggregations that follow.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= slots:
        return df.repartition(slots)
    return df


class Tables:
    """Lazy accessor for the delivered tables of one folder: ``Tables(spark, d).assessments``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in GROWING:
            return spread_scan(read_table(self.spark, self.base_dir, name))
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
