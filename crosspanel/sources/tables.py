"""Readers of the landed tables.

Each table is one Parquet folder or file named after the table under a source
folder.  Only the columns a job uses are selected, so the scan reads only
those (``ReadSchema`` in the plan), and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosspanel.sources.store import files_digest

TABLES = (
    "data_sources",
    "indicator_catalog",
    "economies",
    "indicator_values",
    "sdmx_codes",
    "sdmx_series",
    "world_shapes",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one landed table; with ``columns`` only those are selected."""
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*columns) if columns else df


def data_digest(spark: SparkSession, source_dir: str, *names: str) -> str:
    """Digest of the files of the named tables, or of all tables."""
    return files_digest(spark, *(table_path(source_dir, name) for name in names or TABLES))


class Tables:
    """The landed tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
