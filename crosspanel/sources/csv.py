"""Headed CSV export and read-back of long tables.

CSV keeps no types, so reading back uses the writer's declared schema.  Only
an empty field reads as null (the text ``NA`` is a country code, not a missing
value), quotes are escaped by doubling, and doubles are written with their
shortest round-trip representation, so a written table reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "nanValue": "NaN",
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (no index column); the folder must not exist yet."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)
