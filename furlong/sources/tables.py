"""Reading the panel tables.

Every table is Parquet; reads go through ``spark.read.parquet`` so column
pruning and filter pushdown reach the scan.  Timestamps are stored without a
time zone and read as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_state(spark: SparkSession, root: str, name: str) -> str:
    """The table's path with a digest of its files' names, sizes and times, which changes with its content."""
    path = table_path(root, name)
    files = spark.read.parquet(path).select(
        F.xxhash64("_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time").alias("h")).distinct()
    row = files.agg(F.count("*").alias("files"), F.bit_xor("h").alias("digest")).first()
    return f"{path}@{row['files']}-{row['digest']}"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from folder ``root``, optionally only some columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
