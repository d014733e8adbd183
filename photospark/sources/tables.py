"""Named Parquet tables of a data set folder.

A data set folder holds one Parquet file (or directory) per table, named
``<table>.parquet``. Jobs read tables through :func:`read_table` so that a
column list, when given, reaches the Parquet scan as its read schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` of the folder, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df
