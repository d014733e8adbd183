"""Streaming sources: tables whose files land in a folder over time.

A table ``name`` is everything named ``<name>*.parquet`` in a landing folder:
single files, and folders of part files as Spark writes them. Each new file is
picked up once (the file source records what it has read in the query's
checkpoint, so a restarted query neither loses nor repeats files).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from photospark.session import checkpoint_dir


def table_pattern(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}*.parquet")


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of table ``name`` in ``folder``."""
    reader = spark.readStream.schema(static_table(spark, folder, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_pattern(folder, name))


def static_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_pattern(folder, name))


def state_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for a stream's state and output."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def run_to_end(query) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
