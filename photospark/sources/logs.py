"""Reading run logs from text files, with each line's file and number.

Text files are read in splits, so no file is ever held whole by one task.
Line numbers come from the split each line was read in
(``_metadata.file_block_start``) and the line's position inside the split:
a small table of line counts per split (one row per split) is prefix-summed
per file and joined back, the same way a distributed row index is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from photospark.sources.catalog import relative_source


def scan_logs(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """(log_file, line_no, line) for every line of every file under ``root``.

    ``log_file`` is the path relative to ``root``; ``line_no`` is 1-based.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.text(root)
    rows = raw.select(
        relative_source(spark, root).alias("log_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"))
    # Inside one task the ids of one split are consecutive and in line order.
    blocks = (rows.groupBy("log_file", "_block", "_part")
              .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("log_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("log_file", "_block", "_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per input split: as many as the file listing the driver already holds.
    out = rows.join(F.broadcast(blocks), ["log_file", "_block", "_part"])
    return out.select("log_file", (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                      "line")
