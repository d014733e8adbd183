"""Mode histogram of estimator output, kept current as output rows arrive.

New ``pdf_estimates`` rows are binned on the default grid and counted per
(file, bin); the counts, one row per (file, bin), are matched to the
``pdf_files`` table only when the histogram is read, so the stream itself
joins nothing. Counts live in the query's state store; the checkpoint makes
every row count exactly once across stops and restarts. Rows with a mode
that cannot be binned still mark their file as having modes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photospark.functions.grid import DEFAULT_POINTS, DEFAULT_STEP, bin_index, edge
from photospark.streaming.sources import run_to_end, state_folder, static_table, stream_table

N_BINS = DEFAULT_POINTS - 1


def mode_counts(estimates: DataFrame) -> DataFrame:
    """(source, bin, n) with bin NULL for modes outside the grid (stream or batch)."""
    return (estimates.filter(F.col("zmode").isNotNull())
            .select("source", bin_index("zmode").alias("bin"))
            .groupBy("source", "bin").agg(F.count(F.lit(1)).alias("n")))


def histogram_from_counts(counts: DataFrame, files: DataFrame) -> DataFrame:
    """Every bin of every listed file with modes, zeros included, plus the total rows."""
    spark = counts.sparkSession
    counts = counts.join(files.select("source"), "source", "left_semi")
    sources = counts.select("source").distinct()
    all_bins = sources.select("source", F.explode(F.sequence(F.lit(0).cast("long"),
                                                             F.lit(N_BINS - 1).cast("long"))).alias("bin"))
    binned = counts.filter(F.col("bin").isNotNull())
    per_file = (all_bins.join(binned, ["source", "bin"], "left")
                .select("source", "bin", F.coalesce("n", F.lit(0)).cast("long").alias("count")))
    totals = binned.groupBy("bin").agg(F.sum("n").alias("n"))
    total = (spark.range(N_BINS).select(F.col("id").alias("bin")).join(totals, "bin", "left")
             .select(F.lit(None).cast("string").alias("source"), "bin",
                     F.coalesce("n", F.lit(0)).cast("long").alias("count")))
    out = per_file.unionByName(total)
    return out.select("source", "bin", edge("bin", DEFAULT_STEP).alias("z_low"),
                      edge(F.col("bin") + 1, DEFAULT_STEP).alias("z_high"), "count")


def start_zmode_histogram(spark: SparkSession, folder: str, out_dir: str,
                          max_files_per_trigger: int | None = None):
    est = stream_table(spark, folder, "pdf_estimates", max_files_per_trigger)
    counts = mode_counts(est)
    table = os.path.join(out_dir, "counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", os.path.join(out_dir, "checkpoint")).start())


def read_zmode_histogram(spark: SparkSession, out_dir: str, folder: str) -> DataFrame:
    """The histogram from the stream's counts, for the files listed in ``folder``."""
    return histogram_from_counts(spark.read.parquet(os.path.join(out_dir, "counts")),
                                 static_table(spark, folder, "pdf_files"))


def stream_zmode_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow estimator output of ``data_dir`` to the end; the per-file and total histogram."""
    out = state_folder(spark, "zmode-histogram")
    run_to_end(start_zmode_histogram(spark, data_dir, out))
    return read_zmode_histogram(spark, out, data_dir)
