"""Peak concurrency of pool job logs, kept current as log lines arrive.

A late line can change an earlier peak, because events are ordered by
time and job rather than by arrival, so the report is not a running
aggregate. Each micro-batch parses its lines into events and appends them
under a hashed bucket of their log, then recomputes the report for the logs
that batch touched from their stored events (reading only the touched
buckets) and replaces those logs' rows (dynamic partition overwrite). A
replayed batch appends its events again; events are de-duplicated by
(log, line) when read, so the report is unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photospark.operators import pool
from photospark.streaming.sources import run_to_end, state_folder, stream_table

#: Stored events are partitioned by a hash of their log into this many buckets.
LOG_BUCKETS = 256


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def start_pool_concurrency(spark: SparkSession, folder: str, out_dir: str, year: int = pool.DEFAULT_YEAR,
                           max_files_per_trigger: int | None = None):
    lines = stream_table(spark, folder, "log_lines", max_files_per_trigger)
    parsed = pool.parse_condor_events(lines, year)
    events_path = os.path.join(out_dir, "events")
    report_path = os.path.join(out_dir, "report")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_lb", F.pmod(F.xxhash64("log_file"), F.lit(LOG_BUCKETS))).persist()
        batch.write.mode("append").partitionBy("_lb").parquet(events_path)
        buckets = [r["_lb"] for r in batch.select("_lb").distinct().collect()]
        touched = batch.select("log_file").distinct()
        events = (spark.read.schema(batch.schema).parquet(events_path).filter(F.col("_lb").isin(buckets)).drop("_lb")
                  .join(touched, "log_file", "left_semi").dropDuplicates(["log_file", "line_no"]))
        steps = pool.timeline_steps(pool.allocation_events(events, pool.host_intervals(events)))
        report = pool.host_allocation_report(steps)
        _overwrite_partitions(report.withColumn("_log", F.col("log_file")), report_path, "_log")
        batch.unpersist()

    return (parsed.writeStream.foreachBatch(update)
            .option("checkpointLocation", os.path.join(out_dir, "checkpoint")).start())


def read_pool_concurrency(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "report")).drop("_log").select(
        "log_file", "host", "peak", "executions", "terminations", "balanced")


def stream_pool_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow pool logs of ``data_dir`` to the end; the allocation report."""
    out = state_folder(spark, "pool-concurrency")
    run_to_end(start_pool_concurrency(spark, data_dir, out))
    return read_pool_concurrency(spark, out)
