"""Live task state of batch estimation runs, from log lines as they arrive.

Each line is parsed on its own (start, finish or failure report); the
state per (log, task) keeps only duplicate-insensitive aggregates
(earliest start, earliest finish, any failure, the start's path), so lines
read twice and lines arriving in any order give the same state. The full
state is written to a table after every micro-batch (complete mode through
``foreachBatch``, an idempotent overwrite), and the query's checkpoint
carries the state across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photospark.functions.logparse import FAILURE_RE
from photospark.operators import logs
from photospark.streaming.sources import run_to_end, state_folder, stream_table


def task_updates(lines: DataFrame, program: str = logs.DEFAULT_PROGRAM) -> DataFrame:
    """Per-line contributions (works on streaming and static lines)."""
    ev = logs.task_events(logs.parse_timing_events(lines), program)
    starts = ev.select("log_file", "task_id", F.lit(1).alias("_k"), "line_no", "ts", "path", "event")
    pre = lines.filter(F.col("line").contains("Error: child process returned failure:"))
    fails = pre.select("log_file", F.regexp_extract("line", FAILURE_RE, 1).try_cast("long").alias("task_id"),
                       F.lit(2).alias("_k"), "line_no", F.lit(None).cast("timestamp_ntz").alias("ts"),
                       F.lit(None).cast("string").alias("path"), F.lit("Failure").alias("event"))
    return starts.unionByName(fails.filter(F.col("task_id").isNotNull()))


def task_state(updates: DataFrame) -> DataFrame:
    """Aggregate per (log, task); insensitive to duplicates and order."""
    is_start = F.col("event") == "Starting"
    is_fin = F.col("event") == "Finished"
    return updates.groupBy("log_file", "task_id").agg(
        F.min(F.when(is_start, F.col("ts"))).alias("start"),
        F.min(F.when(is_fin, F.col("ts"))).alias("end"),
        F.max(F.col("event") == "Failure").alias("failed"),
        F.max((is_start | is_fin).cast("int")).alias("has_task_event"),
        F.min(F.when(is_start | is_fin, F.struct((~is_start).cast("int").alias("o"),
                                                  F.col("line_no"), F.col("path")))).alias("_p"))


def task_status(state: DataFrame) -> DataFrame:
    """Final rows: tasks with a start or finish, and their status."""
    status = (F.when(F.col("end").isNotNull(), F.lit("finished"))
              .when(F.coalesce(F.col("failed"), F.lit(False)), F.lit("failed"))
              .otherwise(F.lit("running")))
    return state.filter(F.col("has_task_event") == 1).select(
        "log_file", "task_id", F.col("_p.path").alias("path"), "start", "end", status.alias("status"))


def start_task_monitor(spark: SparkSession, folder: str, out_dir: str,
                       max_files_per_trigger: int | None = None):
    """Start the monitor over ``log_lines*.parquet`` in ``folder``; state in ``out_dir``."""
    lines = stream_table(spark, folder, "log_lines", max_files_per_trigger)
    state = task_state(task_updates(lines))
    table = os.path.join(out_dir, "state")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return (state.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", os.path.join(out_dir, "checkpoint")).start())


def read_task_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    return task_status(spark.read.parquet(os.path.join(out_dir, "state")))


def stream_task_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the log lines of ``data_dir`` to the end and return each task's state."""
    out = state_folder(spark, "task-monitor")
    run_to_end(start_task_monitor(spark, data_dir, out))
    return read_task_monitor(spark, out)
