"""Run bookkeeping jobs: resubmission plans and run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photospark.operators import logs, runs
from photospark.sources.mirrored import MirroredOutputs
from photospark.sources.tables import read_table


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queued resubmission, the input files still to process and why."""
    return runs.resume_plan(read_table(spark, data_dir, "run_commands"),
                            read_table(spark, data_dir, "run_files"))


def resume_actions(spark: SparkSession, data_dir: str):
    """What a resume does besides the plan: unfinished outputs to replace, keys to record."""
    commands = read_table(spark, data_dir, "run_commands")
    files = read_table(spark, data_dir, "run_files")
    return runs.unfinished_outputs(commands, files), runs.new_run_keys(commands)


def record_run_keys(keys: DataFrame, path: str) -> None:
    """Append the run keys of resumed runs to the key record at ``path``."""
    keys.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(path)


def prepare_resume(spark: SparkSession, data_dir: str, outputs_root: str, keys_path: str) -> int:
    """Get queued runs ready to resume; returns how many unfinished outputs were moved out of the way.

    The outputs of a run lie in ``outputs_root`` under its id. Unfinished ones
    move to ``_replaced`` there, and the new run keys are recorded.
    """
    unfinished, keys = resume_actions(spark, data_dir)
    paths = [f"{r.run_id}/{r.rel_path}" for r in unfinished.select("run_id", "rel_path").collect()]  # names only
    moved = MirroredOutputs(spark, outputs_root).set_aside(paths)
    record_run_keys(keys, keys_path)
    return moved


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per batch run: span, files, output size, objects."""
    lines = read_table(spark, data_dir, "log_lines", ["log_file", "line_no", "line"])
    tasks = logs.task_events(logs.timing_events(lines))
    return runs.run_report(read_table(spark, data_dir, "run_files"), logs.latest_run_log(lines),
                           logs.run_span(lines, tasks), read_table(spark, data_dir, "pdf_files"),
                           read_table(spark, data_dir, "pdf_estimates"))


def append_run_report(report: DataFrame, path: str) -> None:
    """Append report rows to the runs' info record (a Parquet table)."""
    report.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(path)


def unfinished_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``inprogress_`` outputs of queued runs: what resuming them will replace."""
    return runs.unfinished_outputs(read_table(spark, data_dir, "run_commands"),
                                   read_table(spark, data_dir, "run_files"))


def resume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the resumed runs finished what was planned and left the rest alone."""
    return runs.resume_check(*[read_table(spark, data_dir, t) for t in ("run_commands", "run_files", "resumed_files")])
