"""Run-log jobs over the ``log_lines`` table of a data set folder.

Batch run logs give timing events, task intervals, attempts, run spans and
triage lists; pool job logs give host intervals, concurrency, allocation
segments, idle time and host performance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photospark.operators import logs, pool
from photospark.sources.tables import read_table

LOG_LINES = "log_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_LINES, ["log_file", "line_no", "line"])


def timing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting and Finished events of every log."""
    return logs.timing_events(_lines(spark, data_dir))


def sum_execution_time(spark: SparkSession, data_dir: str, logs_like: str | None = None) -> DataFrame:
    """Per log, first start to last matching finish; plus the total."""
    return logs.sum_execution_time(timing_events(spark, data_dir), logs_like)


def task_events(spark: SparkSession, data_dir: str,
                program: str = logs.DEFAULT_PROGRAM) -> DataFrame:
    """Start and finish events of estimation tasks, with path and task id."""
    return logs.task_events(timing_events(spark, data_dir), program)


def task_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval and duration of each finished task."""
    return logs.task_time_profile(task_events(spark, data_dir))


def task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts, failures and completion per run and input path."""
    lines = _lines(spark, data_dir)
    return logs.task_attempts(lines, logs.task_events(logs.timing_events(lines)))


def failed_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why estimation tasks of the batch runs failed, and whether their inputs were finished after all."""
    lines = _lines(spark, data_dir)
    return logs.failed_tasks(lines, logs.task_events(logs.timing_events(lines)))


def run_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, finish, wall time and status of each batch run log."""
    lines = _lines(spark, data_dir)
    return logs.run_span(lines, logs.task_events(logs.timing_events(lines)))


def latest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run folder, the batch log with the largest job number."""
    return logs.latest_run_log(_lines(spark, data_dir))


def log_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs that mention errors, warnings, tracebacks or memory trouble."""
    return logs.log_triage(_lines(spark, data_dir))


def log_triage_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct line texts of every log that :func:`log_triage` lists."""
    return logs.triage_texts(_lines(spark, data_dir))


def error_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines of task error logs that mention a problem."""
    return logs.error_log_lines(_lines(spark, data_dir))


def _consistency_events(lines: DataFrame, year: int) -> DataFrame:
    batch = logs.batch_logs(logs.task_events(logs.timing_events(lines))).select(
        "log_file", "line_no", "task_id",
        F.when(F.col("event") == "Starting", "start").otherwise("finish").alias("kind"))
    cond = pool.condor_events(lines.filter(F.col("log_file").startswith(pool.POOL_PREFIX)), year)
    cond = cond.select("log_file", "line_no", "task_id",
                       F.when(F.col("event") == "executing", "start").otherwise("finish").alias("kind"))
    return batch.unionByName(cond)


def log_consistency(spark: SparkSession, data_dir: str, strict: bool = False,
                    year: int = pool.DEFAULT_YEAR) -> DataFrame:
    """Unfinished tasks, orphan finishes and balance per log.

    With ``strict`` the job fails on any orphan finish or imbalance.
    """
    report = logs.consistency(_consistency_events(_lines(spark, data_dir), year))
    return logs.check_consistency(report) if strict else report


def condor_events(spark: SparkSession, data_dir: str, year: int = pool.DEFAULT_YEAR) -> DataFrame:
    """Executing and terminated events of pool job logs."""
    return pool.condor_events(_lines(spark, data_dir), year)


def host_intervals(spark: SparkSession, data_dir: str, year: int = pool.DEFAULT_YEAR) -> DataFrame:
    """Job intervals on the host of each job's last execution."""
    return pool.host_intervals(condor_events(spark, data_dir, year))


def _allocations(spark, data_dir, year):
    ev = condor_events(spark, data_dir, year)
    return pool.allocation_events(ev, pool.host_intervals(ev))


def _steps(spark, data_dir, year):
    return pool.timeline_steps(_allocations(spark, data_dir, year))


def concurrency_timeline(spark: SparkSession, data_dir: str, year: int = pool.DEFAULT_YEAR) -> DataFrame:
    """Running count of jobs, overall and per host, after each event."""
    return pool.concurrency_timeline(_steps(spark, data_dir, year))


def host_allocation_report(spark: SparkSession, data_dir: str, year: int = pool.DEFAULT_YEAR) -> DataFrame:
    """Peak concurrency per log and host, and whether the log balances."""
    return pool.host_allocation_report(_steps(spark, data_dir, year))


def allocation_segments(spark: SparkSession, data_dir: str, year: int = pool.DEFAULT_YEAR) -> DataFrame:
    """Per host, periods with a constant number of running jobs."""
    return pool.allocation_segments(pool.host_steps(_allocations(spark, data_dir, year)))


def idle_timeline(spark: SparkSession, data_dir: str, year: int = pool.DEFAULT_YEAR) -> DataFrame:
    """Idle slots below the peak over time, per pool log."""
    span = pool.pool_log_span(_lines(spark, data_dir), year)
    return pool.idle_timeline(pool.log_steps(_allocations(spark, data_dir, year)), span)


def allocation_bundle(spark: SparkSession, data_dir: str, year: int = pool.DEFAULT_YEAR):
    """The allocation report with its segments and idle timeline.

    The timeline is written to the shared folder once, and all three read it.
    """
    steps = _steps(spark, data_dir, year)
    span = pool.pool_log_span(_lines(spark, data_dir), year)
    report = pool.host_allocation_report(steps)
    return report, pool.allocation_segments(steps), pool.idle_timeline(steps, span)


def host_performance_report(spark: SparkSession, data_dir: str, year: int = pool.DEFAULT_YEAR) -> DataFrame:
    """Shortest and longest job per host, ranked, with the run's span."""
    ev = condor_events(spark, data_dir, year)
    return pool.host_performance_report(pool.host_intervals(ev), ev)


def pool_log_span(spark: SparkSession, data_dir: str, year: int = pool.DEFAULT_YEAR) -> DataFrame:
    """First and last timestamp of each pool job log."""
    return pool.pool_log_span(_lines(spark, data_dir), year)
