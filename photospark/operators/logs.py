"""Batch run logs: timing events, task intervals, attempts, spans, triage.

Input is a table of log lines ``(log_file, line_no, line)``; a line read
twice appears twice with the same file and number and counts once. All
per-log results are aggregates (``min_by``/``max_by`` over line numbers),
not windows, so a very long log is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photospark.functions.logparse import (BATCH_LOG_RE, FAILURE_LINE_RE, FAILURE_RE, PROBLEM_RE,
                                           duration_seconds, task_pattern,
                                           timing_parts)

DEFAULT_PROGRAM = "rail-estimate"
EVENTS = ("Starting", "Finished")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (log_file, line_no)."""
    return lines.dropDuplicates(["log_file", "line_no"])


def parse_timing_events(lines: DataFrame) -> DataFrame:
    """Starting and Finished events of each line, duplicates kept (row-wise, stream-safe).

    A cheap substring test keeps the regular expression off most lines.
    """
    pre = lines.filter(F.col("line").contains(": Starting: ")
                       | F.col("line").contains(": Finished: "))
    parts = timing_parts(F.col("line"))
    ev = pre.select("log_file", "line_no", *[v.alias(k) for k, v in parts.items()])
    return ev.filter(F.col("event").isin(*EVENTS) & F.col("ts").isNotNull())


def timing_events(lines: DataFrame) -> DataFrame:
    """Starting and Finished events: (log_file, line_no, ts, event, description).

    The duplicate check runs only on the matching lines.
    """
    return distinct_lines(parse_timing_events(lines))


def sum_execution_time(events: DataFrame, logs: str | None = None) -> DataFrame:
    """Per log: first start to the last finish with the same description.

    ``logs`` is an optional SQL LIKE pattern on ``log_file``. A log without a
    matching finish has duration 0. A last row with NULL ``log_file`` holds
    the total in seconds.
    """
    if logs:
        events = events.filter(F.col("log_file").like(logs))
    first = (events.filter(F.col("event") == "Starting")
             .groupBy("log_file")
             .agg(F.min_by(F.struct("line_no", "ts", "description"), "line_no").alias("s"))
             .select("log_file", F.col("s.line_no").alias("start_line"),
                     F.col("s.ts").alias("start"), F.col("s.description").alias("description")))
    fin = events.filter(F.col("event") == "Finished").select(
        "log_file", F.col("description").alias("f_desc"),
        F.col("line_no").alias("f_line"), F.col("ts").alias("f_ts"))
    matched = (first.join(fin, (first.log_file == fin.log_file)
                          & (first.description == fin.f_desc)
                          & (fin.f_line > first.start_line))
               .groupBy(first.log_file).agg(F.max_by("f_ts", "f_line").alias("finish")))
    per_log = (first.join(matched, "log_file", "left")
               .select("log_file", "start", "description",
                       F.coalesce("finish", "start").alias("finish")))
    per_log = per_log.withColumn("_us", F.timestamp_diff("MICROSECOND", F.col("start"), F.col("finish")))
    total = per_log.agg(F.sum("_us").alias("_us")).select(
        F.lit(None).cast("string").alias("log_file"),
        F.lit(None).cast("timestamp_ntz").alias("start"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("timestamp_ntz").alias("finish"), "_us")
    out = per_log.unionByName(total)
    return out.select("log_file", "start", "description", "finish",
                      (F.coalesce(F.col("_us"), F.lit(0)) / F.lit(1_000_000.0)).alias("duration_s"))


def task_events(events: DataFrame, program: str = DEFAULT_PROGRAM) -> DataFrame:
    """Task start and finish events: (log_file, line_no, ts, event, path, task_id)."""
    pat = task_pattern(program)
    out = events.filter(F.col("description").rlike(pat)).select(
        "log_file", "line_no", "ts", "event",
        F.regexp_extract("description", pat, 1).alias("path"),
        F.regexp_extract("description", pat, 2).try_cast("long").alias("task_id"))
    return out.filter(F.col("task_id").isNotNull())


def task_time_profile(tasks: DataFrame) -> DataFrame:
    """Interval of each finished task: its first finish and the latest earlier start."""
    fin = (tasks.filter(F.col("event") == "Finished")
           .groupBy("log_file", "task_id")
           .agg(F.min_by(F.struct("line_no", "ts"), "line_no").alias("f"))
           .select("log_file", "task_id", F.col("f.line_no").alias("f_line"),
                   F.col("f.ts").alias("end")))
    st = tasks.filter(F.col("event") == "Starting").select(
        "log_file", "task_id", F.col("line_no").alias("s_line"), F.col("ts").alias("s_ts"), "path")
    pairs = st.join(fin, ["log_file", "task_id"]).filter(F.col("s_line") < F.col("f_line"))
    out = (pairs.groupBy("log_file", "task_id", "end")
           .agg(F.max_by(F.struct("s_ts", "path"), "s_line").alias("s")))
    return out.select("log_file", "task_id", F.col("s.path").alias("path"),
                      F.col("s.s_ts").alias("start"), "end",
                      duration_seconds(F.col("s.s_ts"), F.col("end")).alias("duration_s"))


def batch_logs(df: DataFrame) -> DataFrame:
    """Rows of batch run logs, with ``run_id`` and ``job`` from the path."""
    return (df.filter(F.col("log_file").rlike(BATCH_LOG_RE))
            .withColumn("run_id", F.regexp_extract("log_file", BATCH_LOG_RE, 1))
            .withColumn("job", F.regexp_extract("log_file", BATCH_LOG_RE, 2).try_cast("long")))


def failure_lines(lines: DataFrame) -> DataFrame:
    """(log_file, line_no, task_id) of task failure reports, duplicates removed."""
    pre = lines.filter(F.col("line").contains("Error: child process returned failure:"))
    out = pre.select("log_file", "line_no",
                     F.regexp_extract("line", FAILURE_RE, 1).try_cast("long").alias("task_id"))
    return distinct_lines(out.filter(F.col("task_id").isNotNull()))


def task_attempts(lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per run and input path: starts, failures and whether it finished."""
    bt = batch_logs(tasks)
    starts = bt.filter(F.col("event") == "Starting")
    attempts = starts.groupBy("run_id", "path").agg(F.count(F.lit(1)).alias("attempts"))
    finished = (bt.filter(F.col("event") == "Finished").select("run_id", "path").distinct()
                .withColumn("finished", F.lit(True)))
    started_ids = starts.select("log_file", "run_id", "task_id", "path").distinct()
    fails = (batch_logs(failure_lines(lines)).select("log_file", "task_id")
             .join(started_ids, ["log_file", "task_id"])
             .groupBy("run_id", "path").agg(F.count(F.lit(1)).alias("failures")))
    return (attempts.join(fails, ["run_id", "path"], "left")
            .join(finished, ["run_id", "path"], "left")
            .select("run_id", "path", "attempts",
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
                    F.coalesce("finished", F.lit(False)).alias("finished")))


def failed_tasks(lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every failure report of the batch logs, with what explains it.

    The failed task's input is that of its latest start before the report. Its
    own error log gives the last line and whether memory ran out. ``finished``
    tells whether any log of the run has a finish for the same input.
    """
    parts = {name: F.regexp_extract("line", FAILURE_LINE_RE, i).try_cast("long")
             for i, name in ((1, "ret"), (2, "signal"), (3, "task_id"), (5, "slot"))}
    fails = batch_logs(distinct_lines(lines.filter(F.col("line").rlike(FAILURE_LINE_RE)))).select(
        "log_file", "line_no", "run_id", F.regexp_extract("log_file", BATCH_LOG_RE, 2).alias("job"),
        F.regexp_extract("line", FAILURE_LINE_RE, 4).alias("host"), *[c.alias(n) for n, c in parts.items()])
    fails = fails.withColumn("error_log", F.concat(
        F.lit("runs/"), "run_id", F.lit("/log/"), "job", F.lit("/rail-estimate-"), F.col("task_id").cast("string"), F.lit(".err")))
    starts = tasks.filter(F.col("event") == "Starting").select(
        "log_file", "task_id", F.col("line_no").alias("start_line"), "path")
    paths = (fails.select("log_file", "line_no", "task_id").join(starts, ["log_file", "task_id"])
             .filter(F.col("start_line") < F.col("line_no"))
             .groupBy("log_file", "line_no").agg(F.max_by("path", "start_line").alias("path")))
    errors = (lines.join(fails.select(F.col("error_log").alias("log_file")).distinct(), "log_file", "left_semi")
              .groupBy(F.col("log_file").alias("error_log")).agg(
                  F.max_by("line", "line_no").alias("last_line"),
                  F.max(F.col("line").rlike("(?i)(oom|memory)")).alias("out_of_memory")))
    done = (batch_logs(tasks).filter(F.col("event") == "Finished").select("run_id", "path").distinct()
            .withColumn("finished", F.lit(True)))
    return (fails.join(paths, ["log_file", "line_no"], "left").join(errors, "error_log", "left")
            .join(done, ["run_id", "path"], "left")
            .select("log_file", "line_no", "run_id", "task_id", "path", "host", "slot", "ret", "signal", "last_line",
                    F.coalesce("out_of_memory", F.lit(False)).alias("out_of_memory"),
                    F.coalesce("finished", F.lit(False)).alias("finished")))


def run_span(lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Start, finish, wall time and status of every batch run log."""
    logs = batch_logs(lines.select("log_file").distinct()).select("log_file", "run_id")
    spans = (batch_logs(tasks).groupBy("log_file").agg(
        F.min(F.when(F.col("event") == "Starting", F.col("ts"))).alias("started"),
        F.max(F.when(F.col("event") == "Finished", F.col("ts"))).alias("finished")))
    out = logs.join(spans, "log_file", "left")
    status = (F.when(F.col("started").isNull(), F.lit("error"))
              .when(F.col("finished").isNull(), F.lit("running"))
              .otherwise(F.lit("finished")))
    return out.select("log_file", "run_id", "started", "finished",
                      duration_seconds("started", "finished").alias("wall_s"),
                      status.alias("status"))


def latest_run_log(lines: DataFrame) -> DataFrame:
    """Per run folder, the batch log with the largest job number."""
    per_log = (batch_logs(lines).groupBy("run_id", "log_file", "job")
               .agg(F.count_distinct("line_no").alias("n_lines")))
    best = (per_log.groupBy("run_id")
            .agg(F.max_by(F.struct("log_file", "job", "n_lines"), "job").alias("b")))
    return best.select("run_id", F.col("b.log_file").alias("log_file"),
                       F.col("b.job").alias("job"), F.col("b.n_lines").alias("n_lines"))


def problem_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines mentioning error, warn, traceback, oom or memory."""
    return distinct_lines(lines.filter(F.col("line").rlike(PROBLEM_RE)))


def log_triage(lines: DataFrame) -> DataFrame:
    """Logs with problem lines: how many, and the first one's text."""
    return (problem_lines(lines).groupBy("log_file")
            .agg(F.count(F.lit(1)).alias("matching_lines"),
                 F.min_by("line", "line_no").alias("first_match")))


def triage_texts(lines: DataFrame) -> DataFrame:
    """Distinct line texts of all logs that have a problem line."""
    flagged = problem_lines(lines).select("log_file").distinct()
    return lines.join(flagged, "log_file", "left_semi").select("line").distinct()


def error_log_lines(lines: DataFrame) -> DataFrame:
    """Distinct texts of task error logs (``*.err``) that mention a problem.

    Counts are combined in two aggregations, first per (text, log) and then
    per text, so a text repeated in every log never gathers in one task
    before map-side combining.
    """
    err = lines.filter(F.col("log_file").endswith(".err"))
    flagged = problem_lines(err).select("log_file").distinct()
    rows = distinct_lines(err.join(flagged, "log_file", "left_semi"))
    per_log = rows.groupBy("line", "log_file").agg(F.count(F.lit(1)).alias("_n"))
    return per_log.groupBy("line").agg(F.count(F.lit(1)).alias("n_logs"),
                                       F.sum("_n").cast("long").alias("n_lines"))


def consistency(task_ev: DataFrame) -> DataFrame:
    """Per log: starts, finishes, unfinished tasks, orphan finishes, balance.

    ``task_ev`` holds ``(log_file, line_no, task_id, kind)`` with kind
    ``start`` or ``finish``.
    """
    per_task = task_ev.groupBy("log_file", "task_id").agg(
        F.min(F.when(F.col("kind") == "start", F.col("line_no"))).alias("first_start"),
        F.max(F.when(F.col("kind") == "start", F.col("line_no"))).alias("last_start"),
        F.max(F.when(F.col("kind") == "finish", F.col("line_no"))).alias("last_finish"))
    unfinished = (per_task.filter(F.col("last_start").isNotNull()
                                  & (F.col("last_finish").isNull()
                                     | (F.col("last_finish") < F.col("last_start"))))
                  .groupBy("log_file").agg(F.count(F.lit(1)).alias("unfinished")))
    orphans = (task_ev.filter(F.col("kind") == "finish")
               .join(per_task.select("log_file", "task_id", "first_start"), ["log_file", "task_id"])
               .filter(F.col("first_start").isNull() | (F.col("first_start") > F.col("line_no")))
               .groupBy("log_file").agg(F.count(F.lit(1)).alias("orphans")))
    counts = task_ev.groupBy("log_file").agg(
        F.count(F.when(F.col("kind") == "start", 1)).alias("starts"),
        F.count(F.when(F.col("kind") == "finish", 1)).alias("finishes"))
    out = counts.join(unfinished, "log_file", "left").join(orphans, "log_file", "left")
    return out.select("log_file", "starts", "finishes",
                      F.coalesce("unfinished", F.lit(0)).cast("long").alias("unfinished"),
                      F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"),
                      (F.col("starts") == F.col("finishes")).alias("balanced"))


class InconsistentLogError(RuntimeError):
    """A log has a finish without a start, or unbalanced starts and finishes."""


def check_consistency(report: DataFrame) -> DataFrame:
    """Strict mode: raise if any log has orphans or is unbalanced."""
    bad = report.filter((F.col("orphans") > 0) | ~F.col("balanced")).select("log_file")
    count = bad.count()
    if count:
        some = ", ".join(r.log_file for r in bad.orderBy("log_file").limit(20).collect())
        raise InconsistentLogError(f"{count} inconsistent logs, the first of them: {some}")
    return report
