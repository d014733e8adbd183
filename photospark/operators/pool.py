"""Pool job logs: host intervals, concurrency, allocation and idle time.

A pool log records when each job starts executing on a host and when it
terminates; an evicted job executes again, maybe elsewhere. From those
events this module derives per-job intervals, the running number of jobs
overall and per host, the periods of constant allocation per host and the
idle slots below the peak.

Events of one log are ordered by (time, job, host, executing before
terminated); running values use :func:`photospark.operators.ordered.running`,
which spreads a long log over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photospark.functions.logparse import (POOL_EXEC_RE, POOL_HOST_RE,
                                           POOL_TASK_RE, POOL_TERM_RE,
                                           POOL_TIME_RE, duration_seconds,
                                           make_ts)
from photospark.operators.ordered import running

DEFAULT_YEAR = 2024
POOL_PREFIX = "condor/"


def condor_events(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Executing and terminated events: (log_file, line_no, ts, event, task_id, host)."""
    return parse_condor_events(lines, year).dropDuplicates(["log_file", "line_no"])


def parse_condor_events(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Events of each line, duplicates kept (row-wise, stream-safe)."""
    line = F.col("line")
    pre = lines.filter(line.contains("Job executing") | line.contains("Job terminated"))
    is_exec = line.rlike(POOL_EXEC_RE)
    is_term = line.rlike(POOL_TERM_RE)

    def parts(pattern):
        return [F.regexp_extract(line, pattern, i) for i in range(2, 7)]

    ex, te = parts(POOL_EXEC_RE), parts(POOL_TERM_RE)
    ts = F.when(is_exec, make_ts(F.lit(str(year)), *ex)).when(is_term, make_ts(F.lit(str(year)), *te))
    event = F.when(is_exec, F.lit("executing")).when(is_term, F.lit("terminated"))
    host = F.when(is_exec, F.regexp_extract(line, POOL_HOST_RE, 1))
    task = F.regexp_extract(line, POOL_TASK_RE, 1).try_cast("long")
    out = pre.select("log_file", "line_no", ts.alias("ts"), event.alias("event"),
                     task.alias("task_id"), host.alias("host"))
    return out.filter(F.col("event").isNotNull() & F.col("ts").isNotNull()
                      & F.col("task_id").isNotNull())


def host_intervals(events: DataFrame) -> DataFrame:
    """Each termination paired with the job's latest earlier execution.

    An as-of match per (log, job): the last executing event before the
    terminated line, by line number. Even a job with an enormous number of
    events is never gathered into one task.
    """
    ex = F.when(F.col("event") == "executing", F.struct("ts", "host"))
    marked = running(events.withColumn("_ex", ex), ["log_file", "task_id"], ["line_no"],
                     last_of={"_exec": "_ex"})
    out = marked.filter((F.col("event") == "terminated") & F.col("_exec").isNotNull())
    return out.select("log_file", "line_no", "task_id", F.col("_exec.host").alias("host"),
                      F.col("_exec.ts").alias("start"), F.col("ts").alias("end"),
                      duration_seconds(F.col("_exec.ts"), F.col("ts")).alias("duration_s"))


def allocation_events(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """+1 per execution and -1 per counted termination, with its host."""
    starts = events.filter(F.col("event") == "executing").select(
        "log_file", "line_no", "ts", "task_id", "host", F.lit(1).alias("delta"))
    ends = intervals.select("log_file", "line_no", F.col("end").alias("ts"), "task_id", "host",
                            F.lit(-1).alias("delta"))
    return starts.unionByName(ends)


#: Event order inside a log: time, job, host, executing before terminated.
EVENT_ORDER = ["ts", "task_id", "host", "_kind", "line_no"]


def log_steps(alloc: DataFrame) -> DataFrame:
    """Ordered events of each log with ``seq``, the running count ``active`` and ``next_ts`` (next event of the log)."""
    df = alloc.withColumn("_kind", F.when(F.col("delta") > 0, 0).otherwise(1))
    return running(df, ["log_file"], EVENT_ORDER, sums={"active": F.col("delta")}, seq="seq", next_of={"next_ts": "ts"})


def host_steps(alloc: DataFrame) -> DataFrame:
    """Ordered events of each host in a log, with ``host_active`` and ``host_next_ts`` (next event on the same host)."""
    df = alloc.withColumn("_kind", F.when(F.col("delta") > 0, 0).otherwise(1))
    return running(df, ["log_file", "host"], EVENT_ORDER, sums={"host_active": F.col("delta")},
                   next_of={"host_next_ts": "ts"})


def timeline_steps(alloc: DataFrame) -> DataFrame:
    """Both of the above on one row for each event."""
    return host_steps(log_steps(alloc))


def concurrency_timeline(steps: DataFrame) -> DataFrame:
    """Running active count, overall and per host, after each event."""
    dur = F.coalesce(duration_seconds("ts", "next_ts"), F.lit(0.0))
    return steps.select("log_file", F.col("seq").cast("long").alias("seq"), "ts", "task_id",
                        "host", F.col("delta").cast("int").alias("delta"),
                        F.col("active").cast("long").alias("active"),
                        F.col("host_active").cast("long").alias("host_active"),
                        dur.alias("duration_s"))


def host_allocation_report(timeline: DataFrame) -> DataFrame:
    """Peak concurrency per (log, host) and per log (host NULL), with balance."""
    per_host = timeline.groupBy("log_file", "host").agg(
        F.max("host_active").alias("peak"),
        F.count(F.when(F.col("delta") > 0, 1)).alias("executions"),
        F.count(F.when(F.col("delta") < 0, 1)).alias("terminations"))
    per_log = timeline.groupBy("log_file").agg(
        F.max("active").alias("peak"),
        F.count(F.when(F.col("delta") > 0, 1)).alias("executions"),
        F.count(F.when(F.col("delta") < 0, 1)).alias("terminations")
    ).withColumn("host", F.lit(None).cast("string"))
    out = per_host.unionByName(per_log)
    return out.select("log_file", "host", F.col("peak").cast("long").alias("peak"),
                      F.col("executions").cast("long").alias("executions"),
                      F.col("terminations").cast("long").alias("terminations"),
                      (F.col("executions") == F.col("terminations")).alias("balanced"))


def merge_steps(steps: DataFrame, partition: list[str], level: str) -> DataFrame:
    """Drop zero-length steps and merge neighbours of equal level.

    ``steps`` has ``start`` (timestamp), ``end`` and ``level``; steps of a
    partition tile time in order. Gaps and islands: a new island starts where
    the level changes; the island number is a running sum of those starts.
    """
    kept = steps.filter(F.col("end") != F.col("start"))
    prev = running(kept, partition, ["start"], prev_of={"_prev": level})
    flagged = prev.withColumn("_new", F.when(F.col("_prev").isNull()
                                             | (F.col("_prev") != F.col(level)), 1).otherwise(0))
    islands = running(flagged, partition, ["start"], sums={"_island": F.col("_new")})
    merged = islands.groupBy(*partition, "_island").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.first(level).alias(level))
    return merged.drop("_island")


def allocation_segments(steps: DataFrame) -> DataFrame:
    """Per host, periods of constant running-job count (from :func:`host_steps`)."""
    by_host = steps.filter(F.col("host_next_ts").isNotNull()).select(
        "log_file", "host", F.col("ts").alias("start"), F.col("host_next_ts").alias("end"),
        F.col("host_active").alias("active"))
    merged = merge_steps(by_host, ["log_file", "host"], "active")
    return merged.select("log_file", "host", "start",
                         duration_seconds("start", "end").alias("duration_s"),
                         F.col("active").cast("long").alias("active"))


def pool_log_span(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """First and last ``MM/DD HH:MM:SS`` stamp of each pool log, by line order."""
    pool = lines.filter(F.col("log_file").startswith(POOL_PREFIX))
    line = F.col("line")
    parts = [F.regexp_extract(line, POOL_TIME_RE, i) for i in range(1, 6)]
    stamped = pool.select("log_file", "line_no",
                          make_ts(F.lit(str(year)), *parts).alias("ts")).filter(F.col("ts").isNotNull())
    span = stamped.groupBy("log_file").agg(
        F.min_by("ts", "line_no").alias("first_ts"), F.max_by("ts", "line_no").alias("last_ts"))
    return span.select("log_file", "first_ts", "last_ts",
                       duration_seconds("first_ts", "last_ts").alias("span_s"))


def idle_timeline(steps: DataFrame, span: DataFrame) -> DataFrame:
    """Idle slots (peak minus active) in merged segments from the log's start (from :func:`log_steps`)."""
    peak = steps.groupBy("log_file").agg(F.max("active").alias("_peak"))
    t0 = span.select("log_file", F.col("first_ts").alias("_t0"))
    between = steps.filter(F.col("next_ts").isNotNull()).select(
        "log_file", F.col("ts").alias("start"), F.col("next_ts").alias("end"), "active")
    # The step before the first event, at level 0, starts at the log's first stamp.
    firsts = steps.filter(F.col("seq") == 1).select("log_file", F.col("ts").alias("end"))
    lead_in = (firsts.join(t0, "log_file")
               .select("log_file", F.col("_t0").alias("start"), "end",
                       F.lit(0).cast("long").alias("active")))
    all_steps = between.unionByName(lead_in).join(peak, "log_file")
    all_steps = all_steps.withColumn("idle", (F.col("_peak") - F.col("active")).cast("long")) \
        .drop("_peak", "active")
    merged = merge_steps(all_steps, ["log_file"], "idle").join(t0, "log_file")
    return merged.select("log_file", duration_seconds("_t0", "start").alias("offset_s"),
                         duration_seconds("start", "end").alias("duration_s"),
                         F.col("idle").cast("long").alias("idle"))


def host_performance_report(intervals: DataFrame, events: DataFrame) -> DataFrame:
    """Shortest and longest job per host, hosts ranked fastest first, run span."""
    per_host = intervals.groupBy("log_file", "host").agg(
        F.min("duration_s").alias("min_s"), F.max("duration_s").alias("max_s"),
        F.count(F.lit(1)).alias("tasks"))
    rank = F.rank().over(Window.partitionBy("log_file").orderBy("min_s", "host"))
    span = events.groupBy("log_file").agg(
        F.min(F.when(F.col("event") == "executing", F.col("ts"))).alias("run_start"),
        F.max(F.when(F.col("event") == "terminated", F.col("ts"))).alias("run_end"))
    out = per_host.withColumn("rank", rank.cast("int")).join(span, "log_file", "left")
    return out.select("log_file", "host", "min_s", "max_s", F.col("tasks").cast("long").alias("tasks"),
                      "rank", "run_start", "run_end",
                      duration_seconds("run_start", "run_end").alias("run_wall_s"))
