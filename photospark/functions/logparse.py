"""Regular expressions and column expressions for run-log lines.

Three line formats are understood:

* timing lines ``YYYY-MM-DD HH:MM:SS[.ffffff...]: <Event>: <description>``,
  written by the batch estimation and preprocessing jobs;
* task lines, timing lines whose description is
  ``<program> <input path> id=<n>``;
* pool job-log lines ``NNN (<cluster>.<proc>.<sub>) MM/DD HH:MM:SS Job ...``,
  whose year is not written and must be supplied.

Every parse is a JVM regular expression with a cheap substring pre-filter;
a line that does not match gives NULLs rather than an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Timing line: date, time, optional fraction, event word, description.
TIMING_RE = (r"(?s)(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?: "
             r"(\S+): (.*)")

#: Pool job-log events: executing (with host) and terminated.
POOL_TASK_RE = r"[.](\d+)[.]"
POOL_EXEC_RE = r"(?s)[.](\d+)[.].*(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2}) Job executing.*<.*:"
POOL_TERM_RE = r"(?s)[.](\d+)[.].*(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2}) Job terminated"
POOL_HOST_RE = r"(?s)^[^<]*<(.*):"

#: Any ``MM/DD HH:MM:SS`` stamp in a pool log line.
POOL_TIME_RE = r"(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})"

#: Batch run logs: ``runs/<run_id>/slurm-<job>.out``.
BATCH_LOG_RE = r"^runs/([^/]+)/slurm-(\d+)\.out$"

#: Failure report of a task in a batch log; the id names the failed task.
FAILURE_RE = r"Error: child process returned failure: .*?\bid=(\d+),"

#: The same report as a whole line: exit code, signal, task, host, slot.
FAILURE_LINE_RE = (r"^Error: child process returned failure: "
                   r"ret=(-?\d+), signal=(-?\d+), id=(\d+), host=(.*), slot=(-?\d+)\.$")

#: Words that flag a problem in a log line, matched in any case.
PROBLEM_RE = r"(?i)(error|warn|traceback|oom|memory)"


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _long(c: Column) -> Column:
    return c.try_cast("long")


def micro_fraction(frac: Column) -> Column:
    """Fraction digits as exactly six: extra digits dropped, missing padded."""
    return F.when(frac.isNull() | (frac == ""), F.lit("000000")).otherwise(
        F.rpad(F.substring(frac, 1, 6), 6, "0"))


def make_ts(year, month, day, hour, minute, second, frac6=None) -> Column:
    """A TIMESTAMP_NTZ from text parts; NULL for a date that does not exist."""
    sec = second if frac6 is None else F.concat(second, F.lit("."), frac6)
    return F.try_make_timestamp_ntz(
        _int(year if isinstance(year, Column) else F.lit(year)), _int(month), _int(day),
        _int(hour), _int(minute), sec.try_cast("decimal(8,6)"))


def timing_parts(line: Column) -> dict[str, Column]:
    """ts, event and description of a timing line (NULLs when no match)."""
    g = {i: F.regexp_extract(line, TIMING_RE, i) for i in range(1, 10)}
    matched = line.rlike(TIMING_RE)
    ts = make_ts(g[1], g[2], g[3], g[4], g[5], g[6], micro_fraction(g[7]))
    return {"ts": F.when(matched, ts), "event": F.when(matched, g[8]),
            "description": F.when(matched, g[9])}


def task_pattern(program: str) -> str:
    """``<program> <path> id=<digits>`` filling the whole description."""
    return r"(?s)^" + re.escape(program) + r" (.*) id=(\d+)$"


def duration_seconds(start, end) -> Column:
    """``end - start`` in seconds, exact to the microsecond."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
