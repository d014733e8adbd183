"""Pool job-log analytics on a small hand-made log.

Four jobs (id, host, start s, end s): (0, A, 0, 10), (1, B, 2, 6),
(2, A, 10, 15), (3, B, 8, 12). The log lines are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from photospark.operators import pool

T0 = dt.datetime(2024, 2, 28, 23, 0, 0)
JOBS = [(0, "A", 0, 10), (1, "B", 2, 6), (2, "A", 10, 15), (3, "B", 8, 12)]


def _stamp(sec):
    return (T0 + dt.timedelta(seconds=sec)).strftime("%m/%d %H:%M:%S")


def _lines(spark, late=False):
    events = []
    for job, host, start, end in JOBS:
        events.append((start, 0, f"001 (77.{job:03d}.000) {_stamp(start)} Job executing on host: <{host}:9618?addrs=x>"))
        events.append((end, 1, f"005 (77.{job:03d}.000) {_stamp(end)} Job terminated."))
    events.sort()
    rows = [("condor/p/jobs.log", 1, f"000 (77.000.000) {_stamp(0)} Job submitted from host: <10.0.0.1:9618>")]
    for i, (_, _, text) in enumerate(events):
        rows.append(("condor/p/jobs.log", 2 * i + 2, text))
        rows.append(("condor/p/jobs.log", 2 * i + 3, "..."))
    rows.append(rows[3])  # a line read twice
    return spark.createDataFrame(rows, "log_file string, line_no long, line string")


def _secs(ts):
    return (ts - T0).total_seconds()


def test_events_and_intervals(spark):
    ev = pool.condor_events(_lines(spark))
    assert ev.count() == 8
    iv = {r.task_id: (r.host, r.duration_s) for r in pool.host_intervals(ev).collect()}
    assert iv == {0: ("A", 10.0), 1: ("B", 4.0), 2: ("A", 5.0), 3: ("B", 4.0)}


def _steps(spark):
    ev = pool.condor_events(_lines(spark))
    return pool.timeline_steps(pool.allocation_events(ev, pool.host_intervals(ev)))


def test_concurrency_and_peak(spark):
    steps = _steps(spark)
    tl = pool.concurrency_timeline(steps).orderBy("seq").collect()
    assert [r.active for r in tl] == [1, 2, 1, 2, 1, 2, 1, 0]
    rep = {r.host: (r.peak, r.balanced) for r in pool.host_allocation_report(steps).collect()}
    assert rep == {None: (2, True), "A": (1, True), "B": (1, True)}


def test_segments(spark):
    seg = pool.allocation_segments(_steps(spark)).collect()
    got = sorted((r.host, _secs(r.start), r.duration_s, r.active) for r in seg)
    assert got == [("A", 0, 15.0, 1), ("B", 2, 4.0, 1), ("B", 6, 2.0, 0), ("B", 8, 4.0, 1)]


def test_idle(spark):
    lines = _lines(spark)
    steps = _steps(spark)
    span = pool.pool_log_span(lines)
    idle = pool.idle_timeline(steps, span).collect()
    got = sorted((r.offset_s, r.duration_s, r.idle) for r in idle)
    assert got == [(0, 2, 1), (2, 4, 0), (6, 2, 1), (8, 4, 0), (12, 3, 1)]


def test_host_performance(spark):
    ev = pool.condor_events(_lines(spark))
    rows = pool.host_performance_report(pool.host_intervals(ev), ev).orderBy("rank").collect()
    assert [(r.host, r.min_s, r.max_s, r.tasks, r.rank) for r in rows] == [
        ("B", 4.0, 4.0, 2, 1), ("A", 5.0, 10.0, 2, 2)]
    assert rows[0].run_wall_s == 15.0


@pytest.mark.parametrize("batch", [7, 100, 10_000])
def test_running_matches_single_window(spark, batch):
    """Scanned in batches of any size, running values equal one window over the whole partition."""
    from pyspark.sql import Window
    from photospark.operators.ordered import running
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 7 % 3).alias("p"), F.col("id").alias("o"),
        (F.col("id") * 7 % 11 - 5).alias("v"))
    df = df.withColumn("sparse", F.when(F.col("o") % 301 == 0, F.col("v")))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    got = running(df, ["p"], ["o"], sums={"s": F.col("v")}, seq="n",
                  next_of={"nx": "v"}, prev_of={"pv": "v"}, last_of={"lv": "sparse"})
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    w = Window.partitionBy("p").orderBy("o")
    want = df.select("p", "o", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.row_number().over(w).alias("n"), F.lead("v").over(w).alias("nx"),
                     F.lag("v").over(w).alias("pv"),
                     F.last("sparse", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
                     .alias("lv"))
    a = sorted((tuple(r) for r in got.select("p", "o", "s", "n", "nx", "pv", "lv").collect()), key=str)
    b = sorted((tuple(r) for r in want.collect()), key=str)
    assert a == b
