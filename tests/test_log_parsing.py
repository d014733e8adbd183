"""Log-line parsing edge cases; the log lines are made up for the test."""

import datetime as dt

from photospark.operators import logs, pool


def _lines(spark, rows):
    return spark.createDataFrame([("runs/r1/slurm-7.out", i + 1, t) for i, t in enumerate(rows)],
                                 "log_file string, line_no long, line string")


def test_fraction_digits_and_no_fraction(spark):
    df = _lines(spark, ["2024-09-02 21:56:22.7148139: Starting: x",
                        "2024-09-02 21:56:23: Finished: x",
                        "2024-09-02 21:56:24.5: Starting:  two  spaces ",
                        "no timestamp: Starting: y",
                        "2024-09-02 21:56:25.1: Warning: z"])
    got = {r.line_no: (r.ts, r.event, r.description) for r in logs.timing_events(df).collect()}
    assert got[1] == (dt.datetime(2024, 9, 2, 21, 56, 22, 714813), "Starting", "x")
    assert got[2][0] == dt.datetime(2024, 9, 2, 21, 56, 23)
    assert got[3] == (dt.datetime(2024, 9, 2, 21, 56, 24, 500000), "Starting", " two  spaces ")
    assert set(got) == {1, 2, 3}


def test_execution_time_example(spark):
    df = _lines(spark, ["2024-09-02 21:56:22.714813: Starting: job", "2024-09-03 22:37:19.369830: Finished: job"])
    rows = logs.sum_execution_time(logs.timing_events(df)).collect()
    per_log = [r for r in rows if r.log_file is not None][0]
    assert abs(per_log.duration_s - 88856.655017) < 1e-6


def test_task_ids_must_be_numeric(spark):
    df = _lines(spark, ["2024-01-01 00:00:00.0: Starting: rail-estimate a b.parquet id=12",
                        "2024-01-01 00:00:01.0: Starting: rail-estimate c.parquet id=x",
                        "2024-01-01 00:00:02.0: Starting: other c.parquet id=3"])
    rows = logs.task_events(logs.timing_events(df)).collect()
    assert [(r.path, r.task_id) for r in rows] == [("a b.parquet", 12)]


def test_leap_day_in_pool_log(spark):
    df = spark.createDataFrame(
        [("condor/p/jobs.log", 1, "001 (9.004.000) 02/29 23:59:59 Job executing on host: <10.0.0.9:9618?x=1>"),
         ("condor/p/jobs.log", 2, "005 (9.004.000) 03/01 00:00:09 Job terminated.")],
        "log_file string, line_no long, line string")
    ev = {r.line_no: r for r in pool.condor_events(df, 2024).collect()}
    assert ev[1].ts == dt.datetime(2024, 2, 29, 23, 59, 59) and ev[1].host == "10.0.0.9" and ev[1].task_id == 4
    assert pool.host_intervals(pool.condor_events(df, 2024)).first().duration_s == 10.0


def test_strict_consistency_raises_on_orphans(spark):
    import pytest
    df = _lines(spark, ["2024-01-01 00:00:00.0: Finished: rail-estimate a.parquet id=1",
                        "2024-01-01 00:00:01.0: Starting: rail-estimate b.parquet id=2"])
    ev = logs.task_events(logs.timing_events(df)).selectExpr(
        "log_file", "line_no", "task_id", "CASE WHEN event = 'Starting' THEN 'start' ELSE 'finish' END AS kind")
    report = logs.consistency(ev)
    row = report.first()
    assert (row.starts, row.finishes, row.unfinished, row.orphans, row.balanced) == (1, 1, 1, 1, True)
    with pytest.raises(logs.InconsistentLogError):
        logs.check_consistency(report)
