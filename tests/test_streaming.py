"""Streams give the batch result whatever the arrival order, duplicates and restarts."""

import os
import tempfile

import pyarrow.parquet as pq

from helpers import compare_rows
from photospark.plans import logs as log_jobs
from photospark.streaming import catalog as stream_catalog
from photospark.streaming import histogram as stream_histogram
from photospark.streaming import pool as stream_pool
from photospark.streaming import tasks as stream_tasks


def _landing(data_dir, table, parts, duplicate=True):
    """Split a table into shuffled files in a fresh landing folder."""
    folder = tempfile.mkdtemp(prefix="landing-")
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    n = t.num_rows
    order = list(range(n))[::-1]
    t = t.take(order)
    step = max(1, n // parts)
    for i in range(0, n, step):
        pq.write_table(t.slice(i, step), os.path.join(folder, f"{table}-{i:06d}.parquet"))
    if duplicate:
        pq.write_table(t.slice(0, step), os.path.join(folder, f"{table}-dup.parquet"))
    return folder


def test_task_monitor_restart(spark, sf01):
    folder = _landing(sf01, "log_lines", 4)
    out = tempfile.mkdtemp(prefix="monitor-")
    q = stream_tasks.start_task_monitor(spark, folder, out, max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    q = stream_tasks.start_task_monitor(spark, folder, out, max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    got = stream_tasks.read_task_monitor(spark, out)
    lines = spark.read.parquet(os.path.join(sf01, "log_lines.parquet"))
    want = stream_tasks.task_status(stream_tasks.task_state(stream_tasks.task_updates(lines)))
    assert compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    batch_profile = {(r.log_file, r.task_id) for r in log_jobs.task_time_profile(spark, sf01).collect()}
    finished = {(r.log_file, r.task_id) for r in got.collect() if r.status == "finished"}
    assert batch_profile <= finished


def test_pool_concurrency_out_of_order(spark, sf01):
    folder = _landing(sf01, "log_lines", 3)
    out = tempfile.mkdtemp(prefix="pool-")
    q = stream_pool.start_pool_concurrency(spark, folder, out, max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    got = stream_pool.read_pool_concurrency(spark, out)
    want = log_jobs.host_allocation_report(spark, sf01)
    assert compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def _split_into(folder, data_dir, table, parts):
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    step = max(1, t.num_rows // parts)
    paths = []
    for i in range(0, t.num_rows, step):
        path = os.path.join(folder, f".{table}-{i:06d}.parquet")
        pq.write_table(t.slice(i, step), path)
        paths.append(path)
    return paths


def _land(paths):
    """Make staged files visible to the stream (hidden names are skipped by Spark)."""
    for p in paths:
        os.rename(p, os.path.join(os.path.dirname(p), os.path.basename(p)[1:]))


def test_histogram_resumes_without_double_counting(spark, sf01):
    from photospark.plans import pdfs as pdf_jobs
    from photospark.streaming import histogram
    folder = tempfile.mkdtemp(prefix="landing-")
    pq.write_table(pq.read_table(os.path.join(sf01, "pdf_files.parquet")), os.path.join(folder, "pdf_files.parquet"))
    staged = _split_into(folder, sf01, "pdf_estimates", 4)
    out = tempfile.mkdtemp(prefix="hist-")
    _land(staged[:2])
    q = histogram.start_zmode_histogram(spark, folder, out)
    q.processAllAvailable()
    q.stop()
    _land(staged[2:])
    q = histogram.start_zmode_histogram(spark, folder, out)
    q.processAllAvailable()
    q.stop()
    got = histogram.read_zmode_histogram(spark, out, folder)
    want = pdf_jobs.zmode_histogram(spark, sf01)
    assert compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_catalog_estimates_resume(spark, sf001):
    from photospark.plans import estimation
    folder = tempfile.mkdtemp(prefix="landing-")
    pq.write_table(pq.read_table(os.path.join(sf001, "sed_templates.parquet")),
                   os.path.join(folder, "sed_templates.parquet"))
    staged = _split_into(folder, sf001, "catalog_objects", 3)
    out = tempfile.mkdtemp(prefix="cat-")
    _land(staged[:1])
    q = stream_catalog.start_catalog_estimates(spark, folder, out)
    q.processAllAvailable()
    q.stop()
    _land(staged[1:])
    q = stream_catalog.start_catalog_estimates(spark, folder, out)
    q.processAllAvailable()
    q.stop()
    got = stream_catalog.read_catalog_estimates(spark, out).select("source", "objectId", "zmode")
    want = estimation.template_fit(spark, sf001).select("source", "objectId", "zmode")
    assert compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def _as_folders(spark, data_dir, *tables):
    """A landing folder whose tables are folders of part files."""
    folder = tempfile.mkdtemp(prefix="landing-")
    for table in tables:
        rows = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
        rows.repartition(2).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def _same_from_folders(spark, data_dir, query, *tables):
    got, want = ([tuple(r) for r in query(spark, where).collect()]
                 for where in (_as_folders(spark, data_dir, *tables), data_dir))
    return bool(want) and compare_rows(got, want) is None


def test_catalog_estimates_from_folders_of_part_files(spark, sf001):
    assert _same_from_folders(spark, sf001, stream_catalog.stream_catalog_estimates, "catalog_objects", "sed_templates")


def test_pool_concurrency_from_folders_of_part_files(spark, sf001):
    assert _same_from_folders(spark, sf001, stream_pool.stream_pool_concurrency, "log_lines")


def test_zmode_histogram_from_folders_of_part_files(spark, sf001):
    assert _same_from_folders(spark, sf001, stream_histogram.stream_zmode_histogram, "pdf_files", "pdf_estimates")


def test_task_monitor_from_folders_of_part_files(spark, sf001):
    assert _same_from_folders(spark, sf001, stream_tasks.stream_task_monitor, "log_lines")
