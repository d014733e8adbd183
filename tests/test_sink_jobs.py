"""Sinks and bundles that write outputs or combine several results."""

import os
import tempfile

from photospark.operators import dust
from photospark.plans import catalog, logs, pdfs, runs
from photospark.sources.tables import read_table


def test_post_process_products(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="post-"), "run")
    rows = pdfs.write_post_process(spark, sf01, out)
    n_files = rows.filter("source IS NOT NULL").count()
    assert n_files == read_table(spark, sf01, "pdf_files").count()
    ens = spark.read.parquet(os.path.join(out, "stack_ensemble")).first()
    assert len(ens.xvals) == 301 and len(ens.yvals) == 301 and ens.pdf_name == "interp"
    summary = spark.read.json(os.path.join(out, "stack_summary")).first()
    assert summary.n_pdfs == ens.n_pdfs
    hist = spark.read.option("header", True).csv(os.path.join(out, "histogram"))
    assert len(hist.columns) == 1 + 300 + 1


def test_allocation_bundle_agrees_with_single_jobs(spark, sf01):
    report, segments, idle = logs.allocation_bundle(spark, sf01)
    assert report.count() == logs.host_allocation_report(spark, sf01).count()
    assert segments.count() == logs.allocation_segments(spark, sf01).count()
    assert idle.count() == logs.idle_timeline(spark, sf01).count()


def test_resume_actions_and_records(spark, sf01):
    unfinished, keys = runs.resume_actions(spark, sf01)
    assert all(r.rel_path.startswith("inprogress_") for r in unfinished.collect())
    folder = tempfile.mkdtemp(prefix="records-")
    runs.record_run_keys(keys, os.path.join(folder, "keys"))
    runs.append_run_report(runs.run_report(spark, sf01), os.path.join(folder, "info"))
    runs.append_run_report(runs.run_report(spark, sf01), os.path.join(folder, "info"))
    assert spark.read.parquet(os.path.join(folder, "info")).count() == 2 * runs.run_report(spark, sf01).count()
    assert spark.read.parquet(os.path.join(folder, "keys")).count() == keys.count()


def test_resuming_moves_unfinished_outputs_away(spark, sf01, tmp_path):
    unfinished = [f"{r.run_id}/{r.rel_path}" for r in runs.unfinished_outputs(spark, sf01).collect()]
    assert unfinished
    for path in [*unfinished, "other/inprogress_kept"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("half")
    assert runs.prepare_resume(spark, sf01, str(tmp_path), str(tmp_path / "keys")) == len(unfinished)
    assert not any((tmp_path / path).exists() for path in unfinished)
    assert (tmp_path / "other/inprogress_kept").exists()
    assert spark.read.parquet(str(tmp_path / "keys")).count() > 0


def test_tree_preprocessing_with_dust(spark, sf001):
    src = os.path.join(tempfile.mkdtemp(prefix="raw-"), "tree")
    read_table(spark, sf001, "catalog_objects").drop("source", "row_index") \
        .repartition(3).write.parquet(src)
    out = os.path.join(tempfile.mkdtemp(prefix="pre-"), "chunks")
    fn = dust.dust_function("plank", read_table(spark, sf001, "dust_healpix"))
    plan = catalog.preprocess_tree(spark, src, out, rows=200, dust=fn)
    written = spark.read.parquet(out)
    assert written.count() == read_table(spark, sf001, "catalog_objects").count()
    assert "ebv" in written.columns
    assert {r.output_name for r in plan.collect()} == {r.output_name for r in
                                                       written.select("output_name").distinct().collect()}
