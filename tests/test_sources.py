"""File-level readers on small made-up trees."""

import os
import tempfile

from photospark.sources.logs import scan_logs


def test_log_lines_numbered_across_splits(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    os.makedirs(os.path.join(root, "runs", "r1"))
    want = {}
    # Made-up log content for the test.
    for name, n in (("runs/r1/slurm-1.out", 3000), ("runs/r1/slurm-2.out", 7), ("a.log", 1)):
        lines = [f"2024-01-01 00:00:{i % 60:02d}.000000: Starting: step {i}" for i in range(n)]
        with open(os.path.join(root, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        want.update({(name, i + 1): text for i, text in enumerate(lines)})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = {(r.log_file, r.line_no): r.line for r in scan_logs(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == want


def test_written_estimates_keep_their_grid(spark, sf001):
    from photospark.ml import base, templates
    from photospark.plans import estimation
    from photospark.sources.pdfs import scan_pdfs
    from photospark.sources.tables import read_table
    model = templates.template_fit_model(read_table(spark, sf001, "sed_templates"))
    out = base.with_pdf_metadata(model.transform(estimation.clean_unchunked(spark, sf001).limit(10)), model)
    path = os.path.join(tempfile.mkdtemp(prefix="pdfs-"), "out")
    out.select("objectId", "zmode", "yvals").write.parquet(path)
    opened = scan_pdfs(spark, path)
    assert opened.has_pdfs and opened.has_modes and not opened.has_gaussians
    assert opened.grid_from_file and len(opened.grid) == 301 and opened.pdf_name == "interp"
    assert opened.grid == tuple(float(v) for v in model.grid())


def test_file_names_keep_their_characters(spark, tmp_path):
    from photospark.plans.catalog import count_tree_rows
    from photospark.sources.catalog import scan_tree
    names = ["deep field", "a+b", "50%20"]
    for i, name in enumerate(names):
        spark.range(i + 2).coalesce(1).write.parquet(str(tmp_path / "top dir" / name))
    rows = scan_tree(spark, str(tmp_path / "top dir")).collect()
    assert {r.source.split("/")[0] for r in rows} == set(names)
    counts = {(r[0] or "").split("/")[0]: r[1] for r in count_tree_rows(spark, str(tmp_path / "top dir")).collect()}
    assert {n: counts[n] for n in names} == {"deep field": 2, "a+b": 3, "50%20": 4}
