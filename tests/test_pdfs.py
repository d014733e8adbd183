"""Stacking, histogram and summary on the worked example, made up for the test."""

import pytest

from photospark.operators import pdfs


def _tables(spark):
    files = spark.createDataFrame(
        [("f1", "r1", "interp", 0, [0.0, 1.0, 2.0, 3.0])],
        "source string, run_id string, pdf_name string, pdf_version long, xvals array<double>")
    est = spark.createDataFrame(
        [("f1", 0, None, [0.0, 1.0, 0.0, 0.0], 1.0, None, None),
         ("f1", 1, None, [0.0, 0.5, 0.5, 0.0], 1.0, None, None),
         ("f1", 2, None, [0.0, 0.0, 0.0, 2.0], 3.0, None, None)],
        "source string, row_index long, objectId long, yvals array<double>, zmode double, "
        "loc double, scale double")
    return files, est


def test_stack_of_example(spark):
    files, est = _tables(spark)
    rows = {r.source: r for r in pdfs.stack_per_file(files, est).collect()}
    assert rows["f1"].stack == [0.0, 1.5, 0.5, 2.0] and rows["f1"].n_pdfs == 3


def test_mode_histogram_of_example(spark):
    files, est = _tables(spark)
    got = pdfs.zmode_counts(files, est, n_bins=3, step=1.0).orderBy("bin").collect()
    assert [r["count"] for r in got] == [0, 2, 1]


def test_pdf_mode_is_on_grid(spark):
    files, est = _tables(spark)
    got = sorted(r.mode_z for r in pdfs.pdf_mode(files, est).collect())
    assert got == [1.0, 1.0, 3.0]


def test_pdf_on_grid_interpolates(spark):
    files, est = _tables(spark)
    got = pdfs.pdf_on_grid(files, est, grid=(0.5, 1.5, 3.5)).orderBy("row_index").collect()
    assert got[0].density == pytest.approx([0.5, 0.5, 0.0])


def test_bin_edges_exact(spark):
    from photospark.functions.grid import DEFAULT_GRID, bin_index
    vals = list(DEFAULT_GRID) + [v + 1e-12 for v in DEFAULT_GRID[:-1]] + [v - 1e-12 for v in DEFAULT_GRID[1:]]
    df = spark.createDataFrame([(v,) for v in vals], "z double")
    got = [r[0] for r in df.select(bin_index("z")).collect()]
    import bisect
    want = [min(bisect.bisect_right(list(DEFAULT_GRID), v) - 1, 299) for v in vals]
    assert got == want


def test_partials_survive_csv(spark, sf01):
    import os
    import tempfile
    from photospark.plans import pdfs as jobs
    from photospark.sources.tables import read_table
    files = read_table(spark, sf01, "pdf_files")
    est = read_table(spark, sf01, "pdf_estimates")
    out = os.path.join(tempfile.mkdtemp(prefix="partials-"), "p")
    jobs.write_partials_csv(jobs.post_process(files, est), out)
    back = jobs.merge_partials_by_run(jobs.read_partials_csv(spark, out, files))
    mem = jobs.merge_partials_by_run(pdfs.file_partials(files, est))
    a = {r.run_id: (r.objects, r.mode_counts, r.stack, r.files, r.n_pdfs, r.rejected) for r in back.collect()}
    b = {r.run_id: (r.objects, r.mode_counts, r.stack, r.files, r.n_pdfs, r.rejected) for r in mem.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][:2] == b[k][:2] and a[k][3:] == b[k][3:]
        assert (a[k][2] is None) == (b[k][2] is None)
        if a[k][2] is not None:
            assert a[k][2] == pytest.approx(b[k][2], rel=1e-12)


def test_pdf_on_grid_matches_per_row_numpy(spark, sf01):
    import math
    import os

    import numpy as np
    from photospark.plans import pdfs as jobs
    got = {(r.source, r.row_index): r.density for r in jobs.pdf_on_grid(spark, sf01).collect()}
    files = {r.source: r.xvals for r in spark.read.parquet(os.path.join(sf01, "pdf_files.parquet")).collect()}
    grid = np.arange(301) * 0.01
    for r in spark.read.parquet(os.path.join(sf01, "pdf_estimates.parquet")).collect():
        x = np.array(files[r.source]) if files.get(r.source) is not None else grid
        want = None
        if r.yvals is not None:
            y = np.array(r.yvals, dtype=float)
            if len(y) == len(x) and not np.isnan(y).any():
                want = np.interp(grid, x, y, left=0.0, right=0.0)
        elif r.loc is not None and r.scale is not None and not math.isnan(r.loc) and r.scale > 0:
            u = (grid - r.loc) / r.scale
            want = np.exp(-0.5 * u * u) / (r.scale * math.sqrt(2 * math.pi))
        density = got[(r.source, r.row_index)]
        assert (want is None) == (density is None)
        if want is not None:
            assert np.allclose(density, want, rtol=1e-12, atol=1e-14)
