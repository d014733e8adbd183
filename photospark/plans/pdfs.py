"""Jobs over estimator output: the ``pdf_files`` and ``pdf_estimates`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photospark.functions.grid import DEFAULT_GRID, DEFAULT_POINTS
from photospark.operators import pdfs
from photospark.session import materialize
from photospark.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "pdf_files")
    return df.filter(F.col("run_id") == run) if run is not None else df


def _estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pdf_estimates")


def object_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects estimated per output file and in total."""
    return pdfs.object_count(_files(spark, data_dir), _estimates(spark, data_dir))


def pdf_file_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """PDFs, modes or Gaussians per output file, and its grid."""
    return pdfs.pdf_file_kinds(_files(spark, data_dir), _estimates(spark, data_dir))


def pdf_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid point of highest density of each gridded estimate."""
    return pdfs.pdf_mode(_files(spark, data_dir), _estimates(spark, data_dir))


def pdf_on_grid(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID) -> DataFrame:
    """Every estimate, gridded or Gaussian, evaluated on one grid."""
    return pdfs.pdf_on_grid(_files(spark, data_dir), _estimates(spark, data_dir), grid)


def zmode_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored modes per bin of the default grid, per file and overall."""
    return pdfs.zmode_histogram(_files(spark, data_dir), _estimates(spark, data_dir))


def stack_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sum of the PDFs per file and over the default-grid files."""
    return pdfs.stack_pdfs(_files(spark, data_dir), _estimates(spark, data_dir))


def stack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean redshift, peak height and peak position of the survey stack."""
    return pdfs.stack_summary(stack_pdfs(spark, data_dir))


def pdf_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem counts per output file."""
    return pdfs.pdf_validation(_files(spark, data_dir), _estimates(spark, data_dir))


def post_process(files: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per-file partials and their total: objects, mode counts, PDFs, stack."""
    parts = pdfs.file_partials(files, estimates)
    per_file = parts.select("source", F.coalesce("objects", F.lit(0)).cast("long").alias("objects"),
                            "mode_counts", F.coalesce("n_pdfs", F.lit(0)).cast("long").alias("n_pdfs"),
                            "stack")
    total = pdfs.merge_partials(parts, []).select(
        F.lit(None).cast("string").alias("source"), "objects", "mode_counts", "n_pdfs", "stack")
    return per_file.unionByName(total)


def post_process_run(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Post-processing of one run (default: all runs), per file and in total."""
    # Per-file partials are computed from all estimates and matched to the
    # run's files afterwards, so the per-object rows are never joined.
    return post_process(_files(spark, data_dir, run), _estimates(spark, data_dir))


def merge_run_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run and survey totals of the per-file partials."""
    parts = pdfs.file_partials(_files(spark, data_dir), _estimates(spark, data_dir))
    return merge_partials_by_run(parts)


def merge_partials_by_run(parts: DataFrame) -> DataFrame:
    """Per-run rows plus a survey row (run_id NULL) from per-file partials."""
    per_run = pdfs.merge_partials(parts, ["run_id"])
    survey = pdfs.merge_partials(parts, []).withColumn("run_id", F.lit(None).cast("string"))
    cols = ["run_id", "files", "rejected", "objects", "mode_counts", "n_pdfs", "stack"]
    return per_run.select(*cols).unionByName(survey.select(*cols)).select(
        "run_id", F.col("files").cast("long").alias("files"),
        F.col("rejected").cast("long").alias("rejected"), "objects", "mode_counts",
        "n_pdfs", "stack")


def write_partials_csv(post: DataFrame, out_dir: str) -> None:
    """Export per-file partials as CSV: one column per bin or grid point, then objects.

    ``histogram`` has the mode counts (bins 0..299). ``stack/points=<n>`` has
    the stacks of all files whose grid has n points, and their number of PDFs;
    ``grids`` lists these n. The file name is in ``source``.
    """
    rows = materialize(post.filter(F.col("source").isNotNull()), "partials")
    hist = rows.filter(F.col("mode_counts").isNotNull()).select(
        "source", *[F.col("mode_counts")[i].alias(str(i)) for i in range(DEFAULT_POINTS - 1)], "objects")
    hist.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "histogram"))
    stacks = rows.filter(F.col("stack").isNotNull())
    grids = stacks.select(F.size("stack").alias("points")).distinct()
    grids.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "grids"))
    for (points,) in grids.collect():
        stacks.filter(F.size("stack") == points).select(
            "source", *[F.col("stack")[i].alias(str(i)) for i in range(points)], "objects", "n_pdfs"
        ).write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "stack", f"points={points}"))


def read_partials_csv(spark: SparkSession, out_dir: str, files: DataFrame) -> DataFrame:
    """Read partials exported by :func:`write_partials_csv` back as file partials.

    ``files`` supplies each file's run and grid flags.
    """
    def rows(name: str, columns: str) -> DataFrame:
        return spark.read.schema(columns).option("header", True).csv(os.path.join(out_dir, name))

    def numbered(n: int, kind: str) -> str:
        return "source string, " + ", ".join(f"`{i}` {kind}" for i in range(n)) + ", objects long"

    h = rows("histogram", numbered(DEFAULT_POINTS - 1, "long")).select(
        "source", F.array(*[F.col(f"`{i}`") for i in range(DEFAULT_POINTS - 1)]).alias("mode_counts"),
        F.col("objects").alias("h_objects"))
    s = spark.createDataFrame([], "source string, stack array<double>, s_objects long, n_pdfs long")
    for (points,) in rows("grids", "points int").collect():
        s = s.unionByName(rows(f"stack/points={points}", numbered(points, "double") + ", n_pdfs long").select(
            "source", F.array(*[F.col(f"`{i}`") for i in range(points)]).alias("stack"),
            F.col("objects").alias("s_objects"), "n_pdfs"))
    grids = files.select("source", "run_id").join(pdfs.file_grids(files), "source")
    return grids.join(h, "source", "left").join(s, "source", "left").select(
        "source", "run_id", "grid_points", "grid_from_file", "on_default_grid",
        F.coalesce("h_objects", "s_objects").alias("objects"), "mode_counts", "n_pdfs", "stack")


def write_stack_ensemble(stacks: DataFrame, out_path: str, pdf_name: str = "interp",
                         pdf_version: int = 0) -> None:
    """Store the total stack as a one-row ensemble with its grid, name and version."""
    total = stacks.filter(F.col("source").isNull())
    from photospark.functions.grid import grid_literal
    (total.select(grid_literal().alias("xvals"), F.col("stack").alias("yvals"),
                  F.lit(pdf_name).alias("pdf_name"), F.lit(pdf_version).cast("long").alias("pdf_version"),
                  "n_pdfs")
     .coalesce(1).write.mode("overwrite").parquet(out_path))


def write_post_process(spark: SparkSession, data_dir: str, out_dir: str, run: str | None = None) -> DataFrame:
    """Post-process a run and write its products under ``out_dir``.

    Writes the per-file CSV partials (``histogram`` and ``stack``), the total
    stack as a one-row ensemble (``stack_ensemble``) and the stack summary
    (``stack_summary``); returns the per-file and total rows.
    """
    files = _files(spark, data_dir, run)
    est = _estimates(spark, data_dir)
    post = post_process(files, est)
    write_partials_csv(post, out_dir)
    stacks = pdfs.stack_pdfs(files, est)
    write_stack_ensemble(stacks, os.path.join(out_dir, "stack_ensemble"))
    pdfs.stack_summary(stacks).coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "stack_summary"))
    return post


def stack_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey stack as a one-row ensemble: grid, stacked density, PDF name and version."""
    from photospark.functions.grid import grid_literal
    total = stack_pdfs(spark, data_dir).filter(F.col("source").isNull())
    return total.select(grid_literal().alias("xvals"), F.col("stack").alias("yvals"),
                        F.lit("interp").alias("pdf_name"), F.lit(0).cast("long").alias("pdf_version"),
                        "n_pdfs")
