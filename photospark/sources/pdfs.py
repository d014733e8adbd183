"""Reading estimator output: what a file holds and which grid it uses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from photospark.functions.grid import DEFAULT_GRID


@dataclass(frozen=True)
class PdfOutput:
    """An opened estimator output and its description."""

    data: DataFrame
    has_pdfs: bool
    has_modes: bool
    has_gaussians: bool
    grid: tuple
    grid_from_file: bool
    pdf_name: str | None
    pdf_version: int | None


def scan_pdfs(spark: SparkSession, path: str, pdf_column: str = "yvals") -> PdfOutput:
    """Open estimator output written with the grid in the PDF column's metadata.

    Only the schema is inspected; no data is read. Without a stored grid the
    fallback of 301 points on [0, 3] is used.
    """
    df = spark.read.parquet(path)
    cols = set(df.columns)
    meta = df.schema[pdf_column].metadata if pdf_column in cols else {}
    grid = meta.get("xvals")
    return PdfOutput(
        data=df, has_pdfs=pdf_column in cols, has_modes="zmode" in cols,
        has_gaussians="loc" in cols or "z_mean" in cols,
        grid=tuple(grid) if grid else DEFAULT_GRID, grid_from_file=bool(grid),
        pdf_name=meta.get("pdf_name"), pdf_version=meta.get("pdf_version"))
