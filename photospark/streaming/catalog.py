"""Incremental estimation of catalog rows as they arrive.

Each row is converted to magnitudes and cleaned on its own (no other row
is needed), then template-fitted in Arrow batches; results are appended
to a Parquet table by the file sink, whose commit log makes every row
appear exactly once even when the query stops and restarts. The chunk
name of a row needs its whole file's row count and is not produced here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from photospark.ml import templates
from photospark.operators import clean, preprocess
from photospark.streaming.sources import run_to_end, state_folder, static_table, stream_table


def estimates_of(rows: DataFrame, model) -> DataFrame:
    """Clean, magnitude-converted rows of a raw catalog, template-fitted (stream or batch)."""
    narrow = rows.select(*preprocess.needed_columns(rows.columns))
    cleaned = clean.clean(preprocess.skinny_columns(narrow), finite_inputs=True)
    return model.transform(cleaned).select("source", "objectId", "zmode", "yvals")


def start_catalog_estimates(spark: SparkSession, folder: str, out_dir: str,
                            max_files_per_trigger: int | None = None):
    model = templates.template_fit_model(static_table(spark, folder, "sed_templates"))
    rows = stream_table(spark, folder, "catalog_objects", max_files_per_trigger)
    return (estimates_of(rows, model).writeStream.format("parquet").outputMode("append")
            .option("path", os.path.join(out_dir, "estimates"))
            .option("checkpointLocation", os.path.join(out_dir, "checkpoint")).start())


def read_catalog_estimates(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "estimates"))


def stream_catalog_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every catalog row of ``data_dir`` as a stream; the written results."""
    out = state_folder(spark, "catalog-estimates")
    run_to_end(start_catalog_estimates(spark, data_dir, out))
    return read_catalog_estimates(spark, out)
