"""Estimating a whole tree of skinny files, mirrored and resumable.

The input tree is listed recursively (names only, no data read). An input
file's path is relative to the root; part files in a folder stand for the file
that the folder is named for. Each output lies under the same relative path
(:mod:`photospark.sources.mirrored`), written by the tasks that read and
estimate its rows, so finished PDFs are never shuffled.

Files are estimated in groups, one Spark job each, so an interrupted run keeps
every committed group. The outputs themselves tell what is done: each names the
run key (the arguments and the model identity) that it was made under. A rerun
with the same key makes those outputs that are not there, also ones that got
lost since; a changed key redoes everything. Start and finish of the run and of
each file are appended to a timing log in the format the log analytics read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from photospark.ml.base import PhotoZModel, with_pdf_metadata
from photospark.sources.catalog import list_files, literal_path, relative_source
from photospark.sources.mirrored import PATH_COLUMN, MirroredOutputs, file_of_part

KEY_DIR = "_run_key"
LOG_DIR = "_run_log"


def run_key(args: list[str], model_id: str) -> str:
    return hashlib.sha256(json.dumps({"args": list(args), "model": model_id}).encode()).hexdigest()


def _write_key(spark: SparkSession, output_root: str, key: str, args: list[str], model_id: str) -> None:
    spark.createDataFrame([(key, json.dumps(list(args)), model_id)], "key string, args string, model string") \
        .withColumn("started_at", F.current_timestamp()).coalesce(1).write.mode("append").json(os.path.join(output_root, KEY_DIR))


def _log(spark: SparkSession, output_root: str, events: list[tuple[str, str]]) -> None:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    rows = [(f"{now}: {event}: {text}",) for event, text in events]
    spark.createDataFrame(rows, "line string").coalesce(1).write.mode("append").text(
        os.path.join(output_root, LOG_DIR))


def input_files(spark: SparkSession, input_root: str, pattern: str = "*.parquet") -> DataFrame:
    """(file, logical) for every input file under the root, recursively."""
    files = list_files(spark, input_root, pattern)
    return files.select(F.col("source").alias("file"), file_of_part(F.col("source")).alias("logical"))


def estimate_dataset(spark: SparkSession, input_root: str, output_root: str, model: PhotoZModel,
                     args: list[str], model_id: str, files_per_job: int = 4096,
                     columns: tuple[str, ...] = ("objectId",)) -> int:
    """Estimate every pending input file; returns the number of files written.

    After an interruption, calling again with the same arguments and model
    makes the outputs that are missing. Unfinished outputs of other tools
    (``inprogress_...``) are moved to ``_replaced`` under the root first.
    """
    key = run_key(args, model_id)
    outputs = MirroredOutputs(spark, output_root, key)
    outputs.set_aside_unfinished()
    finished = outputs.finished()
    # The pending files, listed once: file names, not data.
    pending = defaultdict(list)
    for r in input_files(spark, input_root).collect():
        if r["logical"] not in finished:
            pending[r["logical"]].append(r["file"])
    todo = sorted(pending)
    _write_key(spark, output_root, key, args, model_id)
    _log(spark, output_root, [("Starting", f"estimate-dataset {' '.join(args)}")])
    for low in range(0, len(todo), files_per_job):
        group = todo[low:low + files_per_job]
        _log(spark, output_root, [("Starting", f"estimate {g}") for g in group])

        def read(names):
            rows = spark.read.parquet(*[literal_path(os.path.join(input_root, f)) for f in names])
            return rows.select("*", relative_source(spark, input_root).alias("_file"),
                               F.col("_metadata.row_index").alias("row_index"))
        df = read([f for g in group for f in pending[g]]).withColumn(PATH_COLUMN, file_of_part(F.col("_file")))
        parts = [f for g in group if len(pending[g]) > 1 for f in pending[g]]
        if parts:  # rows are numbered through all part files of an input file
            counts = read(parts).groupBy("_file").agg(F.count(F.lit(1)).alias("n"))
            before = Window.partitionBy(file_of_part(F.col("_file"))).orderBy("_file").rowsBetween(
                Window.unboundedPreceding, -1)
            starts = counts.select("_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
            df = df.join(starts, "_file", "left").withColumn(
                "row_index", F.col("row_index") + F.coalesce("_start", F.lit(0))).drop("_start")
        out = with_pdf_metadata(model.transform(df.drop("_file")), model)
        keep = [c for c in columns if c in out.columns]
        outputs.write(out.select(PATH_COLUMN, "row_index", *keep, "zmode", "yvals"), group)
        # A group commits as a whole, so its files finish together.
        _log(spark, output_root, [("Finished", f"estimate {g}") for g in group])
    _log(spark, output_root, [("Finished", f"estimate-dataset {' '.join(args)}")])
    return len(todo)


def read_outputs(spark: SparkSession, output_root: str) -> DataFrame:
    """All estimates of a mirrored output tree, with their relative paths."""
    return MirroredOutputs(spark, output_root).read().select(PATH_COLUMN, "row_index", "objectId", "zmode", "yvals")
