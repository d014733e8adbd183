"""Catalog sources: one table, or every file of a folder tree.

Each row carries ``source`` (the file it came from, relative to the root)
and ``row_index`` (its 0-based position in that file), so later steps can
mirror input paths and number rows without an extra pass.
"""

from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _root_uri(spark: SparkSession, root: str) -> str:
    """The fully qualified root folder, ending in a slash, local paths as ``/...``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = fs.makeQualified(jvm_path).toString().rstrip("/") + "/"
    return re.sub(r"^file:/+", "/", uri)


def _normalised(path: F.Column) -> F.Column:
    """Local file URIs are spelt ``file:/x`` or ``file:///x``; both become ``/x``."""
    return F.regexp_replace(path, r"^file:/+", "/")


def literal_path(path: str) -> str:
    """``path`` for a reader, which would take brackets, braces and stars in it for a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def relative_to(path: F.Column, spark: SparkSession, root: str) -> F.Column:
    """``path`` relative to ``root`` (unchanged when outside it)."""
    prefix = _root_uri(spark, root)
    norm = _normalised(path)
    return F.when(F.startswith(norm, F.lit(prefix)),
                  F.substring(norm, len(prefix) + 1, 1 << 30)).otherwise(path)


def relative_source(spark: SparkSession, root: str) -> F.Column:
    """``_metadata.file_path`` relative to ``root``, with spaces and other characters as in the file's name."""
    path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    return relative_to(path, spark, root)


def scan_tree(spark: SparkSession, root: str, pattern: str | None = None,
              fmt: str = "parquet", columns: list[str] | None = None,
              path_column: str = "source") -> DataFrame:
    """Every file under ``root`` (recursively), with its path and ``row_index``.

    The relative path goes to ``path_column``, which must not be a data
    column. ``pattern`` filters file names (``pathGlobFilter``). Parquet rows
    get their position from ``_metadata.row_index``.
    """
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.load(root)
    if path_column in df.columns:
        raise ValueError(f"the files already have a column {path_column!r}; choose another path_column")
    cols = [F.col(c) for c in (columns or df.columns)]
    extra = [relative_source(spark, root).alias(path_column)]
    if fmt == "parquet":
        extra.append(F.col("_metadata.row_index").alias("row_index"))
    return df.select(*cols, *extra)


def list_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """(source, size_bytes) of every file under ``root``; reads no content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.load(root)
    return df.select(relative_to(F.col("path"), spark, root).alias("source"),
                     F.col("length").alias("size_bytes"))


def input_file(path: F.Column) -> F.Column:
    """The file that a path stands for: parts of a folder named ``*.parquet`` are one file."""
    return F.regexp_replace(path, r"(\.parquet)/part-[^/]*$", "$1")


#: File systems that Arrow opens by itself.
_ARROW_STORES = ("file", "hdfs", "s3", "gs", "abfs")


def read_columns(spark: SparkSession, paths: list[str], wanted: list[str], threads: int = 8) -> list[tuple[str, list[str]]]:
    """(path, those of the ``wanted`` columns that the Parquet file has), read from the footers.

    Tasks read the footers, many at once. Only those in a store that Arrow
    can't open are read from here, ``threads`` at a time.
    """
    store = re.match(r"(\w+)://", paths[0]) if paths else None
    if store and store[1].replace("s3a", "s3") not in _ARROW_STORES:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            found = pool.map(lambda p: spark.read.parquet(literal_path(p)).columns, paths)
            return [(p, [c for c in wanted if c in columns]) for p, columns in zip(paths, found)]

    def run(batches):
        from urllib.parse import quote

        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs
        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                uri = quote(path, safe=":/").replace("s3a://", "s3://", 1)
                where, name = fs.FileSystem.from_uri(uri) if "://" in path else (fs.LocalFileSystem(), path)
                with where.open_input_file(name) as file:
                    names = set(pq.read_schema(file).names)
                found.append([c for c in wanted if c in names])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["path", "columns"])
    slices = min(len(paths), 4 * spark.sparkContext.defaultParallelism) or 1
    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(slices)
    return [(r.path, r.columns) for r in listed.mapInArrow(run, "path string, columns array<string>").collect()]


def files_by_columns(spark: SparkSession, root: str, wanted: list[str],
                     pattern: str = "*.parquet") -> dict[tuple[str, ...], list[str]]:
    """Parquet files under ``root``, grouped by which of the ``wanted`` columns they have. Only footers are read."""
    files = list_files(spark, root, pattern).select("source").collect()  # names only
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, columns in sorted(read_columns(spark, [os.path.join(root, r.source) for r in files], wanted)):
        groups.setdefault(tuple(columns), []).append(path)
    return groups


def scan_files(spark: SparkSession, root: str, paths: list[str], columns: list[str]) -> DataFrame:
    """Columns of some files under ``root``, with ``source`` and ``row_index``.

    A file's own ``row_index`` column is used if it has one among ``columns``;
    else rows are numbered by their position, through all parts of a file.
    """
    df = spark.read.parquet(*[literal_path(p) for p in paths])
    part = relative_source(spark, root)
    if "row_index" in columns:
        return df.select(*columns, input_file(part).alias("source"))
    df = df.select(*columns, part.alias("_part"), F.col("_metadata.row_index").alias("row_index"))
    df = df.withColumn("source", input_file(F.col("_part")))
    if any(re.search(r"\.parquet/part-[^/]*$", p) for p in paths):
        ahead = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        starts = df.groupBy("source", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
            "_part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_start"))
        df = df.join(starts, "_part").withColumn("row_index", F.col("row_index") + F.col("_start")).drop("_start")
    return df.drop("_part")


def scan_catalog(df: DataFrame, columns: list[str]) -> DataFrame:
    """Only the named columns of a catalog (pruned at the Parquet scan)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"catalog lacks columns {missing}")
    return df.select(*columns)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(path.replace("file://", ""), exist_ok=True)
