"""Trees of outputs that mirror a tree of inputs: one Parquet folder for each input file, under its relative path.

One Spark job writes the rows of all files into a staging folder, each task the
rows that it read, without a shuffle. Only when the job has succeeded does each
file's folder move to its place, in one rename. So a reader sees a whole output
or none, and an aborted job leaves nothing behind. A hidden marker inside each
folder names the run key that it was made under; the outputs themselves are the
record of what is done.

An output that is replaced moves to ``_replaced`` under the root and can be
taken back from there. Readers skip folders that start with an underscore.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photospark.sources.catalog import relative_source

PATH_COLUMN = "output_path"
#: Name that an unfinished output of other tools starts with.
IN_PROGRESS = "inprogress_"
_MARKER = "_made_under_"


def file_of_part(path: F.Column) -> F.Column:
    """The file that a path stands for: part files stand for their folder, ``name=x`` folders for x."""
    folder = F.regexp_replace(path, r"/part-[^/]*$", "")
    return F.when(folder != path, F.regexp_replace(folder, r"(^|/)[^/=]+=", "$1")).otherwise(path)


class MirroredOutputs:
    """The outputs below ``root`` that belong to one run key."""

    def __init__(self, spark: SparkSession, root: str, key: str = "", threads: int = 16):
        self.spark, self.root, self.key, self.threads = spark, root.rstrip("/"), key, threads
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._run = uuid.uuid4().hex[:12]

    def _at(self, *parts: str):
        for part in parts:
            if part.startswith("/") or ".." in part.split("/") or not part:
                raise ValueError(f"not a relative path: {part!r}")
        return self._path(posixpath.join(self.root, *parts))

    def _move(self, source, target) -> None:
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    def _names(self) -> list[str]:
        """Relative paths of all files in the tree, hidden ones included: names only."""
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        prefix = len(self._fs.makeQualified(root).toString().rstrip("/")) + 1
        found, files = [], self._fs.listFiles(root, True)
        while files.hasNext():
            found.append(files.next().getPath().toString()[prefix:])
        return [f for f in found if not f.startswith("_")]

    def finished(self) -> set[str]:
        """Relative paths of the outputs made under this run key that are there now."""
        end = f"/{_MARKER}{self.key}"
        return {f[:-len(end)] for f in self._names() if f.endswith(end)}

    def set_aside(self, paths: Iterable[str]) -> int:
        """Move files or folders below the root to ``_replaced``; returns how many were there."""
        def one(path: str) -> bool:
            there = self._fs.exists(self._at(path))
            if there:
                self._move(self._at(path), self._at("_replaced", self._run, path))
            return there
        with ThreadPoolExecutor(self.threads) as pool:
            return sum(pool.map(one, list(paths)))

    def set_aside_unfinished(self) -> int:
        """Move unfinished outputs of other tools (``inprogress_...``) out of the way."""
        return self.set_aside([f for f in self._names() if any(p.startswith(IN_PROGRESS) for p in f.split("/"))])

    def write(self, rows: DataFrame, paths: Iterable[str], path_column: str = PATH_COLUMN) -> int:
        """Write the rows of all ``paths`` (the values of ``path_column``) and put each output in its place.

        A path without rows gets an empty output. Outputs of other paths stay
        as they are. Returns the number of outputs.
        """
        paths = sorted(set(paths))
        targets = [self._at(p) for p in paths]
        staging = self._at("_staging", self._run)
        try:
            rows.write.mode("append").partitionBy(path_column).parquet(staging.toString())
            staged = {}
            for status in self._fs.listStatus(staging):
                name = status.getPath().getName()
                if name.startswith(f"{path_column}="):
                    staged[unquote(name[len(path_column) + 1:])] = status.getPath()
            unknown = sorted(set(staged) - set(paths))
            if unknown:
                raise ValueError(f"rows of {len(unknown)} paths that were not announced, such as {unknown[0]!r}")
            missing = [p for p in paths if p not in staged]
            if missing:
                empty = self._path(staging, "empty")
                rows.drop(path_column).limit(0).coalesce(1).write.parquet(empty.toString())
                conf, copy = self.spark._jsc.hadoopConfiguration(), self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
                for k, path in enumerate(missing):
                    staged[path] = self._path(staging, f"empty-{k}")
                    copy(self._fs, empty, self._fs, staged[path], False, conf)

            def place(path, target):
                self._fs.create(self._path(staged[path], f"{_MARKER}{self.key}")).close()
                if self._fs.exists(target):
                    self._move(target, self._at("_replaced", self._run, path))
                self._move(staged[path], target)
            with ThreadPoolExecutor(self.threads) as pool:
                list(pool.map(place, paths, targets))
        finally:
            self._fs.delete(staging, True)
            self._run = uuid.uuid4().hex[:12]
        return len(paths)

    def read(self, path_column: str = PATH_COLUMN) -> DataFrame:
        """The rows of all outputs with their relative paths."""
        rows = self.spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(self.root)
        return rows.select(F.regexp_replace(relative_source(self.spark, self.root), r"/part-[^/]*$", "").alias(path_column), "*")

