"""Intermediate tables in the shared checkpoint folder, and graph components."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from photospark.session import checkpoint_dir


class Scratch:
    """Writes intermediate tables, so that they are computed once and survive lost executors.

    ``drop`` removes a table that this object wrote and that is no longer needed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
        self._made: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = os.path.join(self.root, f"t{len(self._made)}-{uuid.uuid4().hex[:6]}")
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(out)] = path
        out._scratch_path = path
        return out

    def drop(self, df: DataFrame) -> None:
        path = getattr(df, "_scratch_path", None)
        if path in self._made.values():
            jvm = self.spark._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def giving_back(run: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """The same Arrow batch function, but its Python worker returns freed memory to the system when a task ends.

    Workers live on between jobs. What they keep is missing in the next job of the executor.
    """
    def wrapped(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return wrapped


def numbered(df: DataFrame, scratch: Scratch, order: list[str], name: str) -> DataFrame:
    """Add the place of each row (from 1) in the order of some columns, whose values should be distinct.

    Rows are sorted by range and numbered within each part; a small table tells
    how many rows lie before each part.
    """
    place = F.monotonically_increasing_id()
    parts = scratch.save(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_part", F.shiftright(place, 33)).withColumn(name, place.bitwiseAND((1 << 33) - 1) + 1))
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("_part").agg(F.count("*").alias("n")).select("_part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("_before"))
    return parts.join(F.broadcast(before), "_part").withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b); a component is its smallest node.

    Every round links each node to the smallest node it can see, first from
    its larger neighbours and then from its smaller ones, until all edges point
    to the smallest node. The rounds grow with the logarithm of the longest
    path. Minima are aggregated before the shuffle, so a node with very many
    neighbours is no single task.
    """
    def tidy(df):
        return df.where("u > v").distinct()

    edge = scratch.save(tidy(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))))
    while not _is_settled(edge):
        both = edge.unionByName(edge.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        after = scratch.save(tidy(small.select("e.u", "e.v")))
        scratch.drop(edge)
        edge = after
    roots = edge.select(F.col("v").alias("node")).distinct()
    return edge.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _is_settled(edge: DataFrame) -> bool:
    """Whether every node points to one smaller node, which points to none."""
    ends = edge.select(F.explode(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")).select("e.*")
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up > 1 or up = 1 and down = 1").isEmpty()


#: Bits of the filter below: two megabytes, whatever the number of ids.
FILTER_BITS = 24


def rows_that_may_match(docs: DataFrame, doc_id: str, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in the one column of ``ids``, and a few others.

    It keeps most texts out of the shuffle of a join that follows. The filter
    has a fixed size: with very many ids it lets more rows through, but it never
    drops one that matches.
    """
    place = F.pmod(F.xxhash64(F.col(ids.columns[0]).cast("long")), F.lit(1 << FILTER_BITS))
    words = (ids.select(place.alias("p")).groupBy(F.shiftright("p", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(p % 64 as int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        for batch in batches:
            at = batch.column(0).to_numpy()
            hit = (sent.value[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)
            yield pa.RecordBatch.from_arrays(batch.columns[1:], batch.schema.names[1:]).filter(pa.array(hit == 1))
    place = F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(1 << FILTER_BITS))
    return docs.select(place.alias("_place"), *docs.columns).mapInArrow(run, docs.schema)
