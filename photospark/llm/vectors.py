"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest reference points, the pivots. Near
vectors see nearly the same pivots in front, so they share at least
``SHARED`` of their first ``NEAREST``. An inverted list for each set of
``SHARED`` pivots brings them together; every pair found is verified by its
exact cosine. Lists are cut into tiles, so that a group of copies of any size is
spread over many tasks, and tasks return link counts and a spanning forest
instead of pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photospark.llm.shingle_join import linked_roots
from photospark.llm.tables import Scratch, connected_components
from photospark.llm.words import mix
from photospark.session import ship_package

#: The pivots are chosen from a sample of this many distinct vectors; all vectors are indexed.
SAMPLE = 4096
PIVOTS = 256
NEAREST = 6
SHARED = 3
#: Vectors in a tile; a task compares two tiles.
TILE = 2048
#: List entries that are sent to a task together.
TASK_ROWS = 20_000


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Spread-out reference points: each next one is the farthest from those before it."""
    chosen = [0]
    nearest = sample @ sample[0]
    for _ in range(min(PIVOTS, len(sample)) - 1):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # keeps the norm finite
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    first = min(NEAREST, len(pivots))
    return np.sort(np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :first], axis=1)


def _by_length(batch: pa.RecordBatch, at: int):
    """Batches in which all vectors have the same number of components."""
    sizes = pa.compute.list_value_length(batch.column(at)).to_numpy()
    for size in np.unique(sizes):
        yield int(size), batch.take(pa.array(np.flatnonzero(sizes == size)))


def _postings(pivots):
    def run(batches):
        for batch in batches:
            for size, part in _by_length(batch, 2):
                near = _nearest_pivots(_unit(part.column(2)), pivots.value[size])
                label = part.column(1).to_numpy().astype(np.int64).view(np.uint64)
                keys = []
                for some in combinations(range(near.shape[1]), min(SHARED, near.shape[1])):
                    key = mix(label * np.uint64(31) + np.uint64(size))
                    for i in some:
                        key = mix(key + near[:, i].astype(np.uint64))
                    keys.append(key.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.tile(part.column(0).to_numpy(), len(keys)))], ["key", "node"])
    return run


def _verify(pivots, least):
    def run(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        order = np.argsort(batch.column("key").to_numpy(), kind="stable")
        batch = batch.take(pa.array(order))
        key, node = batch.column("key").to_numpy(), batch.column("node").to_numpy()
        tile, copies = batch.column("tile").to_numpy(), batch.column("copies").to_numpy()
        names, at = np.unique(node, return_inverse=True)
        links, ends = np.zeros(len(names)), []
        edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        pair = batch.column("pair")[0].as_py()
        for low, high in zip(edges[:-1], edges[1:]):
            if high - low < 2:
                continue
            vectors = _unit(batch.column("embedding").slice(low, high - low))
            near = _nearest_pivots(vectors, pivots.value[vectors.shape[1]])
            a, b = np.nonzero(np.triu(vectors @ vectors.T >= least, 1))
            # Two vectors meet in a list for every set of pivots that they share.
            # They count in the list of the first ones only.
            for start in range(0, len(a), 1 << 20):
                x, y = a[start:start + (1 << 20)], b[start:start + (1 << 20)]
                shared = (near[x][:, :, None] == near[y][:, None, :]).any(2)
                first = shared & (np.cumsum(shared, axis=1) <= SHARED)
                here = _list_key(batch.column("label")[low].as_py(), vectors.shape[1], near[x], first) == key[low]
                if pair:
                    here &= tile[low + x] != tile[low + y]
                x, y = low + x[here], low + y[here]
                links += np.bincount(at[x], copies[y], len(names)) + np.bincount(at[y], copies[x], len(names))
                ends.append(np.unique(np.stack([at[x], at[y]], 1), axis=0))
        a, b = np.concatenate([np.zeros((0, 2), np.int64), *ends]).T
        root = linked_roots(len(names), a, b)
        some = links > 0
        return pa.table({"node": names[some], "root": names[root[some]], "n_links": links[some].astype(np.int64)})
    return run


def _list_key(label: int, size: int, near: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """The key of the list for the marked pivots of each row."""
    key = np.full(len(near), mix(np.array([label]).view(np.uint64) * np.uint64(31) + np.uint64(size))[0])
    for i in range(near.shape[1]):
        key = np.where(marked[:, i], mix(key + near[:, i].astype(np.uint64)), key)
    return key.view(np.int64)


def vector_groups(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Returns a row for
    each row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest vec_id reachable through links, itself
    included) and ``kept`` (whether that is itself). A vector links with
    nothing if it, its label or its vec_id is null, if it is empty or zero or if
    a component is null or not finite. Vectors of different length don't link.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "vectors")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad
                      & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(good, F.xxhash64("label", "embedding")).alias("node"),
                          F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    nodes = scratch.save(rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")))
    sample = nodes.select("embedding").orderBy("node").limit(SAMPLE).toArrow()["embedding"].combine_chunks()
    sizes = pa.compute.list_value_length(sample).to_numpy() if len(sample) else np.zeros(0, np.int64)
    every = [r[0] for r in nodes.select(F.size("embedding")).distinct().collect()]
    pivots = {}
    for size in every:
        part = sample.take(pa.array(np.flatnonzero(sizes == size)))
        pivots[size] = choose_pivots(_unit(part)) if len(part) else np.eye(1, size)
    pivots = spark.sparkContext.broadcast(pivots)

    postings = scratch.save(nodes.select("node", "label", "embedding").mapInArrow(_postings(pivots), "key long, node long"))
    lists = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").withColumn("tiles", F.ceil(F.col("n") / TILE))
    entries = scratch.save(postings.join(lists, "key"))
    bins = entries.count() // TASK_ROWS + 1
    small = F.col("tiles") == 1
    other = F.explode(F.when(small, F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    work = (entries.withColumn("tile", F.when(small, F.lit(0)).otherwise(F.pmod(F.xxhash64("node"), "tiles")).cast("long"))
            .withColumn("other", other).withColumn("pair", F.col("tile") != F.col("other"))
            .withColumn("task", F.when(small, F.pmod(F.xxhash64("key"), F.lit(bins))).otherwise(
                F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other"))))
            .select("key", "node", "tile", "pair", "task"))
    linked = scratch.save(work.join(nodes, "node").groupBy("task", "pair").applyInArrow(
        _verify(pivots, cosine), "node long, root long, n_links long"))

    joined = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch)
    smallest = joined.join(nodes.select("node", "vec_id"), "node").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    links = linked.groupBy("node").agg(F.sum("n_links").alias("others"))
    found = joined.join(smallest, "component").join(links, "node", "left").select("node", "component_id", "others")
    found = nodes.select("node", "copies", F.col("vec_id").alias("own")).join(found, "node", "left")
    component = F.coalesce("component_id", "own", "vec_id")
    return rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark, sf_dir: str) -> DataFrame:
    """Groups of near-copies among all embeddings of the same label."""
    return vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
