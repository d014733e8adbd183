"""Drawing the documents that look most like a target set: importance resampling on hashed word runs.

Each run of one to three words falls into one of a fixed number of buckets. A
bucket's gain is the logarithm of how much more frequent it is in the target
texts than in the documents. A document's weight is the sum of the gains of its
runs, read from an array. Adding independent Gumbel noise to the logarithmic
weights and keeping the highest scores draws documents without replacement, in
proportion to their weights.

The cut is found by distributed selection: random keys split the rows that are
still in question, exact counts tell between which of them the last drawn row
lies, and so on until one of them is that row. Only drawn rows are sorted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photospark.llm.tables import Scratch, numbered
from photospark.llm.word_runs import run_sums
from photospark.session import ship_package

BUCKETS = 10_000
#: Random keys of one selection round; the rows in question shrink by about this factor.
PIVOTS = 32
_LAST = 2**63 - 1


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    ship_package(texts.sparkSession)

    def run(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, _, runs in run_sums(batch.column(0)):
                for sums, _ in runs:
                    total += np.bincount(sums % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])
    # One row for each bucket.
    found = texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, dtype=np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def bucket_gains(target: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, rounded down.

    Every bucket counts once more than it occurs.
    """
    size, target_size = float(every.sum() + len(every)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * target_size)))
                     for t, s in zip(target.astype(float).tolist(), every.astype(float).tolist())], dtype=np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Replace the text column by ``n_words``, ``n_features`` (word runs) and ``weight`` (the sum of their gains)."""
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(gains)
    others = [c for c in docs.columns if c != text]

    def run(batches):
        gains = sent.value
        for batch in batches:
            for low, high, counts, runs in run_sums(batch.column(len(others))):
                features, weight = np.zeros(high - low, np.int64), np.zeros(high - low, np.int64)
                for sums, first in runs:
                    total = np.concatenate([[0], np.cumsum(gains[sums % len(gains)])])
                    weight += total[first[1:]] - total[first[:-1]]
                    features += np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(low, high - low) for c in batch.columns[:-1]), pa.array(counts), pa.array(features), pa.array(weight)],
                    [*others, "n_words", "n_features", "weight"])
    schema = docs.select(others).schema
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, "long")
    return docs.select(*others, text).mapInArrow(run, schema)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def kth_smallest(keys: DataFrame, k: int, seed: int = 1, pivots: int = PIVOTS) -> tuple | None:
    """The k-th smallest row (from 1) of a table of distinct rows of numbers without nulls; None if there are fewer.

    The columns count in their order. Each round draws random rows between the
    bounds and counts the rows before, at and after them exactly.
    """
    key = F.struct(*keys.columns)

    def literal(row):
        return F.struct(*[F.lit(v).cast(keys.schema[c].dataType).alias(c) for c, v in zip(keys.columns, row)])

    if k < 1:
        return None
    inside, before = keys, 0
    while True:
        seed += 1
        drawn = sorted({tuple(r) for r in inside.orderBy(F.rand(seed)).limit(pivots).collect()})
        if not drawn:
            return None
        counts = inside.agg(*[F.count_if(key < literal(p)) for p in drawn], *[F.count_if(key == literal(p)) for p in drawn]).first()
        low = high = None
        for p, less, equal in zip(drawn, counts[:len(drawn)], counts[len(drawn):]):
            if before + less < k <= before + less + equal:
                return p
            if before + less + equal < k:
                low, passed = p, less + equal
            elif high is None:
                high = p
        if low is not None:
            inside, before = inside.where(key > literal(low)), before + passed
        if high is not None:
            inside = inside.where(key < literal(high))


def resample(docs: DataFrame, target: DataFrame, percent: float = 5, min_words: int = 20, seed: int = 42,
             doc_id: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more, in proportion to their likeness to ``target``.

    ``target`` has a column called like ``text``. Returns a row for each row of
    ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1
    for the highest score, the smaller id first among equals; null if not
    drawn). Null and empty texts have no features, weight 0 and are not drawn.
    Rows with the same id have the same noise and are drawn each by itself;
    rows without id come last among equals. Other columns are ignored. An empty
    table gives an empty one; an empty target gives every bucket its
    rarity in the documents as gain.
    """
    scratch = Scratch(docs.sparkSession, "resample")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(target, text, buckets), bucket_counts(docs, "text", buckets))
    rows = scratch.save(with_weights(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
                        .withColumn("row", F.monotonically_increasing_id()))
    able = F.col("n_words") >= min_words
    order = [(-F.col("score")).alias("down"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), F.col("row")]
    n_drawn = math.floor(percent * rows.where(able).count() / 100)
    last = kth_smallest(rows.where(able).select(*order), n_drawn, seed)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = able & (F.struct(*order) <= F.struct(*[F.lit(v).cast("long") for v in last]))
    ranked = numbered(rows.where(drawn).select(*columns, *order), scratch, ["down", "id", "row"], "rank")
    return ranked.select(*columns, "rank").unionByName(rows.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark, sf_dir: str) -> DataFrame:
    """Score all documents by their likeness to the benchmark texts and draw 5 %."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
