"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time
is the number of words its source has served up to it, divided by the source's
target. Serving all queues in the order of these times keeps every source at
its share at any moment, and all targets are reached together at time 1, where
the running total equals the budget. A source whose target is larger than
itself is served again from its start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photospark.llm.tables import Scratch
from photospark.llm.words import text_slices
from photospark.session import ship_package

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A queue is cut into 2 to this power parts to sum it up, so a source with a third
#: of all rows is still spread over many tasks.
QUEUE_BITS = 10


def word_counts(docs: DataFrame, text: str = "text", name: str = "size") -> DataFrame:
    """Replace the text column by its number of words (0 for null)."""
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c != text]

    def run(batches):
        for batch in batches:
            counts = [np.diff(words.first) for _, _, words in text_slices(batch.column(len(others)))]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], [*others, name])
    schema = docs.select(others).schema.add(name, "long")
    return docs.select(*others, text).mapInArrow(run, schema)


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_passes: int = 3, budget: float = 1.0) -> DataFrame:
    """(source, source_size, target): the words to take from each source.

    ``budget`` times all words are shared out by weight. A target stops at
    ``max_passes`` times its source's size; the excess goes to the other
    sources by weight, until none is above. The table has a row per source.
    """
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = table.withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)])
    table = table.withColumn("most", F.lit(float(max_passes)) * F.col("source_size"))
    # Sources fill up in the order of most / weight. The water level is the highest at
    # which the words left over can no longer fill a source.
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = full.rowsBetween(Window.unboundedPreceding, -1)
    later = full.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.lit(float(budget)) * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(later))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    table = table.withColumn("level", F.max(fits).over(every))
    return table.select("source", "source_size", F.coalesce(
        F.least("most", F.col("level") * F.col("weight")), "most").alias("target"))


def _place(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(doc_id, F.lit(seed))


def mix_plan(docs: DataFrame, weights=WEIGHTS, max_passes: int = 3, budget: float = 1.0, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns a row for each row: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (words to take from its source),
    ``passes`` (how often the mix takes it), ``taken`` (words, repeats counted)
    and ``finish`` (virtual finish time of its first pass, null if its source
    has no words). Rows are in the order of ``finish``. A document that the cut
    goes through is taken if at least half of it lies before the cut. Null is a
    source of its own; null texts have no words; rows with the same doc_id are
    neighbours in the queue.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sizes = scratch.save(word_counts(docs.select("doc_id", "source", "text"))
                         .withColumn("place", _place(F.col("doc_id"), seed))
                         .withColumn("part", F.shiftright("place", 64 - QUEUE_BITS)))
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("part_source"), F.col("part").alias("of_part"),
                         F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    targets = source_targets(sizes, weights, max_passes, budget).withColumnRenamed("source", "target_source")
    queue = Window.partitionBy("source", "part").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    served = F.col("ahead") + F.sum("size").over(queue)
    rows = (sizes.join(parts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("of_part")))
            .withColumn("served", served)
            .join(targets, F.col("source").eqNullSafe(F.col("target_source"))))
    most_before_cut = (F.col("target") - F.col("served") + F.col("size") / 2) / F.col("source_size")
    passes = F.when(F.col("source_size") > 0, F.least(F.lit(max_passes), F.greatest(
        F.lit(0), F.floor(most_before_cut + 1e-9) + 1))).otherwise(0).cast("int")
    rows = rows.withColumn("passes", passes)
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", "passes",
        (F.col("passes") * F.col("size")).alias("taken"),
        F.when(F.col("target") > 0, F.col("served") / F.col("target")).alias("finish"), "place").orderBy("finish", "place").drop("place")


def mix_documents(docs: DataFrame, weights=WEIGHTS, max_passes: int = 3, budget: float = 1.0, seed: int = 1) -> DataFrame:
    """The mixed documents: each row as often as :func:`mix_plan` takes it, with all its columns.

    Within a source, the documents up to some place of the queue are taken once
    more than those behind it. So only that place is joined to the texts.
    """
    scratch = Scratch(docs.sparkSession, "mixed")
    plan = scratch.save(mix_plan(docs, weights, max_passes, budget, seed))
    key = F.struct(_place(F.col("doc_id"), seed).alias("place"), F.col("doc_id").alias("id"))
    most = F.max("passes").over(Window.partitionBy("source"))
    cuts = (plan.groupBy("source", "passes").agg(F.max(key).alias("last")).withColumn("most", most)
            .where("passes = most").select(F.col("source").alias("cut_source"), "most", "last"))
    lowest = plan.groupBy("source").agg(F.min("passes").alias("least")).withColumnRenamed("source", "least_source")
    # A row for each source, written so that Spark knows how small the table is.
    cuts = scratch.save(cuts.join(lowest, F.col("cut_source").eqNullSafe(F.col("least_source"))).select(
        F.struct("cut_source", "most", "least", "last").alias("_cut")))
    times = F.when(key <= F.col("_cut.last"), F.col("_cut.most")).otherwise(F.col("_cut.least"))
    return (docs.join(cuts, F.col("source").eqNullSafe(F.col("_cut.cut_source")))
            .withColumn("_pass", F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns))


def mixed_sources(spark, sf_dir: str) -> DataFrame:
    """The mix of all documents: weights 5, 2, 1 by source, at most three passes, as many words as there are."""
    return mix_plan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
