"""Token counts for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photospark.llm.token_ids import tokenizer_definition, word_encoder
from photospark.session import ship_package


def length_histogram(docs: DataFrame, text: str = "text", definition: str | None = None) -> DataFrame:
    """(n_tokens, n_docs): how many documents have each encoded length. Null and empty texts have length 0."""
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(definition or tokenizer_definition())

    def run(batches):
        encoder, total = word_encoder(definition.value), np.zeros(1, dtype=np.int64)
        for batch in batches:
            for _, _, _, counts in encoder.slices(batch.column(0), with_ids=False):
                found = np.bincount(counts, minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["n_tokens", "n_docs"])
    return docs.select(text).mapInArrow(run, "n_tokens long, n_docs long").groupBy("n_tokens").agg(
        F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a limit of ``n_tokens`` does, for each length that occurs.

    Adds ``tokens`` (of all documents up to the limit), ``n_longer``,
    ``truncated_tokens`` (left of the corpus if every document is cut at the
    limit) and ``share`` (of documents up to the limit: the smallest limit with
    at least q is the q-quantile). The totals for any limit between two lengths
    follow from the row below it. The table has a row per length, so a single
    window over it is small.
    """
    longer = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    upto = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    n_longer = F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens = F.sum(F.col("n_docs") * F.col("n_tokens")).over(upto)
    n_upto = F.sum("n_docs").over(upto)
    return histogram.select(
        "n_tokens", "n_docs", tokens.alias("tokens"), n_longer.alias("n_longer"),
        (tokens + n_longer * F.col("n_tokens")).alias("truncated_tokens"), (n_upto / (n_upto + n_longer)).alias("share"))


def document_token_counts(spark, sf_dir: str) -> DataFrame:
    """Corpus size under every context limit, over all documents."""
    return context_limits(length_histogram(spark.read.parquet(f"{sf_dir}/documents.parquet")))
