"""From raw documents to a training corpus.

``STAGES`` names the steps in order. Each takes (spark, docs, sf_dir) and
returns a DataFrame, which is written as Parquet and read again as the next
step's ``docs``. ``sf_dir`` is the folder with the ``documents`` and ``labels``
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from photospark.llm.mixing import mix_documents
from photospark.llm.pieces import encode_pieces
from photospark.llm.quality import keep_good_documents
from photospark.llm.shingle_join import drop_near_duplicates
from photospark.llm.tables import Scratch
from photospark.llm.toxicity import drop_toxic


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble labelled toxic ones go."""
    return drop_toxic(docs, _labels(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Short, repetitive and junk documents go."""
    return keep_good_documents(docs, _labels(spark, sf_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group stays whose sets of 5-word shingles are 80 % equal."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source gets its share of the words; documents of small sources come up to three times."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, one row for each pass over it."""
    return encode_pieces(docs.select("doc_id", "source", "text")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        after = scratch.save(stage(spark, docs, sf_dir))
        scratch.drop(docs)
        docs = after
    return docs
