"""Jobs over the labelled (spectroscopic) sample, ``spec_sample``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photospark.operators import features
from photospark.sources.sample import scan_group
from photospark.sources.tables import read_table


def flatten_sample(spark: SparkSession, data_dir: str, group: str | None = None) -> DataFrame:
    """The grouped sample as root-level columns with standard names."""
    return scan_group(read_table(spark, data_dir, "spec_sample"), group)


def count_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sample file and in total (only ``source`` is read)."""
    df = read_table(spark, data_dir, "spec_sample", ["source"])
    return df.rollup("source").agg(F.count(F.lit(1)).alias("rows"))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimator inputs from the labelled sample."""
    return features.prepare_features(flatten_sample(spark, data_dir))


def train_split(spark: SparkSession, data_dir: str, trainfrac: float = features.DEFAULT_TRAINFRAC,
                seed: int = features.DEFAULT_SEED) -> DataFrame:
    """Seeded training/validation split of the labelled sample."""
    flat = flatten_sample(spark, data_dir)
    return features.train_split(flat, trainfrac, seed).select("source", "id", "redshift", "is_train")


def training_rows(spark: SparkSession, data_dir: str, trainfrac: float = features.DEFAULT_TRAINFRAC,
                  seed: int = features.DEFAULT_SEED) -> DataFrame:
    """Prepared features with a finite redshift and the split flag."""
    flat = features.train_split(flatten_sample(spark, data_dir), trainfrac, seed)
    prepared = features.prepare_features(flat, keep=("source", "id", "is_train"))
    return prepared.filter(F.col("redshift").isNotNull() & ~F.isnan("redshift")
                           & (F.abs("redshift") != float("inf")))
