"""Grouped-sample flattening and the seeded split."""

import os

import pytest

from photospark.plans import sample
from photospark.sources.sample import NameCollisionError, standardize_names


def test_collision_is_rejected(spark):
    df = spark.createDataFrame([((1.0, 2.0),)], "g struct<mag_g_lsst: double, mag_g: double>")
    with pytest.raises(NameCollisionError):
        standardize_names(df)


def test_split_is_deterministic_and_near_fraction(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    a = sample.train_split(spark, d).orderBy("source", "id").collect()
    b = sample.train_split(spark, d).repartition(7).orderBy("source", "id").collect()
    assert [r.is_train for r in a] == [r.is_train for r in b]
    share = sum(r.is_train for r in a) / len(a)
    assert abs(share - 0.75) < 0.03
    c = sample.train_split(spark, d, seed=5).orderBy("source", "id").collect()
    assert [r.is_train for r in a] != [r.is_train for r in c]
