"""Mirrored output trees: nested paths, replaced, lost and unfinished outputs, aborted jobs, dataset runs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from photospark.ml import templates
from photospark.plans import catalog, dataset
from photospark.sources.catalog import files_by_columns
from photospark.sources.mirrored import MirroredOutputs
from photospark.sources.tables import read_table

PATHS = ["a/b c/x.parquet", "y=1/ü%.parquet", "z.parquet"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(90).withColumn("output_path", F.element_at(F.array(*map(F.lit, PATHS)), (F.col("id") % 3 + 1).cast("int")))


def counts(outputs):
    return {r.output_path: r["count"] for r in outputs.read().groupBy("output_path").count().collect()}


def test_outputs_lie_under_their_own_paths(spark, rows, tmp_path):
    first = MirroredOutputs(spark, str(tmp_path), "k1")
    assert first.write(rows, [*PATHS, "none/left.parquet"]) == 4
    assert first.finished() == {*PATHS, "none/left.parquet"}
    assert counts(first) == dict.fromkeys(PATHS, 30)
    for path in PATHS:
        assert spark.read.parquet(os.path.join(tmp_path, path)).columns == ["id"]
    assert spark.read.parquet(os.path.join(tmp_path, "none/left.parquet")).count() == 0
    # Another run key replaces one output; the old one can be taken back.
    second = MirroredOutputs(spark, str(tmp_path), "k2")
    second.write(rows.where("output_path = 'z.parquet' and id < 45"), ["z.parquet"])
    assert second.finished() == {"z.parquet"} and first.finished() == {*PATHS[:2], "none/left.parquet"}
    assert counts(second) == {PATHS[0]: 30, PATHS[1]: 30, "z.parquet": 15}
    old, = (tmp_path / "_replaced").glob("*/z.parquet")
    assert spark.read.parquet(str(old)).count() == 30


def test_an_aborted_job_leaves_nothing(spark, rows, tmp_path):
    outputs = MirroredOutputs(spark, str(tmp_path))
    failing = rows.withColumn("id", F.when(F.col("id") == 77, F.raise_error(F.lit("stop"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stop"):
        outputs.write(failing, PATHS)
    with pytest.raises(ValueError, match="not announced"):
        outputs.write(rows, PATHS[:2])
    with pytest.raises(ValueError, match="relative"):
        outputs.write(rows, ["../outside"])
    assert outputs.finished() == set() and [f for _, _, files in os.walk(tmp_path) for f in files] == []


def test_all_files_take_one_write_without_a_shuffle(spark, sf001, tmp_path):
    skinny = catalog.preprocess_catalog(spark, sf001).drop("source", "output_name")
    for k in range(5):
        skinny.where(F.pmod(F.hash("objectId"), F.lit(5)) == k).coalesce(1).write.parquet(str(tmp_path / f"in/d{k}/f{k}.parquet"))
    kept = catalog.clean_tree(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {r.input_path for r in kept} == {f"d{k}/f{k}.parquet" for k in range(5)}
    assert sum(r.rows for r in kept) == catalog.clean_catalog(spark, sf001).count()


def test_dataset_run_follows_the_outputs(spark, sf001, tmp_path):
    tree, out = str(tmp_path / "in"), str(tmp_path / "out")
    clean = catalog.clean_catalog(spark, sf001).drop("source", "output_name").limit(60).cache()
    for name in ("a/b/one.parquet", "a/two.parquet"):
        clean.coalesce(1).write.parquet(os.path.join(tree, name))
    model = templates.template_fit_model(read_table(spark, sf001, "sed_templates"))

    def run():
        return dataset.estimate_dataset(spark, tree, out, model, ["--bins", "301"], "m")
    assert run() == 2 and run() == 0
    assert spark.read.parquet(os.path.join(out, "a/b/one.parquet")).count() == 60
    # One output gets lost, and another tool left a half-written one.
    shutil.rmtree(os.path.join(out, "a/b/one.parquet"))
    (tmp_path / "out/a/inprogress_two.parquet").write_bytes(b"half")
    assert run() == 1
    assert not (tmp_path / "out/a/inprogress_two.parquet").exists()
    per_file = dataset.read_outputs(spark, out).groupBy("output_path").count().collect()
    assert {tuple(r) for r in per_file} == {("a/b/one.parquet", 60), ("a/two.parquet", 60)}


def test_footers_are_read_in_tasks(spark, tmp_path):
    for k in range(12):
        spark.range(1).coalesce(1).withColumnRenamed("id", "x" if k % 3 else "y").write.parquet(str(tmp_path / f"f {k}.parquet"))
    groups = files_by_columns(spark, str(tmp_path), ["x", "y", "z"])
    assert {k: len(v) for k, v in groups.items()} == {("x",): 8, ("y",): 4}
