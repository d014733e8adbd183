"""Chunked and mirrored writers on small trees."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from photospark.plans import catalog


def test_each_chunk_is_one_file(spark, sf001):
    out = tempfile.mkdtemp(prefix="chunks-")
    skinny = catalog.preprocess_catalog(spark, sf001, rows=40)
    catalog.write_chunks(skinny, out)
    plan = {r.output_name: r.n_rows for r in catalog.chunk_plan(spark, sf001, rows=40).collect()}
    dirs = glob.glob(os.path.join(out, "source=*", "output_name=*"))
    assert len(dirs) == len(plan)
    for d in dirs:
        assert len(glob.glob(os.path.join(d, "*.parquet"))) == 1
    back = spark.read.parquet(out).groupBy("output_name").count().collect()
    assert {r.output_name: r["count"] for r in back} == plan


def test_files_of_equal_name_keep_their_own_chunks(spark, sf001):
    rows = catalog.preprocess_catalog(spark, sf001, rows=100).limit(30)
    both = rows.withColumn("source", F.lit("a/objects.parquet")).unionByName(
        rows.withColumn("source", F.lit("b/objects.parquet"))).withColumn("output_name", F.lit("objects-part0.hdf5"))
    out = tempfile.mkdtemp(prefix="chunks-")
    catalog.write_chunks(both, out)
    counts = spark.read.parquet(out).groupBy("source", "output_name").count().collect()
    assert sorted((r.source, r["count"]) for r in counts) == [("a/objects.parquet", 30), ("b/objects.parquet", 30)]


def test_chunk_files_follow_the_plan(spark, sf001):
    for rows in (40, 150_000):
        plan = catalog.chunk_plan(spark, sf001, rows=rows)
        found = catalog.chunk_files(spark, sf001, rows=rows).select(plan.columns)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plan.collect()))


def test_clean_tree_mirrors_paths(spark, sf001):
    root = tempfile.mkdtemp(prefix="skinny-")
    skinny = catalog.preprocess_catalog(spark, sf001).toPandas()
    names = ["a/deep field.parquet", "a/b/objects.parquet", "objects.parquet"]
    for i, name in enumerate(names):
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        skinny[i::3].to_parquet(os.path.join(root, name))
    out = tempfile.mkdtemp(prefix="clean-")
    counts = {r.input_path: r.rows for r in catalog.clean_tree(spark, root, out).collect()}
    assert set(counts) == set(names) and sum(counts.values()) == catalog.clean_catalog(spark, sf001).count()
    for name in names:
        assert spark.read.parquet(os.path.join(out, name)).count() == counts[name] > 0
    # A file that keeps no row replaces its old output; the others stay as they are.
    again = tempfile.mkdtemp(prefix="skinny-")
    skinny[:20].assign(mag_i=99.0).to_parquet(os.path.join(again, "objects.parquet"))
    assert [tuple(r) for r in catalog.clean_tree(spark, again, out).collect()] == [("objects.parquet", 0)]
    assert spark.read.parquet(os.path.join(out, "objects.parquet")).count() == 0
    assert spark.read.parquet(os.path.join(out, names[0])).count() == counts[names[0]]


def test_tree_row_counts_list_empty_files(spark, sf001):
    import pyarrow as pa
    import pyarrow.parquet as pq
    root = tempfile.mkdtemp(prefix="tree-")
    os.makedirs(os.path.join(root, "a", "b"))
    t = pq.read_table(os.path.join(sf001, "catalog_objects.parquet"))
    pq.write_table(t.slice(0, 7), os.path.join(root, "a", "one.parquet"))
    pq.write_table(t.slice(7, 5), os.path.join(root, "a", "b", "two.parquet"))
    pq.write_table(t.slice(0, 0), os.path.join(root, "empty.parquet"))
    got = {r.source: r.rows for r in catalog.count_tree_rows(spark, root).collect()}
    assert got == {"a/one.parquet": 7, "a/b/two.parquet": 5, "empty.parquet": 0, None: 12}
