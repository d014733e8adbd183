"""The whole pipeline on small made-up documents: nulls, repeated rows and an empty table."""

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(r[0], 1, 0) for r in rows[::2] if r[0] is not None], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    return corpus_pipeline.run(spark, str(folder))


def test_clean_documents_pass_and_copies_go(spark, tmp_path):
    rng = random.Random(3)
    words = ["star", "galaxy", "red", "shift", "née", "light", "of", "the", "survey"] + [f"word{i}" for i in range(200)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(80)]
    rows = [(i, t, "en", rng.choice(["a", "b", None]), len(t)) for i, t in enumerate(texts)]
    odd = [rows[3], rows[3], (500, texts[4], "en", "a", 0), (501, None, "en", "a", None), (502, "", None, None, 0), (503, "too short", "en", "a", 9)]
    out = run(spark, tmp_path, rows + odd)
    found = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    # Sources above their target lose some documents.
    assert found <= set(range(80)) and len(found) > 40
    assert {"piece_ids", "n_pieces"} <= set(out.columns)


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []).count() == 0
