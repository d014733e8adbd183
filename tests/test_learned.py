"""Learned estimators: held-out quality against a constant guess, and stability."""

import numpy as np

from photospark.plans import estimation


def _median_error(rows, column):
    z = np.array([r.redshift for r in rows])
    est = np.array([r[column] for r in rows])
    return float(np.median(np.abs(est - z) / (1 + z)))


def _baseline(spark, data_dir, seed):
    rows = estimation._training(spark, data_dir, seed=seed)
    med = float(np.median([r.redshift for r in rows.filter("is_train").select("redshift").collect()]))
    val = rows.filter("NOT is_train").select("redshift").collect()
    z = np.array([r.redshift for r in val])
    return float(np.median(np.abs(med - z) / (1 + z)))


def test_tpz_quality_and_partition_independence(spark, sf01):
    model = estimation.fit_tpz(spark, sf01)
    val = estimation._training(spark, sf01).filter("NOT is_train")
    rows = model.transform(val).select("redshift", "zmode", "yvals").collect()
    assert _median_error(rows, "zmode") < _baseline(spark, sf01, 1138)
    grid = np.arange(301) * 0.01
    for r in rows:
        y = np.array(r.yvals)
        assert np.isfinite(y).all() and (y >= 0).all() and abs(np.trapezoid(y, grid) - 1) < 1e-9
    a = sorted(tuple(r.yvals) for r in model.transform(val.repartition(1)).select("yvals").collect())
    b = sorted(tuple(r.yvals) for r in model.transform(val.repartition(5)).select("yvals").collect())
    assert a == b


def test_tpz_leaf_tables_hold_every_row_in_small_types(spark, sf01):
    """Each tree has each labelled row once, in whole numbers of a few bytes."""
    model = estimation.fit_tpz(spark, sf01)
    s, n = model.state, estimation._training(spark, sf01).filter("is_train").count()
    assert s["zbin"].dtype.itemsize <= 2 and s["count"].dtype.itemsize <= 2 and s["indptr"].dtype.itemsize <= 4
    entries = np.concatenate([[0], np.cumsum(s["count"].astype(int))])[s["indptr"]]
    assert (np.diff(entries[np.append(s["tree_offset"], len(entries) - 1)]) == n).all()


def test_gpz_quality_and_widths(spark, sf01):
    model = estimation.fit_gpz(spark, sf01)
    val = estimation._training(spark, sf01, seed=87).filter("NOT is_train")
    rows = model.transform(val).select("redshift", "z_mean", "z_std").collect()
    assert _median_error(rows, "z_mean") < _baseline(spark, sf01, 87)
    std = np.array([r.z_std for r in rows])
    assert np.isfinite(std).all() and (std > 0).all()


def test_gpz_unit_weights_change_nothing(spark, sf001):
    from pyspark.sql import functions as F
    from photospark.ml import gpz
    rows = estimation._training(spark, sf001, seed=87).filter("is_train")
    plain = gpz.GPzEstimator(params={"max_iter": 5}).fit(rows)
    weighted = gpz.GPzEstimator(params={"max_iter": 5, "weight_col": "w"}).fit(rows.withColumn("w", F.lit(1.0)))
    assert np.allclose(plain.state["w"], weighted.state["w"])


def test_gpz_gradients_are_those_of_the_likelihood():
    """Against small steps in every direction, on made-up rows."""
    import pyarrow as pa
    from photospark.ml import features as feat
    from photospark.ml import gpz
    rng = np.random.default_rng(5)
    nf, k, n = len(feat.FEATURES), 3, 40
    columns = {c: rng.normal(size=n) for c in feat.FEATURES} | {c: rng.uniform(0.5, 2.0, n) for c in gpz.ERRORS}
    columns[feat.FEATURES[2]][:5] = np.nan
    batch = pa.RecordBatch.from_pydict(columns | {"redshift": rng.uniform(0, 2, n), "_weight": rng.uniform(0.5, 2, n),
                                                  "_held": np.arange(n) % 5 == 0})
    state = {"mu": np.zeros(nf), "white": np.eye(nf), "z_offset": 1.0, "log_errors": True}
    start = [rng.normal(size=(k, nf)), np.eye(nf) + 0.1 * rng.normal(size=(k, nf, nf)), rng.normal(size=k + nf),
             0.1 * rng.normal(size=k + nf + len(gpz.ERRORS))]

    def sums(params, held=False):
        rows = batch.set_column(batch.schema.names.index("_held"), "_held", pa.array([held] * n))
        return np.array(next(gpz._gradients(state, params)([rows])).column(0)[0].as_py())
    grad, at = sums(start), 0
    for i, x in enumerate(start):
        for place in list(np.ndindex(x.shape))[::7]:
            moved = []
            for step in (1e-5, -1e-5):
                params = [y.copy() for y in start]
                params[i][place] += step
                moved.append(sums(params, held=True)[-2])
            assert np.isclose(grad[at:at + x.size].reshape(x.shape)[place], (moved[0] - moved[1]) / 2e-5, rtol=1e-4, atol=1e-6)
        at += x.size


def test_gpz_joint_learning_beats_the_fixed_basis(spark, data_root):
    """On held-out rows of the largest sample: a smaller error, and widths that fit it."""
    import os
    from photospark.ml import gpz
    rows = estimation._training(spark, os.path.join(data_root, "sf0.1"), seed=87)
    errors, within = [], []
    for joint in (False, True):
        model = gpz.GPzEstimator(params={"joint": joint}).fit(rows.filter("is_train"))
        out = model.transform(rows.filter("NOT is_train")).select("redshift", "z_mean", "z_std").toPandas()
        off = np.abs(out.z_mean - out.redshift)
        errors.append(np.median(off / (1 + out.redshift)))
        within.append(np.mean(off < out.z_std))
    assert errors[1] < 0.95 * errors[0] and abs(within[1] - 0.6827) < 0.04, (errors, within)


def test_gpz_basis_follows_from_precisions():
    """Basis values against the quadratic form written out, for made-up rows."""
    from photospark.ml import features as feat
    from photospark.ml import gpz
    rng = np.random.default_rng(3)
    nf, k = len(feat.FEATURES), 4
    root = rng.normal(size=(k, nf, nf))
    s = {"mu": rng.normal(size=nf), "white": rng.normal(size=(nf, nf)), "centers": rng.normal(size=(k, nf)),
         "prec": root @ root.transpose(0, 2, 1) / 50}
    X = rng.normal(size=(20, nf))
    d = ((X - s["mu"]) @ s["white"])[:, None, :] - s["centers"]
    assert np.allclose(gpz.design(X, s)[:, 1:1 + k], np.exp(-0.5 * np.einsum("bmi,mij,bmj->bm", d, s["prec"], d)))


def test_gpz_training_holds_few_rows_at_a_time(monkeypatch):
    """A large batch, made up for the test, is worked through in pieces."""
    import pyarrow as pa
    from photospark.ml import gpz
    batch = pa.RecordBatch.from_pydict({"x": np.arange(2 * gpz.SUB_BATCH + 5)})
    pieces = list(gpz.small_batches([batch, batch.slice(0, 0)]))
    assert max(p.num_rows for p in pieces) <= gpz.SUB_BATCH
    assert np.array_equal(np.concatenate([p.column(0).to_numpy() for p in pieces]), batch.column(0).to_numpy())


def test_roundtrip_needs_no_join(spark, sf001, monkeypatch):
    from photospark.ml import gpz
    from photospark.plans import models
    rows = estimation._training(spark, sf001, seed=87)
    model = gpz.GPzEstimator(params={"max_iter": 3}).fit(rows.filter("is_train"))
    monkeypatch.setattr(estimation, "fit_gpz", lambda spark, data_dir: model)
    out = models.model_roundtrip(spark, sf001)
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
    found = out.collect()
    assert len(found) == rows.filter("NOT is_train").count() and all(r.same for r in found)


def test_colour_cells_go_to_the_objects(spark, sf001):
    """Objects are not shuffled by cell, as many can share one."""
    from photospark.ml import colorcell
    rows = estimation._training(spark, sf001)
    plan = colorcell.ColorCellEstimator().fit(rows).transform(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan


def test_iterative_training_has_one_task_per_core(spark):
    from photospark.ml import features as feat
    cores = spark.sparkContext.defaultParallelism
    assert feat.one_task_per_core(spark.range(0, 1000, 1, 5 * cores)).rdd.getNumPartitions() == cores


def test_colour_cell_histograms_are_made_once_a_cell(spark):
    from photospark.functions.grid import DEFAULT_GRID
    from photospark.ml import colorcell
    labels = [("a", z) for z in (-1.0, 0.0, 0.513, 0.514, 1.2, 9.0, 9.0)] + [("b", 0.7)]
    found = colorcell._histograms(spark.createDataFrame(labels, "_cell string, redshift double"), "_cell")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("lambdafunction(") == 1
    rows = {r._cell: r for r in found.collect()}
    counts = np.zeros(301)
    counts[[0, 51, 120, 300]] = 2, 2, 1, 2
    assert np.allclose(rows["a"]._yvals, counts / np.trapezoid(counts, DEFAULT_GRID), rtol=1e-12)
    assert rows["a"]._zmode == 0.0 and rows["b"]._zmode == DEFAULT_GRID[70]
