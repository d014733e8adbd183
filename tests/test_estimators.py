"""Template estimators against a brute-force calculation and their laws."""

import math
import os

import numpy as np
import pytest

from photospark.ml import base, templates
from photospark.plans import estimation
from photospark.sources.tables import read_table


def _brute_force(mags, errs, sed_rows):
    """Per-object chi-square loop written out directly from the formula."""
    k = 0.4 * math.log(10)
    out = {}
    for (tid, kind, z), tf in sed_rows.items():
        f = [10 ** (-0.4 * m) for m in mags]
        sig = [k * fi * math.sqrt(max(e, 0.005) ** 2 + 0.01 ** 2) for fi, e in zip(f, errs)]
        a = sum(fi * fi / s / s for fi, s in zip(f, sig))
        b = sum(fi * ti / s / s for fi, ti, s in zip(f, tf, sig))
        c = sum(ti * ti / s / s for ti, s in zip(tf, sig))
        out[(tid, kind, z)] = a - b * b / c
    return out


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    objs = estimation.clean_objects(spark, sf001).limit(5).collect()
    sed = read_table(spark, sf001, "sed_templates").collect()
    sed_rows = {(r.template_id, r.kind, r.z): [r[f"flux_{b}"] for b in "ugrizy"] for r in sed}
    return objs, sed_rows


def test_template_fit_matches_brute_force(spark, sf001, fitted):
    objs, sed_rows = fitted
    model = templates.template_fit_model(read_table(spark, sf001, "sed_templates"))
    df = spark.createDataFrame(objs)
    out = model.transform(df).collect()
    grid = sorted({z for (_, kind, z) in sed_rows if kind == "galaxy"})
    for row in out:
        chi = _brute_force([row[f"mag_{b}"] for b in "ugrizy"], [row[f"magerr_{b}"] for b in "ugrizy"],
                           {k: v for k, v in sed_rows.items() if k[1] == "galaxy"})
        m = min(chi.values())
        like = np.zeros(len(grid))
        for (tid, _, z), c in chi.items():
            like[grid.index(z)] += math.exp(-(c - m) / 2)
        pdf = like / np.trapezoid(like, grid)
        assert np.allclose(row.yvals, pdf, rtol=1e-6, atol=1e-9)
        assert row.zmode == grid[int(np.argmax(pdf))]


def test_lephare_best_fit_matches_brute_force(spark, sf001, fitted):
    objs, sed_rows = fitted
    model = templates.lephare_model(read_table(spark, sf001, "sed_templates"), summary_only=True)
    out = model.transform(spark.createDataFrame(objs)).collect()
    for row in out:
        chi = _brute_force([row[f"mag_{b}"] for b in "ugrizy"], [row[f"magerr_{b}"] for b in "ugrizy"], sed_rows)
        gal = min((c, z, t) for (t, kind, z), c in chi.items() if kind == "galaxy")
        star = min((c, z, t) for (t, kind, z), c in chi.items() if kind == "star")
        assert row.Z_BEST == gal[1] and row.CHI_BEST == pytest.approx(gal[0], rel=1e-9)
        assert row.MOD_STAR == star[2] and row.CHI_STAR == pytest.approx(star[0], rel=1e-9)


def test_flat_prior_bpz_equals_template_fit(spark, sf001):
    sed = read_table(spark, sf001, "sed_templates")
    rows = estimation._training(spark, sf001).filter("is_train")
    bpz = templates.BPZEstimator(templates=sed, params={"flat_prior": True}).fit(rows)
    tf = templates.template_fit_model(sed)
    objs = estimation.clean_objects(spark, sf001).limit(20)
    a = sorted((r.objectId, tuple(r.yvals)) for r in bpz.transform(objs).collect())
    b = sorted((r.objectId, tuple(r.yvals)) for r in tf.transform(objs).collect())
    for (ia, ya), (ib, yb) in zip(a, b):
        assert ia == ib and np.allclose(ya, yb)


def test_unknown_parameter_is_rejected():
    with pytest.raises(base.ParameterError):
        base.merge_params({"a": 1}, {"b": 2})
    with pytest.raises(base.ParameterError):
        base.merge_params({"a": 1}, {"a": "x"})


def test_bpz_beats_training_median(spark, sf01):
    model = estimation.fit_bpz(spark, sf01)
    rows = estimation._training(spark, sf01)
    val = model.transform(rows.filter("NOT is_train")).select("redshift", "zmode").collect()
    med = float(np.median([r.redshift for r in rows.filter("is_train").select("redshift").collect()]))
    z = np.array([r.redshift for r in val])
    zm = np.array([r.zmode for r in val])
    assert np.median(np.abs(zm - z) / (1 + z)) < np.median(np.abs(med - z) / (1 + z))


def test_copies_give_equal_rows(spark, data_root):
    from pyspark.sql import functions as F
    odd = os.path.join(data_root, "odd")
    out = estimation.template_fit(spark, odd)
    groups = (out.groupBy("source", "objectId", "output_name")
              .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("yvals").alias("k"), F.count_distinct("zmode").alias("m")))
    assert groups.filter("n > 1").count() > 0
    assert groups.filter("k > 1 OR m > 1").count() == 0


def test_models_saved_in_pieces_come_back_whole(spark, monkeypatch, tmp_path):
    from photospark.ml import base, gpz
    monkeypatch.setattr(base, "SAVED_VALUES", 10)
    state = {"a": np.arange(35, dtype=np.uint16).reshape(5, 7), "b": np.arange(4.0) / 3, "none": np.zeros((0, 2)), "n": 3}
    gpz.GPzModel({}, state).save(str(tmp_path / "model"))
    loaded = base.load_model(spark, str(tmp_path / "model")).state
    assert loaded["n"] == 3
    for k in ("a", "b", "none"):
        assert loaded[k].dtype == state[k].dtype and np.array_equal(loaded[k], state[k])
