"""Survey jobs: column names, grid size, best measurements, spectral types, point estimates."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from photospark.functions.bands import CatalogNames
from photospark.functions.grid import even_grid
from photospark.ml.base import ParameterError
from photospark.ml.templates import BPZEstimator
from photospark.plans import catalog, estimation, surveys
from photospark.sources.tables import read_table

GAAP = CatalogNames(ra="ra", dec="dec", mag="{band}_gaapMag", mag_err="{band}_gaapMagErr")


def test_quantile_redshifts():
    grid = np.array([0.0, 1.0, 2.0, 4.0])
    pdf = np.array([[0.0, 1.0, 0.0, 0.0], [0.25, 0.25, 0.25, 0.25], [0.0, 0.0, 0.0, 1.0]])
    assert surveys.quantile_redshifts(pdf, grid, 0.5) == pytest.approx([1.0, 2.0, 3.0])
    assert surveys.quantile_redshifts(pdf, grid, 0.25) == pytest.approx([0.5, 1.0, 2.5])


def test_parameter_file_sets_the_grid(spark, sf001, tmp_path):
    path = os.path.join(tmp_path, "parameters.json")
    with open(path, "w") as fh:
        json.dump({"nzbins": 151}, fh)
    mags, sed = read_table(spark, sf001, "catalog_mags"), read_table(spark, sf001, "sed_templates")
    key = ["source", "row_index"]
    coarse = surveys.estimate_survey(mags, sed, GAAP, {"nzbins": 301}, path).orderBy(*key).collect()
    fine = surveys.estimate_survey(mags, sed, GAAP).orderBy(*key).collect()
    assert len(coarse) == len(fine) > 0
    for a, b in zip(coarse, fine):
        y, every_second = np.array(a.yvals), np.array(b.yvals)[::2]
        assert len(y) == 151 and np.trapezoid(y, even_grid(151)) == pytest.approx(1)
        assert y / y.max() == pytest.approx(every_second / every_second.max(), abs=1e-9)
    # Other names, the same result; a column that happens to have a standard name is not read.
    renamed = mags.withColumnsRenamed({"ra": "x", "u_gaapMag": "m_u"}).withColumnsRenamed(
        {f"{b}_gaapMag": f"m_{b}" for b in "grizy"}).withColumn("mag_u", F.lit(1.0))
    names = CatalogNames(ra="x", dec="dec", mag="m_{band}", mag_err="{band}_gaapMagErr")
    assert surveys.estimate_survey(renamed, sed, names, {"nzbins": 151}).orderBy(*key).collect() == coarse


def test_best_measurement_of_each_object(spark):
    rows = [(1, "b", 0, 0.2, "x"), (1, "a", 5, 0.1, "same error, larger row"), (1, "a", 3, 0.1, "best"), (1, "a", 3, 0.1, "best"),
            (2, "a", 9, 0.5, "only")]
    measured = spark.createDataFrame(rows, "objectId long, source string, row_index long, magerr_i double, note string")
    got = {r.objectId: (r.n_measured, r.note) for r in surveys.best_measurements(measured).collect()}
    assert got == {1: (3, "best"), 2: (1, "only")}


def test_redshift_catalog_lists_objects_once(spark, sf001):
    rows = surveys.redshift_catalog(spark, sf001).collect()
    assert rows and len({r.objectId for r in rows}) == len(rows)
    for r in rows:
        assert 0 <= r.z_q16 <= r.z_q50 <= r.z_q84 <= 3 and 0 <= r.z_mean <= 3


def test_types_of_one_template_are_the_plain_prior(spark, sf001):
    key = ["source", "objectId", "zmode", "yvals"]
    plain = estimation.estimate_bpz(spark, sf001).select(key).orderBy("source", "objectId", "yvals").collect()
    ones = surveys.galaxy_types(spark, sf001, (1,) * 8).select(key).orderBy("source", "objectId", "yvals").collect()
    assert ones == plain
    for r in surveys.galaxy_types(spark, sf001).collect():
        assert sum(r.type_shares) == pytest.approx(1) and min(r.type_shares) >= 0
        assert r.best_type == 1 + int(np.argmax(r.type_shares))
    with pytest.raises(ParameterError):
        BPZEstimator(templates=read_table(spark, sf001, "sed_templates"), params={"nt_array": [1, 2]}).fit(
            estimation._training(spark, sf001))


def test_photometry_is_chosen_for_each_file(spark, sf001, tmp_path):
    objects = read_table(spark, sf001, "catalog_objects").limit(20).toPandas().drop(columns=["source", "row_index"])
    mags = read_table(spark, sf001, "catalog_mags").limit(10).toPandas().drop(columns=["source", "row_index"])
    os.makedirs(os.path.join(tmp_path, "deep field"))
    objects.to_parquet(os.path.join(tmp_path, "deep field", "objects.parquet"))
    mags.to_parquet(os.path.join(tmp_path, "objects.parquet"))
    names = CatalogNames(mag="{band}_gaapMag", mag_err="{band}_gaapMagErr")
    rows = catalog.skinny_tree(spark, str(tmp_path), names).orderBy("source", "row_index").collect()
    assert [(r.source, r.row_index) for r in rows] == [("deep field/objects.parquet", i) for i in range(20)] + [
        ("objects.parquet", i) for i in range(10)]
    finite = lambda v: None if v is None or not np.isfinite(v) else v
    assert [r.mag_g for r in rows[20:]] == [finite(v) for v in mags["g_gaapMag"]]
    assert {r.coord_ra for r in rows[20:]} == {None}
    fluxes = catalog.skinny_tree(spark, str(tmp_path), names, flux=True).where("source = 'objects.parquet'").collect()
    wanted = [31.4 - 2.5 * np.log10(f) if np.isfinite(f) and f > 0 else None for f in mags["g_cModelFlux"]]
    assert sorted(r.mag_g or 0 for r in fluxes) == pytest.approx(sorted(v or 0 for v in wanted))


def test_algorithms_are_compared_one_after_the_other(spark, sf001, monkeypatch, tmp_path):
    """With estimators made up for the test that know the answer; each is scored before the next is trained."""
    import os

    from photospark.ml import fzboost, gpz, templates, tpz
    from photospark.plans import surveys
    scored = []

    class Knowing:
        def __init__(self, **kwargs):
            pass

        def fit(self, rows):
            scored.append(len(os.listdir(tmp_path)))
            return self

        def transform(self, rows):
            return rows.withColumn("zmode", rows.redshift)
    for module, name in ((fzboost, "FZBoostEstimator"), (tpz, "TPZEstimator"), (gpz, "GPzEstimator"),
                         (templates, "BPZEstimator"), (templates, "LephareEstimator")):
        monkeypatch.setattr(module, name, Knowing)
    monkeypatch.setattr("photospark.session.checkpoint_dir", lambda spark: str(tmp_path))
    rows = {r.algorithm: r for r in surveys.compare_algorithms(spark, sf001).collect()}
    assert scored == [0, 1, 2, 3, 4] and len(rows) == 6
    assert len({(r.n_train, r.n_valid) for r in rows.values()}) == 1
    assert rows.pop("constant").error > 0 and {r.error for r in rows.values()} == {0.0}
