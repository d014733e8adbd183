"""Whole-survey jobs: redshift catalogs, other surveys' catalogs, spectral types, algorithm checks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photospark.functions.bands import CatalogNames
from photospark.ml import base, templates
from photospark.operators import clean, dust, features, preprocess
from photospark.plans import estimation, sample
from photospark.session import materialize
from photospark.sources.tables import read_table

#: Shares of the cumulated PDF whose redshifts a redshift catalog lists.
QUANTILES = {"z_q16": 0.16, "z_q50": 0.5, "z_q84": 0.84}


def quantile_redshifts(pdf: np.ndarray, grid: np.ndarray, share: float) -> np.ndarray:
    """Where each row's cumulated trapezoid area, linear between grid points, first reaches ``share``."""
    steps = (pdf[:, 1:] + pdf[:, :-1]) * 0.5 * np.diff(grid)
    area = np.concatenate([np.zeros((len(pdf), 1)), np.cumsum(steps, axis=1)], axis=1)
    # Against the sum itself, so that a rounding error can't keep the last point from reaching it.
    wanted = share * area[:, -1:]
    high = np.maximum((area >= wanted).argmax(axis=1), 1)
    row = np.arange(len(pdf))
    below, step = area[row, high - 1], steps[row, high - 1]
    part = np.where(step > 0, (wanted[:, 0] - below) / np.where(step > 0, step, 1.0), 0.0)
    return grid[high - 1] + part * (grid[high] - grid[high - 1])


def with_point_estimates(objects: DataFrame, model: base.PhotoZModel) -> DataFrame:
    """Add ``zmode``, ``z_mean`` and the quantile redshifts of each object's PDF, but not the PDF."""
    grid, fit = model.grid(), model.kernel

    def kernel(X):
        found = fit(X)
        pdf = found["yvals"]
        return {"zmode": found["zmode"], "z_mean": base.trapezoid_rows(pdf * grid, grid),
                **{name: quantile_redshifts(pdf, grid, share) for name, share in QUANTILES.items()}}
    outputs = [T.StructField(name, T.DoubleType()) for name in ("zmode", "z_mean", *QUANTILES)]
    return base.map_batches(objects, kernel, model.inputs(), outputs)


def best_measurements(measured: DataFrame) -> DataFrame:
    """One row per object: its measurement with the smallest i-band error, and how many it has.

    Copies of a row count once. Ties go to the smaller source, then row index.
    Both steps aggregate before the shuffle, and only the chosen rows go on.
    """
    key = ["objectId", "source", "row_index"]
    once = measured.groupBy(*key).agg(*[F.first(c).alias(c) for c in measured.columns if c not in key])
    best = F.min_by(F.struct(*[c for c in measured.columns if c != "objectId"]),
                    F.struct("magerr_i", "source", "row_index"))
    return once.groupBy("objectId").agg(F.count(F.lit(1)).alias("n_measured"), best.alias("m")).select(
        "objectId", "n_measured", "m.*")


def redshift_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object once, with dust-corrected magnitude and point estimates of its redshift.

    Primary detections are corrected for dust and cleaned; of an object
    measured several times only the best measurement is fitted.
    """
    catalog = read_table(spark, data_dir, "catalog_objects")
    rows = preprocess.primary_only(preprocess.skinny_columns(
        catalog.select(*preprocess.needed_columns(catalog.columns))))
    redden = dust.dust_function("sfd", read_table(spark, data_dir, "dust_sfd"))
    measured = clean.clean(preprocess.apply_dereddening(redden(rows)), finite_inputs=True)
    model = templates.template_fit_model(read_table(spark, data_dir, "sed_templates"))
    columns = ["objectId", "source", "row_index", "coord_ra", "coord_dec", "ebv", *model.inputs()]
    return with_point_estimates(best_measurements(measured.select(*columns)), model).select(
        "objectId", "n_measured", "coord_ra", "coord_dec", "ebv", "mag_i", "zmode", "z_mean", *QUANTILES)


def estimate_survey(catalog: DataFrame, sed: DataFrame, names: CatalogNames, params: dict | None = None,
                    param_file: str | None = None) -> DataFrame:
    """Template redshifts for the clean objects of a catalog with column names of its own.

    ``param_file`` is the path of a JSON object of estimator parameters, such
    as ``{"nzbins": 151}`` for a grid of 151 redshifts; it overrides ``params``.
    """
    catalog = preprocess.standard_names(catalog, names)
    objects = clean.clean(preprocess.skinny_columns(
        catalog.select(*preprocess.needed_columns(catalog.columns))), finite_inputs=True)
    from_file = base.read_params(catalog.sparkSession, param_file) if param_file else None
    model = templates.TemplateFitEstimator(templates=sed, params=params, param_file=from_file).fit(objects)
    return base.with_pdf_metadata(model.transform(objects), model).select(
        "source", "row_index", "objectId", "zmode", "yvals")


def galaxy_types(spark: SparkSession, data_dir: str, nt_array: tuple[int, ...] = (1, 2, 5)) -> DataFrame:
    """Posterior share of each spectral type for every clean object, the likeliest type and the redshift PDF."""
    model = estimation.fit_bpz(spark, data_dir, {"nt_array": list(nt_array), "report_types": True})
    out = base.with_pdf_metadata(model.transform(estimation.clean_objects(spark, data_dir)), model)
    return out.select("source", "output_name", "objectId", "type_shares", "best_type", "zmode", "yvals")


def _scores(estimates: DataFrame, algorithm: str, zmode: Column) -> DataFrame:
    dz = (zmode - F.col("redshift")) / (1 + F.col("redshift"))
    return estimates.select(dz.alias("dz")).agg(
        F.lit(algorithm).alias("algorithm"), F.count(F.lit(1)).alias("n_valid"), F.median("dz").alias("bias"),
        F.median(F.abs("dz")).alias("error"), F.avg((F.abs("dz") > 0.15).cast("double")).alias("outliers"))


def compare_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the five estimators on labelled objects that none of them was trained on.

    All are trained on the same rows. FlexZBoost tunes itself on a part of
    them. ``constant`` always answers the median redshift of the training rows.
    """
    from photospark.ml import fzboost, gpz, tpz
    rows = sample.training_rows(spark, data_dir)
    train, valid = rows.where("is_train"), rows.where("not is_train")
    sed = read_table(spark, data_dir, "sed_templates")
    tuning = features.train_split(train.drop("is_train"), seed=features.DEFAULT_SEED + 1)
    fits = {"fzboost": lambda: fzboost.FZBoostEstimator().fit(tuning),
            "bpz": lambda: templates.BPZEstimator(templates=sed).fit(train),
            "tpz": lambda: tpz.TPZEstimator().fit(train),
            "gpz": lambda: gpz.GPzEstimator().fit(train),
            "lephare": lambda: templates.LephareEstimator(templates=sed).fit(train)}
    size = train.agg(F.count(F.lit(1)).alias("n"), F.median("redshift").alias("z")).first()
    out = _scores(valid, "constant", F.lit(size.z))
    for algorithm, fit in fits.items():
        # Each row is made before the next fit, so that the driver holds one model at a time.
        out = out.unionByName(materialize(_scores(fit().transform(valid), algorithm, F.col("zmode")), "scores"))
    return out.select("algorithm", F.lit(size.n).cast("long").alias("n_train"), "n_valid", "bias", "error", "outliers")
