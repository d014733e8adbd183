"""Training, saving, loading and user-registered estimators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photospark.ml import base
from photospark.plans import estimation, sample
from photospark.session import checkpoint_dir


def _fresh_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def train_model(spark: SparkSession, data_dir: str, algorithm: str = "fzboost",
                params: dict | None = None, param_file: dict | None = None,
                output: str | None = None) -> DataFrame:
    """Fit ``algorithm`` on the labelled sample and save it as ``estimator_<algorithm>``.

    Parameters merge defaults < ``params`` < ``param_file``. The model goes to
    ``output`` (a folder), by default a new folder under the checkpoint folder.
    Returns the model summary with its saved path.
    """
    fits = {"fzboost": estimation.fit_fzboost, "tpz": estimation.fit_tpz, "gpz": estimation.fit_gpz,
            "bpz": estimation.fit_bpz, "lephare": estimation.fit_lephare}
    if algorithm in fits:
        merged = {**(params or {}), **(param_file or {})}
        model = fits[algorithm](spark, data_dir, merged or None)
    else:
        rows = sample.training_rows(spark, data_dir).filter("is_train")
        model = base.get_estimator(algorithm, params, param_file).fit(rows)
    path = base.model_path(output or _fresh_dir(spark, "models"), algorithm)
    model.save(path)
    return estimation.model_summary(model).unionByName(
        spark.createDataFrame([("saved_to", path)], "name string, value string"))


def model_roundtrip(spark: SparkSession, data_dir: str, algorithm: str = "gpz") -> DataFrame:
    """Train, save under the default name, load in a fresh model object, estimate.

    Estimates the labelled sample's validation rows with both the fitted and
    the reloaded model; ``same`` says whether they agree.
    """
    fitted = {"gpz": estimation.fit_gpz, "tpz": estimation.fit_tpz,
              "fzboost": estimation.fit_fzboost}[algorithm](spark, data_dir)
    path = base.model_path(_fresh_dir(spark, "roundtrip"), algorithm)
    fitted.save(path)
    loaded = base.load_model(spark, path)
    rows = sample.training_rows(spark, data_dir, seed=87).filter("NOT is_train")
    once = fitted.transform(rows).select(*rows.columns, F.col("zmode").alias("zmode_fitted"))
    out = loaded.transform(once).select("source", "id", "redshift", "zmode_fitted", F.col("zmode").alias("zmode_loaded"),
                                        F.lit(type(loaded).__name__).alias("loaded_as"))
    return out.withColumn("same", F.col("zmode_fitted") == F.col("zmode_loaded"))


def estimate_colorcell(spark: SparkSession, data_dir: str, width: float = 0.5,
                       output: str | None = None) -> DataFrame:
    """Redshift PDFs of clean objects from the labelled objects in cells of like colours.

    All labelled rows with a redshift are used. The model is saved as
    ``estimator_colorcell`` in ``output``, by default a new folder.
    """
    from photospark.ml.colorcell import register_colorcell
    register_colorcell()
    model = base.train(sample.training_rows(spark, data_dir), algorithm="colorcell", params={"width": width},
                       output=output or _fresh_dir(spark, "models"))
    out = model.transform(estimation.clean_objects(spark, data_dir))
    return base.with_pdf_metadata(out, model).select(*estimation.PDF_COLUMNS)


def custom_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the colour-cell estimator by name, train it and estimate the clean catalog."""
    from photospark.ml.colorcell import register_colorcell
    register_colorcell()
    rows = sample.training_rows(spark, data_dir).filter("is_train")
    model = base.train(rows, algorithm="colorcell")
    out = model.transform(estimation.clean_objects(spark, data_dir))
    return base.with_pdf_metadata(out, model).select(*estimation.PDF_COLUMNS)
