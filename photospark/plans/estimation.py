"""Redshift estimation jobs: template fits, trained estimators, stacking.

Estimation input is the clean catalog (one row per clean_catalog row,
copies kept). Per-object work runs in NumPy kernels over Arrow batches; the
survey redshift distribution is stacked inside the same batches, so the
per-object PDFs never need to be stored or shuffled to get N(z).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photospark.functions.bands import BANDS
from photospark.ml import base, templates
from photospark.plans import catalog, sample
from photospark.session import ship_package
from photospark.sources.tables import read_table

PDF_COLUMNS = ["source", "output_name", "objectId", "zmode", "yvals"]

#: Models fitted in this process, so that a training job and the estimation jobs
#: after it share one fit. The key holds the training files with their sizes and
#: times: a changed sample gives a new model.
_FITTED: dict = {}


def save_model(spark: SparkSession, model: base.PhotoZModel, models_dir: str | None = None) -> str:
    """Save ``model`` as ``estimator_<algorithm>`` in ``models_dir``.

    Without a folder, a new one under the shared checkpoint folder is used.
    Returns the model's path.
    """
    import os
    import uuid

    from photospark.session import checkpoint_dir
    folder = models_dir or os.path.join(checkpoint_dir(spark), f"models-{uuid.uuid4().hex[:12]}")
    path = base.model_path(folder, model.algorithm)
    model.save(path)
    return path


def _memo(key, fit):
    if key not in _FITTED:
        _FITTED[key] = fit()
    return _FITTED[key]


def _key(spark: SparkSession, algorithm: str, data_dir: str, params: dict | None):
    hadoop = spark._jsc.hadoopConfiguration()
    files = []
    for table in ("spec_sample", "sed_templates"):
        for name in sorted(read_table(spark, data_dir, table).inputFiles()):
            path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
            status = path.getFileSystem(hadoop).getFileStatus(path)
            files.append((name, status.getLen(), status.getModificationTime()))
    return (algorithm, tuple(files), repr(sorted((params or {}).items())))


def clean_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalog rows with their chunk names, the input of every estimator."""
    return catalog.clean_catalog(spark, data_dir)


def clean_unchunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalog rows for jobs that do not report chunk names."""
    return catalog.clean_rows(spark, data_dir)


def _sed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sed_templates")


def template_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-prior galaxy-template fit of every clean object."""
    model = templates.template_fit_model(_sed(spark, data_dir))
    return base.with_pdf_metadata(model.transform(clean_objects(spark, data_dir)), model).select(*PDF_COLUMNS)


def lephare_best_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best galaxy, quasar and star fits of every clean object."""
    model = templates.lephare_model(_sed(spark, data_dir), summary_only=True)
    out = model.transform(clean_unchunked(spark, data_dir))
    return out.select("source", "objectId", "Z_BEST", "CHI_BEST", "ZQ_BEST", "CHI_QSO",
                      "MOD_STAR", "CHI_STAR")


def _stack_kernel(model: base.PhotoZModel):
    inputs = model.inputs()

    def run(batches):
        total, n = None, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float)
                                 for c in inputs])
            for lo in range(0, len(X), base.SUB_BATCH):
                pdf = model.kernel(X[lo:lo + base.SUB_BATCH])["yvals"]
                s = pdf.sum(axis=0)
                total = s if total is None else total + s
                n += len(pdf)
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [base.list_array(np.append(total, float(n))[None, :])], names=["stack"])
    return run


def stacked_distribution(model: base.PhotoZModel, objects: DataFrame) -> DataFrame:
    """N(z) of ``objects`` under ``model``: (z_idx, z, n_objects, density).

    Each task sums the PDFs of its batches and emits one partial stack, with the
    number of objects as its last element. The partials are added by position.
    """
    grid = model.grid()
    ship_package(objects.sparkSession)
    partials = objects.select(*model.inputs()).mapInArrow(_stack_kernel(model), "stack array<double>")
    sums = partials.select(F.posexplode("stack").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
    total = sums.agg(F.map_from_entries(F.collect_list(F.struct("i", "v"))).alias("total"))
    points = F.posexplode(F.array(*[F.lit(float(z)) for z in grid])).alias("z_idx", "z")

    def at(i):
        return F.coalesce(F.try_element_at("total", i), F.lit(0.0))
    return total.select(points, "total").select(
        F.col("z_idx").cast("long"), "z", at(F.lit(len(grid))).cast("long").alias("n_objects"),
        at(F.col("z_idx")).alias("density"))


def redshift_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey N(z): clean, template-fit and stack in one pass."""
    model = templates.template_fit_model(_sed(spark, data_dir))
    return stacked_distribution(model, clean_unchunked(spark, data_dir))


# --- trained estimators -------------------------------------------------------------

def _training(spark: SparkSession, data_dir: str, seed: int = 1138, trainfrac: float = 0.75) -> DataFrame:
    return sample.training_rows(spark, data_dir, trainfrac=trainfrac, seed=seed)


def fit_bpz(spark: SparkSession, data_dir: str, params: dict | None = None) -> base.PhotoZModel:
    def fit():
        rows = _training(spark, data_dir).filter("is_train")
        return templates.BPZEstimator(templates=_sed(spark, data_dir), params=params).fit(rows)
    return _memo(_key(spark, "bpz", data_dir, params), fit)


def fit_lephare(spark: SparkSession, data_dir: str, params: dict | None = None) -> base.PhotoZModel:
    def fit():
        rows = _training(spark, data_dir)
        return templates.LephareEstimator(templates=_sed(spark, data_dir), params=params).fit(rows)
    return _memo(_key(spark, "lephare", data_dir, params), fit)


def estimate_bpz(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Template likelihood times the fitted prior for every clean object."""
    model = fit_bpz(spark, data_dir)
    save_model(spark, model, models_dir)
    return base.with_pdf_metadata(model.transform(clean_objects(spark, data_dir)), model).select(*PDF_COLUMNS)


def estimate_lephare(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Calibrated galaxy/quasar/star fits and a galaxy PDF for every clean object."""
    model = fit_lephare(spark, data_dir)
    save_model(spark, model, models_dir)
    out = base.with_pdf_metadata(model.transform(clean_unchunked(spark, data_dir)), model)
    return out.select("source", "objectId", "Z_BEST", "CHI_BEST", "ZQ_BEST", "CHI_QSO",
                      "MOD_STAR", "CHI_STAR", "zmode", "yvals")


def model_summary(model: base.PhotoZModel) -> DataFrame:
    """A trained model's scalar state and array shapes as rows (name, value)."""
    spark = SparkSession.getActiveSession()
    rows = [("algorithm", model.algorithm)]
    rows += [(f"param.{k}", str(v)) for k, v in sorted(model.params_.items())]
    for k, v in sorted(model.state.items()):
        if isinstance(v, np.ndarray):
            shown = np.array2string(v.reshape(-1)[:12], precision=6) if v.size <= 12 else f"array{list(v.shape)}"
            rows.append((k, shown))
        else:
            rows.append((k, str(v)))
    return spark.createDataFrame(rows, "name string, value string")


def train_bpz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted prior parameters of the BPZ-style estimator."""
    return model_summary(fit_bpz(spark, data_dir))


def train_lephare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-band zero-point offsets fitted on the labelled sample."""
    model = fit_lephare(spark, data_dir)
    offs = model.state["offsets"]
    return spark.createDataFrame([(b, float(o)) for b, o in zip(BANDS, offs)], "band string, offset double")


def _clean_output(model: base.PhotoZModel, spark: SparkSession, data_dir: str) -> DataFrame:
    out = model.transform(clean_objects(spark, data_dir))
    return base.with_pdf_metadata(out, model)


def fit_tpz(spark: SparkSession, data_dir: str, params: dict | None = None) -> base.PhotoZModel:
    from photospark.ml import tpz

    def fit():
        rows = _training(spark, data_dir).filter("is_train")
        return tpz.TPZEstimator(params=params).fit(rows)
    return _memo(_key(spark, "tpz", data_dir, params), fit)


def estimate_tpz(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Forest-leaf PDFs of every clean object."""
    model = fit_tpz(spark, data_dir)
    save_model(spark, model, models_dir)
    return _clean_output(model, spark, data_dir).select(*PDF_COLUMNS)


def train_tpz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf-histogram size and parameters of the fitted forests."""
    return model_summary(fit_tpz(spark, data_dir))


def fit_gpz(spark: SparkSession, data_dir: str, params: dict | None = None) -> base.PhotoZModel:
    from photospark.ml import gpz

    def fit():
        rows = _training(spark, data_dir, seed=87).filter("is_train")
        return gpz.GPzEstimator(params=params).fit(rows)
    return _memo(_key(spark, "gpz", data_dir, params), fit)


def estimate_gpz(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Gaussian redshift estimates (mean, width, gridded density) of every clean object."""
    model = fit_gpz(spark, data_dir)
    save_model(spark, model, models_dir)
    out = _clean_output(model, spark, data_dir)
    return out.select("source", "output_name", "objectId", "z_mean", "z_std", "zmode", "yvals")


def train_gpz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basis size, iterations and parameters of the fitted sparse GP."""
    return model_summary(fit_gpz(spark, data_dir))


def fit_fzboost(spark: SparkSession, data_dir: str, params: dict | None = None) -> base.PhotoZModel:
    from photospark.ml import fzboost

    def fit():
        rows = _training(spark, data_dir, seed=1138)
        return fzboost.FZBoostEstimator(params=params).fit(rows)
    return _memo(_key(spark, "fzboost", data_dir, params), fit)


def estimate_fzboost(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Cosine-basis conditional densities of every clean object."""
    model = fit_fzboost(spark, data_dir)
    save_model(spark, model, models_dir)
    return _clean_output(model, spark, data_dir).select(*PDF_COLUMNS)


def train_fzboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen basis size, bump threshold and sharpening of the fitted model."""
    return model_summary(fit_fzboost(spark, data_dir))
