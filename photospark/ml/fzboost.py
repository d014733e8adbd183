"""Conditional density by cosine-basis regression with boosted trees (FlexZBoost-style).

On ``u = (z - zmin) / (zmax - zmin)`` the basis is ``phi_0 = 1`` and
``phi_j(u) = sqrt(2) cos(pi j u)``. The density of an object is
``sum_j E[phi_j(U) | x] phi_j(u)``; each expectation is a regression of
``phi_j(z_true)`` on the features, fitted here with an MLlib gradient-boosted
tree model (one per basis function after the constant, fitted concurrently
from a thread pool so that Spark schedules their jobs side by side).

The raw expansion is cleaned: negative density removed, bumps with less
than a threshold of probability removed, then sharpened by a power and
renormalised. The number of basis functions, the bump threshold and the
sharpening power are chosen on validation rows by the loss
``mean(int p^2) - 2 mean(p(z_true))``; each stage is one Arrow pass that
sums the loss of every candidate, so only candidate totals reach the driver.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photospark.functions.grid import DEFAULT_POINTS, even_grid
from photospark.ml import features as feat
from photospark.ml.base import (PDF_OUTPUTS, PhotoZEstimator, PhotoZModel,
                                list_array, normalise_rows, register, rowdot)
from photospark.ml.tpz import map_array_batches
from photospark.session import ship_package


def basis(u: np.ndarray, n: int) -> np.ndarray:
    """Cosine basis values at ``u`` (any shape) for j = 0 .. n-1, last axis j."""
    j = np.arange(n)
    out = np.sqrt(2.0) * np.cos(np.pi * j * u[..., None])
    out[..., 0] = 1.0
    return out


def trapezoid_weights(grid: np.ndarray) -> np.ndarray:
    d = np.diff(grid)
    w = np.zeros_like(grid)
    w[:-1] += d / 2
    w[1:] += d / 2
    return w


def densities(coef: np.ndarray, grid: np.ndarray, zmin: float, zmax: float, n_basis: int,
              bump: float, sharpen: float) -> np.ndarray:
    """Cleaned densities on the grid from predicted coefficients (rows)."""
    u = (grid - zmin) / (zmax - zmin)
    phi = basis(u, n_basis)                       # (grid, n)
    p = np.clip(rowdot(coef[:, :n_basis], phi.T), 0.0, None)
    p = normalise_rows(p, grid)
    if bump > 0:
        w = trapezoid_weights(grid)
        pos = p > 0
        starts = pos & ~np.concatenate([np.zeros((len(p), 1), bool), pos[:, :-1]], axis=1)
        seg = np.cumsum(starts, axis=1) * pos
        area = np.zeros((len(p), seg.max() + 1 if seg.size else 1))
        rows = np.repeat(np.arange(len(p)), p.shape[1])
        np.add.at(area, (rows, seg.reshape(-1)), (p * w[None, :]).reshape(-1))
        small = area[np.arange(len(p))[:, None], seg] < bump
        p = np.where(pos & small, 0.0, p)
        p = normalise_rows(p, grid)
    if sharpen != 1.0:
        p = normalise_rows(np.power(p, sharpen), grid)
    return p


def loss_terms(p: np.ndarray, grid: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Per row: int p^2 - 2 p(z_true)."""
    w = trapezoid_weights(grid)
    sq = (p * p * w[None, :]).sum(axis=1)
    low = np.clip(np.searchsorted(grid, z, side="right") - 1, 0, len(grid) - 2)
    part = np.clip((z - grid[low]) / (grid[low + 1] - grid[low]), 0.0, 1.0)
    rows = np.arange(len(p))
    at = (1.0 - part) * p[rows, low] + part * p[rows, low + 1]
    return sq - 2.0 * at


def coefficient_columns(models, df: DataFrame, features_col: str) -> DataFrame:
    """Predicted coefficients of every basis function after the constant, as one array."""
    cols = []
    for j, m in enumerate(models, start=1):
        m = m.copy()
        m.setFeaturesCol(features_col).setPredictionCol(f"_b{j}")
        df = m.transform(df)
        cols.append(f"_b{j}")
    return df.withColumn("_coef", F.array(F.lit(1.0), *[F.col(c) for c in cols])).drop(*cols)


class FZBoostModel(PhotoZModel):
    algorithm = "fzboost"

    def __init__(self, params=None, state=None, models=None):
        super().__init__(params, state)
        self.models = models or []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.state
        df = feat.assemble(feat.with_features(dataset), "_fz_features")
        df = coefficient_columns(self.models, df, "_fz_features").drop("_fz_features", *feat.FEATURES)
        grid = np.asarray(s["grid"], dtype=float)
        args = (float(s["zmin"]), float(s["zmax"]), int(s["n_basis"]), float(s["bump"]), float(s["sharpen"]))

        def kernel(coef):
            p = densities(coef, grid, *args)
            return {"zmode": grid[np.argmax(p, axis=1)], "yvals": p}

        return map_array_batches(df, kernel, "_coef", PDF_OUTPUTS).drop("_coef")

    def save(self, path: str) -> None:
        super().save(path)
        for j, m in enumerate(self.models, start=1):
            m.write().overwrite().save(os.path.join(path, f"coef_{j}"))

    @classmethod
    def from_saved(cls, spark: SparkSession, path: str, params: dict, state: dict) -> "FZBoostModel":
        n = int(state["n_models"])
        models = [GBTRegressionModel.load(os.path.join(path, f"coef_{j}")) for j in range(1, n + 1)]
        return cls(params, state, models)


def _stage_losses(df: DataFrame, grid, zmin, zmax, candidates) -> np.ndarray:
    """Summed validation loss of each (n_basis, bump, sharpen) candidate."""
    ship_package(df.sparkSession)
    cands = [tuple(c) for c in candidates]

    def run(batches):
        acc = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            n = batch.num_rows
            arr = batch.column("_coef")
            coef = arr.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(n, -1)
            z = batch.column("redshift").to_numpy(zero_copy_only=False).astype(float)
            tot = np.array([loss_terms(densities(coef, grid, zmin, zmax, nb, bu, sh), grid, z).sum()
                            for nb, bu, sh in cands] + [n])
            acc = tot if acc is None else acc + tot
        if acc is not None:
            yield pa.RecordBatch.from_arrays([list_array(acc[None, :])], names=["s"])

    schema = T.StructType([T.StructField("s", T.ArrayType(T.DoubleType()))])
    part = df.select("_coef", "redshift").mapInArrow(run, schema)
    row = part.agg(Summarizer.sum(array_to_vector("s")).alias("t")).first()
    tot = row["t"].toArray()
    return tot[:-1] / max(tot[-1], 1.0)


class FZBoostEstimator(PhotoZEstimator):
    algorithm = "fzboost"
    defaults = {"nzbins": DEFAULT_POINTS, "n_basis": 35, "zmin": 0.0, "zmax": 3.0, "max_depth": 8, "max_iter": 10,
                "step_size": 0.4, "seed": 1138, "retrain_full": True,
                "bump_min": 0.02, "bump_max": 0.35, "n_bump": 20,
                "sharpen_min": 0.7, "sharpen_max": 2.1, "n_sharpen": 15,
                "basis_candidates": [5, 10, 15, 20, 25, 30, 35], "threads": 16}
    model_class = FZBoostModel

    def _fit_models(self, rows: DataFrame, n_basis: int):
        p = self.params_
        u = (F.col("redshift") - F.lit(p["zmin"])) / F.lit(p["zmax"] - p["zmin"])

        def fit(j):
            label = F.sqrt(F.lit(2.0)) * F.cos(F.lit(np.pi * j) * u)
            data = rows.withColumn("_label", label)
            gbt = GBTRegressor(featuresCol="_fz_features", labelCol="_label", maxDepth=p["max_depth"],
                               maxIter=p["max_iter"], stepSize=p["step_size"], seed=p["seed"] + j)
            return gbt.fit(data)

        with ThreadPoolExecutor(max_workers=int(p["threads"])) as pool:
            return list(pool.map(fit, range(1, n_basis)))

    def _fit(self, dataset: DataFrame) -> FZBoostModel:
        p = self.params_
        grid = np.asarray(even_grid(self.params_["nzbins"]))
        rows = feat.one_task_per_core(feat.assemble(feat.with_features(dataset), "_fz_features").select(
            "_fz_features", F.col("redshift").cast("double"), "is_train")).persist()
        train = rows.filter("is_train")
        models = self._fit_models(train, int(p["n_basis"]))
        val = coefficient_columns(models, rows.filter("NOT is_train"), "_fz_features").persist()
        zmin, zmax = float(p["zmin"]), float(p["zmax"])
        nbs = [int(n) for n in p["basis_candidates"] if n <= p["n_basis"]] or [int(p["n_basis"])]
        losses = _stage_losses(val, grid, zmin, zmax, [(n, 0.0, 1.0) for n in nbs])
        nb = nbs[int(np.argmin(losses))]
        bumps = np.linspace(p["bump_min"], p["bump_max"], int(p["n_bump"]))
        losses = _stage_losses(val, grid, zmin, zmax, [(nb, b, 1.0) for b in bumps])
        bump = float(bumps[int(np.argmin(losses))])
        sharps = np.linspace(p["sharpen_min"], p["sharpen_max"], int(p["n_sharpen"]))
        losses = _stage_losses(val, grid, zmin, zmax, [(nb, bump, s) for s in sharps])
        sharpen = float(sharps[int(np.argmin(losses))])
        val.unpersist()
        # Later basis functions are not used, so they are neither fitted again nor kept.
        models = self._fit_models(rows, nb) if p["retrain_full"] else models[:nb - 1]
        rows.unpersist()
        state = {"grid": grid, "zmin": zmin, "zmax": zmax, "n_basis": nb, "bump": bump,
                 "sharpen": sharpen, "n_models": len(models)}
        return FZBoostModel(dict(p), state, models)


register("fzboost", FZBoostEstimator, FZBoostModel)
