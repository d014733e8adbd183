"""Sparse Gaussian-process regression with input-dependent noise (GPz-style).

The model is a linear combination of radial basis functions placed by
k-means on decorrelated (PCA-whitened) features, each basis with its own
full covariance taken from its cluster. An unknown colour takes the mean of
the training rows, and a marker column of its own corrects for it. The noise variance is itself modelled,
on the log scale, with the same basis and the log magnitude errors. Fitting alternates two weighted
least-squares solves (basis weights, then log-noise weights); every
iteration needs only the sums ``Phi' W Phi``, ``Phi' W z``, ``Phi' Phi`` and
``Phi' t``, which each task computes for its rows in one Arrow pass and
Spark adds up with ``Summarizer``. Only these (basis x basis) matrices reach
the driver. Optional per-object sample weights scale every sum.

From there, centres, shapes and both sets of weights are learned together by
gradient steps on the likelihood, with the gradients summed in tasks. A fifth of
the rows is held back: the steps end when these rows are no longer predicted
better, and the variances are scaled so that the right share of them lies within
one standard deviation.

An object's estimate is Gaussian: mean ``phi(x) w`` and variance
``phi(x) S phi(x)' + exp(phi(x) v)`` (model plus noise variance).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photospark.functions.grid import DEFAULT_POINTS, even_grid
from photospark.ml import features as feat
from photospark.ml.base import SUB_BATCH, PhotoZEstimator, PhotoZModel, list_array, register, rowdot
from photospark.session import ship_package

#: Minus the mean of log(chi-square with one degree of freedom): log 2 + Euler's gamma.
LOG_CHI2_BIAS = math.log(2.0) + 0.5772156649015329

#: Joint learning takes no row for more precise than this (a standard deviation of 0.018).
LEAST_LOG_VARIANCE = -8.0
#: Squared distance, in variances, beyond which a row counts as an outlier and pulls no more.
OUTLIER = 25.0

GPZ_OUTPUTS = [T.StructField("z_mean", T.DoubleType()), T.StructField("z_std", T.DoubleType()),
               T.StructField("zmode", T.DoubleType()),
               T.StructField("yvals", T.ArrayType(T.DoubleType()))]


ERRORS = [f"magerr_{b}" for b in "ugrizy"]
#: Error used for a band without one (the usual replacement for bad errors).
MISSING_ERROR = 0.1


def small_batches(batches):
    """The rows of all batches in pieces of at most :data:`SUB_BATCH`, which bounds the arrays made from them."""
    for batch in batches:
        for start in range(0, batch.num_rows, SUB_BATCH):
            yield batch.slice(start, SUB_BATCH)


def shapes(X: np.ndarray, s: dict, centers: np.ndarray, factors: np.ndarray, dot=np.matmul) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whitened features, their distances from the centres in each basis function's own units, and the basis values.

    One matrix product with all ``factors`` side by side gives the distances.
    """
    X = X[:, :len(feat.FEATURES)]
    xw = dot(np.where(np.isnan(X), 0.0, X - s["mu"]), s["white"])
    k, nf = centers.shape
    u = dot(xw, factors.transpose(1, 0, 2).reshape(nf, k * nf)).reshape(-1, k, nf) - np.einsum("mi,mij->mj", centers, factors)
    return xw, u, np.exp(-0.5 * np.clip(np.einsum("bmj,bmj->bm", u, u), 0, 700))


def design(X: np.ndarray, s: dict, dot=rowdot) -> np.ndarray:
    """A constant column, the basis values and a marker for each unknown colour, for raw feature rows."""
    lam, vec = np.linalg.eigh(s["prec"])
    phi = shapes(X, s, s["centers"], vec * np.sqrt(np.clip(lam, 0, None))[:, None, :], dot)[2]
    return np.concatenate([np.ones((len(X), 1)), phi, np.isnan(X[:, 1:len(feat.FEATURES)])], axis=1)


def noise_design(X: np.ndarray, phi: np.ndarray, s: dict) -> np.ndarray:
    """Inputs of the log-noise model: the basis, plus the log magnitude errors when used."""
    if not s.get("log_errors"):
        return phi
    err = X[:, len(feat.FEATURES):]
    err = np.where(np.isfinite(err) & (err > 0), err, MISSING_ERROR)
    return np.concatenate([phi, np.log(err)], axis=1)


class GPzModel(PhotoZModel):
    algorithm = "gpz"
    pdf_name = "norm"

    def inputs(self):
        return list(feat.FEATURES) + (ERRORS if self.state.get("log_errors") else [])

    def outputs(self):
        return GPZ_OUTPUTS

    def kernel(self, X):
        s = self.state
        phi = design(X, s)
        mean = rowdot(phi, s["w"]) + s["z_offset"]
        var_model = np.einsum("bi,bi->b", rowdot(phi, s["S"]), phi)
        var_noise = np.exp(np.clip(rowdot(noise_design(X, phi, s), s["v"]), s.get("least_log_variance", -50.0), 50))
        std = np.sqrt(np.clip(var_model, 0, None) + var_noise)
        grid = self.grid()
        u = (grid[None, :] - mean[:, None]) / std[:, None]
        pdf = np.exp(-0.5 * u * u) / (std[:, None] * math.sqrt(2 * math.pi))
        return {"z_mean": mean, "z_std": std, "zmode": grid[np.argmax(pdf, axis=1)], "yvals": pdf}

    def _transform(self, dataset):
        out = super()._transform(feat.with_features(dataset, missing=None))
        return out.drop(*feat.FEATURES)


def _partial_sums(state: dict, m: int):
    """Arrow task function: per-task sums for both least-squares solves."""
    def run(batches):
        acc = None
        for batch in small_batches(batches):
            cols = list(feat.FEATURES) + (ERRORS if state.get("log_errors") else [])
            X = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float)
                                 for c in cols])
            z = batch.column("redshift").to_numpy(zero_copy_only=False).astype(float) - state["z_offset"]
            sw = batch.column("_weight").to_numpy(zero_copy_only=False).astype(float)
            phi = design(X, state, np.matmul)
            nphi = noise_design(X, phi, state)
            wgt = np.exp(-np.clip(nphi @ state["v"], -50, 50)) * sw
            r = z - phi @ state["w"]
            # The fit bends towards each training row by its leverage, which shrinks the residual.
            leverage = np.clip(wgt * np.einsum("bi,bi->b", phi @ state["S"], phi), 0.0, 0.95)
            # E[log r^2] = log(var) - 1.2704 for Gaussian residuals; undo that bias.
            t = np.log(r * r / (1.0 - leverage) + 1e-8) + LOG_CHI2_BIAS
            parts = [(phi * wgt[:, None]).T @ phi, (phi * wgt[:, None]).T @ z,
                     (nphi * sw[:, None]).T @ nphi, (nphi * sw[:, None]).T @ t,
                     np.array([sw.sum(), float((r * r * wgt).sum())])]
            flat = np.concatenate([p.reshape(-1) for p in parts])
            acc = flat if acc is None else acc + flat
        if acc is not None:
            yield pa.RecordBatch.from_arrays([list_array(acc[None, :])], names=["s"])
    return run


def _gradients(state: dict, params: list[np.ndarray]):
    """Arrow task function: gradients of minus the log-likelihood by ``params``, its sum, and that of the held-back rows."""
    centers, factors, w, v = params
    k = len(centers)

    def run(batches):
        total = None
        for batch in small_batches(batches):
            cols = list(feat.FEATURES) + (ERRORS if state.get("log_errors") else [])
            X = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in cols])
            z = batch.column("redshift").to_numpy(zero_copy_only=False).astype(float) - state["z_offset"]
            weight = batch.column("_weight").to_numpy(zero_copy_only=False).astype(float)
            held = batch.column("_held").to_numpy(zero_copy_only=False)
            learned = np.where(held, 0.0, weight)
            xw, u, phi = shapes(X, state, centers, factors)
            full = np.concatenate([np.ones((len(X), 1)), phi, np.isnan(X[:, 1:len(feat.FEATURES)])], axis=1)
            noise = noise_design(X, full, state)
            r, log_var = z - full @ w, np.clip(noise @ v, LEAST_LOG_VARIANCE, 50)
            miss = r * r * np.exp(-log_var)
            near, miss = miss < OUTLIER, np.minimum(miss, OUTLIER)
            by_mean = np.where(near, -r * np.exp(-log_var), 0.0) * learned
            by_log_var = 0.5 * (1 - np.where(near, miss, 0.0)) * learned
            by_phi = (by_mean[:, None] * w[None, 1:1 + k] + by_log_var[:, None] * v[None, 1:1 + k]) * phi
            loss = 0.5 * (log_var + miss) * weight
            pulls = by_phi[:, :, None] * u
            pull = pulls.sum(axis=0)
            by_factors = (xw.T @ pulls.reshape(len(X), -1)).reshape(-1, *pull.shape).transpose(1, 0, 2)
            parts = [np.einsum("kj,kij->ki", pull, factors), centers[:, :, None] * pull[:, None, :] - by_factors,
                     full.T @ by_mean, noise.T @ by_log_var,
                     np.array([learned.sum(), loss[held].sum(), weight[held].sum()])]
            flat = np.concatenate([part.reshape(-1) for part in parts])
            total = flat if total is None else total + flat
        if total is not None:
            yield pa.RecordBatch.from_arrays([list_array(total[None, :])], names=["s"])
    return run


def learn_jointly(rows: DataFrame, state: dict, steps: int, rate: float = 0.02, pull: float = 0.1, patience: int = 50) -> int:
    """Improve centres, shapes and weights of ``state`` together; returns the number of steps kept.

    ``rate`` is the size of a step of the basis; weights take a tenth of it.
    ``pull`` draws all towards their start, so that few rows change them little. The steps end after ``patience`` ones without a gain on the
    held-back rows, and the best ones count.
    """
    nf = len(feat.FEATURES)
    factors = np.stack([np.linalg.cholesky(prec + 1e-9 * np.eye(nf)) for prec in state["prec"]])
    start = [state["centers"], factors, state["w"], state["v"]]
    params, best, least, kept = [x.copy() for x in start], start, math.inf, 0
    mean, square = [np.zeros_like(x) for x in start], [np.zeros_like(x) for x in start]
    schema = T.StructType([T.StructField("s", T.ArrayType(T.DoubleType()))])
    for step in range(steps):
        sums = rows.mapInArrow(_gradients(state, params), schema).agg(
            Summarizer.sum(array_to_vector("s")).alias("t")).first()["t"].toArray()
        n, loss, n_held = sums[-3:]
        if not n_held or not n:
            break
        if loss / n_held < least:
            least, best, kept = loss / n_held, [x.copy() for x in params], step
        elif step - kept >= patience:
            break
        at = 0
        for i, x in enumerate(params):
            grad = sums[at:at + x.size].reshape(x.shape) / n + pull * (1.0 if i < 2 else 0.1) * (x - start[i])
            at += x.size
            mean[i] = 0.9 * mean[i] + 0.1 * grad
            square[i] = 0.99 * square[i] + 0.01 * grad * grad
            size = np.sqrt(square[i] / (1 - 0.99 ** (step + 1))) + 1e-8
            params[i] = x - rate * (1.0 if i < 2 else 0.1) * mean[i] / (1 - 0.9 ** (step + 1)) / size
    centers, factors, w, v = best
    state.update({"centers": centers, "prec": factors @ factors.transpose(0, 2, 1), "w": w, "v": v,
                  "least_log_variance": LEAST_LOG_VARIANCE})
    return kept


def _products(cols) -> list:
    """Mean products of all pairs of columns, as ``p<i>_<j>``."""
    return [F.avg(a * b).alias(f"p{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]


def _square(row, n: int) -> np.ndarray:
    """The symmetric matrix of the products in ``row``."""
    return np.array([[row[f"p{min(i, j)}_{max(i, j)}"] for j in range(n)] for i in range(n)], dtype=float)


class GPzEstimator(PhotoZEstimator):
    algorithm = "gpz"
    defaults = {"nzbins": DEFAULT_POINTS, "n_basis": 50, "max_iter": 200, "tol": 1e-3, "seed": 87,
                "ridge": 1e-3, "noise_ridge": 1e-2, "width": 1.0, "log_errors": True,
                "weight_col": None, "joint": True}
    model_class = GPzModel

    def _fit(self, dataset: DataFrame) -> GPzModel:
        p = self.params_
        ship_package(dataset.sparkSession)
        errs = ERRORS if p["log_errors"] else []
        weight = (F.col(p["weight_col"]).cast("double") if p["weight_col"] else F.lit(1.0)).alias("_weight")
        rows = feat.with_features(dataset, missing=None).select(*feat.FEATURES, *errs, F.col("redshift").cast("double"),
                                                  weight)
        # Copies of a row are held back together.
        rows = rows.withColumn("_held", (F.pmod(F.xxhash64(*feat.FEATURES, "redshift"), F.lit(5)) == 0) & F.lit(bool(p["joint"])))
        rows = rows.persist()
        nf = len(feat.FEATURES)
        r = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("redshift").alias("zbar"),
                     *[F.avg(c).alias(c) for c in feat.FEATURES]).first()
        n = r["n"]
        mu = np.array([r[c] or 0.0 for c in feat.FEATURES], dtype=float)
        centred = [F.coalesce(F.col(c) - F.lit(float(m)), F.lit(0.0)) for c, m in zip(feat.FEATURES, mu)]
        cov = _square(rows.agg(*_products(centred)).first(), nf)
        lam, vec = np.linalg.eigh(cov + 1e-9 * np.eye(nf))
        white = vec / np.sqrt(np.clip(lam, 1e-9, None))[None, :]
        # Basis centres: k-means on whitened features.
        wcols = [sum(c * float(white[i, k]) for i, c in enumerate(centred)) for k in range(nf)]
        wdf = rows.select(F.array(*wcols).alias("x")).withColumn("xw", array_to_vector("x"))
        k = int(max(2, min(p["n_basis"], n // 10)))
        km = KMeans(k=k, seed=p["seed"], featuresCol="xw", predictionCol="cluster", maxIter=30).fit(wdf)
        centers = np.array(km.clusterCenters())
        # Per-cluster covariance gives each basis its own shape.
        places = [F.get("x", i) for i in range(nf)]
        stats = (km.transform(wdf).groupBy("cluster").agg(
            F.count(F.lit(1)).alias("cnt"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(places)],
            *_products(places)).collect())
        prec = np.stack([np.eye(nf) for _ in range(k)])
        for s in stats:
            mean = np.array([s[f"m{i}"] for i in range(nf)])
            # Small clusters say little about their shape: one round unit counts as nf more rows.
            shape = (s["cnt"] * (_square(s, nf) - np.outer(mean, mean)) + nf * np.eye(nf)) / (s["cnt"] + nf)
            lam, vec = np.linalg.eigh(shape)
            prec[s["cluster"]] = (vec / (np.clip(lam, 0.05, None) * p["width"] ** 2 * 4.0)) @ vec.T
        m = k + nf
        mn = m + (len(ERRORS) if p["log_errors"] else 0)
        state = {"mu": mu, "white": white, "centers": centers, "prec": prec, "z_offset": r["zbar"],
                 "w": np.zeros(m), "v": np.zeros(mn), "S": np.zeros((m, m)),
                 "log_errors": bool(p["log_errors"])}
        zvar = rows.agg(F.var_pop("redshift")).first()[0] or 1.0
        state["v"][0] = math.log(max(zvar, 1e-6))
        # Few files, or many, would leave the steps to few tasks, or to many small ones.
        tasks = min(rows.sparkSession.sparkContext.defaultParallelism, n // (2 * SUB_BATCH))
        if tasks > 1:
            unspread, rows = rows, rows.repartition(tasks).persist()
            rows.count()
            unspread.unpersist()
        learned = rows.withColumn("_weight", F.when(F.col("_held"), 0.0).otherwise(F.col("_weight")))
        schema = T.StructType([T.StructField("s", T.ArrayType(T.DoubleType()))])
        last = float("inf")
        for it in range(int(p["max_iter"])):
            part = learned.mapInArrow(_partial_sums(state, m), schema)
            tot = part.agg(Summarizer.sum(array_to_vector("s")).alias("t")).first()["t"].toArray()
            o = 0
            A = tot[o:o + m * m].reshape(m, m); o += m * m
            b = tot[o:o + m]; o += m
            P = tot[o:o + mn * mn].reshape(mn, mn); o += mn * mn
            t = tot[o:o + mn]; o += mn
            objective = tot[o + 1] / max(tot[o], 1.0)
            A = A + p["ridge"] * np.eye(m)
            w_new = np.linalg.solve(A, b)
            S_new = np.linalg.inv(A)
            v_fit = np.linalg.solve(P + p["noise_ridge"] * np.eye(mn), t) if it > 0 else state["v"]
            # Damped update of the log-noise weights keeps the alternation stable.
            v_new = 0.5 * state["v"] + 0.5 * v_fit
            # Converged when the mean weighted squared residual stops moving.
            change = abs(objective - last) / max(abs(objective), 1e-12)
            last = objective
            state.update({"w": w_new, "S": S_new, "v": v_new})
            if it > 2 and change < p["tol"]:
                break
        state["grid"] = np.asarray(even_grid(self.params_["nzbins"]))
        state["iterations"] = it + 1
        if p["joint"]:
            state["iterations"] += learn_jointly(rows, state, int(p["max_iter"]) - it - 1)
            sums = learned.mapInArrow(_partial_sums(state, m), schema).agg(
                Summarizer.sum(array_to_vector("s")).alias("t")).first()["t"].toArray()
            state["S"] = np.linalg.inv(sums[:m * m].reshape(m, m) + p["ridge"] * np.eye(m))
            self._scale_variance(rows.where("_held"), state)
        rows.unpersist()
        return GPzModel(dict(p), state)

    def _scale_variance(self, held: DataFrame, state: dict) -> None:
        """Scale both variances so that 68.27 % of the held-back rows lie within one standard deviation.

        Few rows say little about this share, so they change the scale less.
        """
        model = GPzModel(dict(self.params_), state)
        columns = model.inputs()

        def run(batches):
            for batch in small_batches(batches):
                out = model.kernel(np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns]))
                z = batch.column("redshift").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array(np.abs(z - out["z_mean"]) / out["z_std"])], names=["off"])
        n, off = held.mapInArrow(run, "off double").agg(F.count("off"), F.percentile_approx("off", 0.6827, 100_000)).first()
        if n and off > 0:
            log_scale = 2 * math.log(off) * n / (n + 50)
            state["S"] = state["S"] * math.exp(log_scale)
            state["v"] = state["v"] + log_scale * (np.arange(len(state["v"])) == 0)


register("gpz", GPzEstimator, GPzModel)
