"""Random-forest PDFs from perturbed training copies (TPZ-style).

Training makes ``n_copies`` copies of the labelled rows, each magnitude
moved by its error times a Gaussian draw (seeded by the row's values, so
the copies do not depend on partitioning), and grows a small MLlib random
forest on each copy. The redshifts that fall in every leaf are counted per
redshift bin with one Spark aggregation per forest; these leaf histograms are
the model. They reach the driver as Arrow columns and are kept in the smallest
integer types that hold them. Estimation runs the forests in the JVM to get
each object's leaf in every tree, then one Arrow kernel adds up the broadcast
histograms of those leaves, smooths them and normalises the result.
"""

from __future__ import annotations

import math
import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photospark.functions.bands import BANDS
from photospark.functions.grid import DEFAULT_POINTS, even_grid
from photospark.ml import features as feat
from photospark.operators.features import split_flag
from photospark.ml.base import (PDF_OUTPUTS, PhotoZEstimator, PhotoZModel,
                                normalise_rows, register, rowdot)


def gaussian_draw(seed: int, copy: Column, band: str, cols: list[str]) -> Column:
    """A standard normal draw from the row's values (Box-Muller on two hashes)."""
    def uniform(k):
        h = F.xxhash64(F.lit(seed), copy, F.lit(band), F.lit(k), *[F.col(c) for c in cols])
        return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(1.0)) / F.lit(float((1 << 52) + 1))
    return F.sqrt(F.lit(-2.0) * F.log(uniform(1))) * F.cos(F.lit(2 * math.pi) * uniform(2))


def smoothing_matrix(grid: np.ndarray, rmsfactor: float, sigmafactor: float) -> np.ndarray:
    """Row j: a Gaussian of width rmsfactor*(1+z_j) around z_j, cut at sigmafactor widths."""
    sig = rmsfactor * (1.0 + grid)
    d = grid[None, :] - grid[:, None]
    k = np.exp(-0.5 * (d / sig[:, None]) ** 2)
    k[np.abs(d) > sigmafactor * sig[:, None]] = 0.0
    return k / k.sum(axis=1, keepdims=True)


class TPZModel(PhotoZModel):
    algorithm = "tpz"

    def __init__(self, params=None, state=None, forests=None):
        super().__init__(params, state)
        self.forests = forests or []

    def inputs(self):
        return ["_leaves"]

    def kernel(self, X):
        raise NotImplementedError

    def _leaf_kernel(self, spark: SparkSession):
        offsets = self.state["tree_offset"].astype(np.int64)
        smooth = self.state["smooth"]
        grid = np.asarray(self.state["grid"], dtype=float)
        nz = len(grid)
        tables = spark.sparkContext.broadcast({k: self.state[k] for k in ("indptr", "zbin", "count")})

        def run(leaves: np.ndarray) -> dict:
            indptr, zbin, count = (tables.value[k] for k in ("indptr", "zbin", "count"))
            n = leaves.shape[0]
            hist = np.zeros((n, nz))
            for t in range(leaves.shape[1]):
                key = offsets[t] + leaves[:, t].astype(np.int64)
                lo, hi = indptr[key].astype(np.int64), indptr[key + 1].astype(np.int64)
                lens = hi - lo
                rows = np.repeat(np.arange(n), lens)
                idx = np.repeat(lo - np.cumsum(lens) + lens, lens) + np.arange(lens.sum())
                np.add.at(hist, (rows, zbin[idx].astype(np.int64)), count[idx].astype(float))
            pdf = normalise_rows(rowdot(hist, smooth), grid)
            return {"zmode": grid[np.argmax(pdf, axis=1)], "yvals": pdf}
        return run

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = feat.assemble(feat.with_features(dataset, feat.detected), "_tpz_features")
        leaf_cols = []
        for c, forest in enumerate(self.forests):
            name = f"_leaf{c}"
            forest = forest.copy()
            forest.setFeaturesCol("_tpz_features").setLeafCol(name).setPredictionCol(f"_pred{c}")
            df = forest.transform(df).drop(f"_pred{c}")
            leaf_cols.append(vector_to_array(F.col(name)))
        df = df.withColumn("_leaves", F.concat(*leaf_cols))
        df = df.drop("_tpz_features", *[f"_leaf{c}" for c in range(len(self.forests))],
                     *feat.FEATURES)
        kernel = self._leaf_kernel(dataset.sparkSession)

        def wrapped(X):
            return kernel(X)

        out = map_array_batches(df, wrapped, "_leaves", PDF_OUTPUTS)
        return out.drop("_leaves")

    def save(self, path: str) -> None:
        super().save(path)
        for c, forest in enumerate(self.forests):
            forest.write().overwrite().save(os.path.join(path, f"forest_{c}"))

    @classmethod
    def from_saved(cls, spark: SparkSession, path: str, params: dict, state: dict) -> "TPZModel":
        n = int(state["n_forests"])
        forests = [RandomForestRegressionModel.load(os.path.join(path, f"forest_{c}")) for c in range(n)]
        return cls(params, state, forests)


def map_array_batches(df: DataFrame, kernel, column: str, outputs) -> DataFrame:
    """Like :func:`map_batches`, with one fixed-length array column as input."""
    from photospark.ml.base import _arrow_type, list_array
    from photospark.session import ship_package

    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + outputs)
    names = [f.name for f in outputs]
    types = {f.name: f.dataType for f in outputs}

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            arr = batch.column(column)
            width = len(arr[0]) if n else 0
            X = arr.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(n, width)
            parts = {k: [] for k in names}
            for lo in range(0, n, 1024):
                res = kernel(X[lo:lo + 1024])
                for k in names:
                    parts[k].append(res[k])
            cols = list(batch.columns)
            for k in names:
                val = np.concatenate(parts[k], axis=0)
                cols.append(list_array(val) if isinstance(types[k], T.ArrayType)
                            else pa.array(val, type=_arrow_type(types[k])))
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema(
                list(batch.schema) + [pa.field(k, _arrow_type(types[k])) for k in names]))

    return df.mapInArrow(run, schema)


class TPZEstimator(PhotoZEstimator):
    algorithm = "tpz"
    defaults = {"nzbins": DEFAULT_POINTS, "n_copies": 8, "n_trees": 5, "min_leaf": 5, "n_features": 3, "max_depth": 15,
                "seed": 8758, "rmsfactor": 0.02, "sigmafactor": 3.0, "threads": 8,
                # Of more labelled rows than this, a sample of about this size is used.
                "max_rows": None}
    model_class = TPZModel

    def _fit(self, dataset: DataFrame) -> TPZModel:
        p = self.params_
        grid = np.asarray(even_grid(self.params_["nzbins"]))
        mags = [f"mag_{b}" for b in BANDS]
        errs = [f"magerr_{b}" for b in BANDS]
        base_rows = dataset.select("redshift", *mags, *errs)
        key_cols = ["redshift", *mags, *errs]
        if p["max_rows"]:
            share = p["max_rows"] / max(base_rows.count(), 1)
            if share < 1:
                base_rows = base_rows.filter(split_flag(key_cols, share, p["seed"]))
        rows = base_rows.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), F.lit(p["n_copies"] - 1))))
        perturbed = {}
        for b in BANDS:
            draw = gaussian_draw(p["seed"], F.col("_copy"), b, key_cols)
            m, e = feat.detected(b), F.col(f"magerr_{b}")
            perturbed[f"_p_{b}"] = F.when(e.isNotNull() & ~F.isnan(e), m + e * draw).otherwise(m)
        rows = rows.withColumns(perturbed)
        rows = feat.assemble(feat.with_features(rows, mag=lambda b: F.col(f"_p_{b}")), "_tpz_features")
        rows = rows.select("_copy", "redshift", "_tpz_features").persist()
        def grow(c):
            part = rows.filter(F.col("_copy") == c)
            rf = RandomForestRegressor(
                featuresCol="_tpz_features", labelCol="redshift", numTrees=p["n_trees"],
                maxDepth=p["max_depth"], minInstancesPerNode=p["min_leaf"],
                featureSubsetStrategy=str(p["n_features"]), seed=p["seed"] + c, leafCol="_leaf",
                bootstrap=True)
            return rf.fit(part)

        # The forests are independent: their Spark jobs run side by side.
        with ThreadPoolExecutor(max_workers=int(p["threads"])) as pool:
            forests = list(pool.map(grow, range(p["n_copies"])))
        zbin = F.least(F.greatest(F.round(F.col("redshift") / F.lit(float(grid[1]))), F.lit(0.0)),
                       F.lit(float(len(grid) - 1))).cast("int").alias("zbin")
        # One forest after the other, so that the driver holds the rows of one beside the packed tables.
        tables = []
        for c, model in enumerate(forests):
            leaves = model.transform(rows.filter(F.col("_copy") == c)).select(
                zbin, F.posexplode(vector_to_array("_leaf")).alias("tree", "leaf"))
            counts = leaves.groupBy("tree", F.col("leaf").cast("int").alias("leaf"), "zbin").agg(
                F.count(F.lit(1)).alias("count"))
            tables.append(leaf_tables(counts.toArrow(), [tree.numNodes for tree in model.trees]))
        rows.unpersist()
        state = joined_tables(tables)
        state.update({"grid": grid, "smooth": smoothing_matrix(grid, p["rmsfactor"], p["sigmafactor"]),
                      "n_forests": len(forests)})
        return TPZModel(dict(p), state, forests)


def smallest(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 up in the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def leaf_tables(counts: pa.Table, sizes: list[int]) -> dict:
    """CSR tables of (leaf -> redshift bin counts) over the trees of a forest, which have ``sizes`` nodes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)  # leaf ids are below the node count
    tree, leaf, zbin, count = (counts.column(k).to_numpy() for k in ("tree", "leaf", "zbin", "count"))
    keys = offsets[tree] + leaf
    order = np.lexsort((zbin, keys))
    return {"tree_offset": offsets, "entries": np.bincount(keys, minlength=int(offsets[-1])),
            "zbin": smallest(zbin[order]), "count": smallest(count[order])}


def joined_tables(tables: list[dict]) -> dict:
    """The tables of all forests as one."""
    starts = np.cumsum([0] + [t["tree_offset"][-1] for t in tables])
    return {"tree_offset": np.concatenate([t["tree_offset"][:-1] + start for t, start in zip(tables, starts)]),
            "indptr": smallest(np.concatenate([[0], np.cumsum(np.concatenate([t["entries"] for t in tables]))])),
            "zbin": np.concatenate([t["zbin"] for t in tables]), "count": np.concatenate([t["count"] for t in tables])}


register("tpz", TPZEstimator, TPZModel)
