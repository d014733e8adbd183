"""Estimator framework: parameters, batch kernels, persistence, registry.

Every algorithm is a ``pyspark.ml`` :class:`~pyspark.ml.Estimator` whose
``fit`` aggregates over the distributed training table and returns a
:class:`PhotoZModel`; the model's ``transform`` maps Arrow batches of a
catalog through a NumPy kernel (``mapInArrow``), so estimation runs in
parallel over partitions and only model-sized state is ever collected.

Parameters merge in one place, lowest precedence first: the algorithm's
defaults, then a parameter file (a dict), then keyword arguments. Unknown
names and values of the wrong type are rejected instead of being ignored.
"""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photospark.functions.bands import BANDS
from photospark.functions.grid import DEFAULT_GRID
from photospark.session import ship_package

#: Rows per NumPy call inside an Arrow batch; bounds kernel memory.
SUB_BATCH = 1024
MAG_FEATURES = [f"mag_{b}" for b in BANDS]
ERR_FEATURES = [f"magerr_{b}" for b in BANDS]


#: Values of a model's arrays that are saved or held as doubles at a time.
SAVED_VALUES = 2_000_000
SAVED_SCHEMA = pa.schema([("name", pa.string()), ("part", pa.int32()), ("values", pa.list_(pa.float64()))])


class ParameterError(ValueError):
    """An unknown parameter name or a value of the wrong type."""


def merge_params(defaults: dict, *layers: dict | None) -> dict:
    """Merge parameter layers over ``defaults``, checking names and types."""
    out = dict(defaults)
    for layer in layers:
        for key, value in (layer or {}).items():
            if key not in defaults:
                raise ParameterError(f"unknown parameter {key!r}; known: {sorted(defaults)}")
            ref = defaults[key]
            if ref is not None and value is not None:
                ok_num = isinstance(ref, (int, float)) and not isinstance(ref, bool) \
                    and isinstance(value, (int, float)) and not isinstance(value, bool)
                if not (ok_num or isinstance(value, type(ref))):
                    raise ParameterError(f"parameter {key!r} expects {type(ref).__name__}, "
                                         f"got {type(value).__name__}")
            out[key] = value
    return out


def read_params(spark: SparkSession, path: str) -> dict:
    """The parameters in a file that holds one JSON object."""
    found = json.loads(spark.read.text(path, wholetext=True).first()[0])
    if not isinstance(found, dict):
        raise ParameterError(f"{path} holds no JSON object")
    return found


def default_model_name(algorithm: str) -> str:
    """File name a trained model of ``algorithm`` is saved under."""
    return f"estimator_{algorithm}"


def rowdot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` with each output element summed in a fixed order.

    BLAS may change the summation order with the batch shape, so the same
    object could get last-bit different results in different batches; the
    einsum loop makes every row's result depend on that row alone.
    """
    if b.ndim == 1:
        return np.einsum("ij,j->i", a, b)
    return np.einsum("ij,jk->ik", a, b)


def trapezoid_rows(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Trapezoid integral of each row of ``y`` over ``x``."""
    return ((y[:, 1:] + y[:, :-1]) * 0.5 * np.diff(x)[None, :]).sum(axis=1)


def normalise_rows(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Rows of ``y`` divided by their trapezoid area (rows of area 0 stay 0)."""
    area = trapezoid_rows(y, x)
    safe = np.where(area > 0, area, 1.0)
    return np.where(area[:, None] > 0, y / safe[:, None], 0.0)


def list_array(mat: np.ndarray) -> pa.Array:
    """A 2-D NumPy array as an Arrow list column (one list per row)."""
    n, k = mat.shape
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.reshape(-1), type=pa.float64()))


def _arrow_type(dtype: T.DataType):
    if isinstance(dtype, T.ArrayType):
        return pa.list_(pa.float64())
    if isinstance(dtype, T.LongType):
        return pa.int64()
    if isinstance(dtype, T.BooleanType):
        return pa.bool_()
    return pa.float64()


def map_batches(df: DataFrame, kernel, inputs: list[str], outputs: list[T.StructField]) -> DataFrame:
    """Apply a NumPy ``kernel`` to Arrow batches of ``df``.

    ``kernel(X)`` gets a float array of the ``inputs`` columns (NULL as NaN)
    for at most :data:`SUB_BATCH` rows and returns a dict of output name to
    array (1-D, or 2-D for array columns). All input columns are kept.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + outputs)
    names = [f.name for f in outputs]
    types = {f.name: f.dataType for f in outputs}

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            X = np.column_stack([
                batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in inputs])
            parts = {k: [] for k in names}
            for lo in range(0, n, SUB_BATCH):
                res = kernel(X[lo:lo + SUB_BATCH])
                for k in names:
                    parts[k].append(res[k])
            cols = list(batch.columns)
            for k in names:
                val = np.concatenate(parts[k], axis=0)
                if isinstance(types[k], T.ArrayType):
                    cols.append(list_array(val))
                else:
                    cols.append(pa.array(val, type=_arrow_type(types[k])))
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema(
                list(batch.schema) + [pa.field(k, _arrow_type(types[k])) for k in names]))

    return df.mapInArrow(run, schema)


PDF_OUTPUTS = [T.StructField("zmode", T.DoubleType()),
               T.StructField("yvals", T.ArrayType(T.DoubleType()))]


def saved_pieces(state: dict):
    """The arrays of ``state`` as Arrow tables of at most :data:`SAVED_VALUES` values (name, part, values)."""
    rows, held = [], 0
    for name, array in state.items():
        if not isinstance(array, np.ndarray):
            continue
        flat = array.reshape(-1)
        for part, lo in enumerate(range(0, max(len(flat), 1), SAVED_VALUES)):
            piece = flat[lo:lo + SAVED_VALUES]
            if rows and held + len(piece) > SAVED_VALUES:
                yield pa.Table.from_pylist(rows, schema=SAVED_SCHEMA)
                rows, held = [], 0
            rows.append({"name": name, "part": part, "values": piece.astype(float)})
            held += len(piece)
    yield pa.Table.from_pylist(rows, schema=SAVED_SCHEMA)


class PhotoZModel(Model):
    """A fitted estimator: parameters plus NumPy state, applied per batch."""

    algorithm = "base"
    pdf_name = "interp"
    pdf_version = 0

    def __init__(self, params: dict | None = None, state: dict | None = None):
        super().__init__()
        self.params_ = dict(params or {})
        self.state = {k: np.asarray(v) if isinstance(v, (list, tuple, np.ndarray)) else v
                      for k, v in (state or {}).items()}

    # Subclasses implement the kernel over [mags..., errs...] rows.
    def kernel(self, X: np.ndarray) -> dict:
        raise NotImplementedError

    def inputs(self) -> list[str]:
        return MAG_FEATURES + ERR_FEATURES

    def outputs(self) -> list[T.StructField]:
        return PDF_OUTPUTS

    def grid(self) -> np.ndarray:
        return np.asarray(self.state.get("grid", DEFAULT_GRID), dtype=float)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return map_batches(dataset, self.kernel, self.inputs(), self.outputs())

    def save(self, path: str) -> None:
        """Write the model as JSON metadata plus a Parquet table of arrays."""
        spark = SparkSession.getActiveSession()
        meta = {"algorithm": self.algorithm, "params": self.params_,
                "scalars": {k: v for k, v in self.state.items() if not isinstance(v, np.ndarray)},
                "arrays": {k: list(v.shape) for k, v in self.state.items() if isinstance(v, np.ndarray)},
                "types": {k: v.dtype.name for k, v in self.state.items() if isinstance(v, np.ndarray)}}
        spark.createDataFrame([(json.dumps(meta, default=float),)], "meta string") \
            .coalesce(1).write.mode("overwrite").text(os.path.join(path, "metadata"))
        mode = "overwrite"
        for table in saved_pieces(self.state):
            spark.createDataFrame(table).coalesce(1).write.mode(mode).parquet(os.path.join(path, "data"))
            mode = "append"

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhotoZModel":
        meta = json.loads(spark.read.text(os.path.join(path, "metadata")).first()[0])
        pieces = spark.read.schema("name string, part int, values array<double>").parquet(os.path.join(path, "data"))
        state = dict(meta["scalars"])
        small = [k for k, shape in meta["arrays"].items() if math.prod(shape) <= SAVED_VALUES]
        for names in [small, *[[k] for k in meta["arrays"] if k not in small]]:
            found = pieces.where(F.col("name").isin(names)).orderBy("name", "part").toArrow()
            for name in names:
                values = found.filter(pc.equal(found["name"], name))["values"].combine_chunks().flatten()
                state[name] = values.to_numpy().astype(meta.get("types", {}).get(name, "float64")).reshape(meta["arrays"][name])
        model_cls = model_class(meta["algorithm"]) if cls is PhotoZModel else cls
        return model_cls.from_saved(spark, path, meta["params"], state)

    @classmethod
    def from_saved(cls, spark: SparkSession, path: str, params: dict, state: dict) -> "PhotoZModel":
        """Rebuild a model from its saved parameters and arrays (subclasses add parts)."""
        return cls(params, state)


class PhotoZEstimator(Estimator):
    """Base of the trainers; ``defaults`` lists every accepted parameter."""

    algorithm = "base"
    defaults: dict = {}
    model_class = PhotoZModel

    def __init__(self, params: dict | None = None, param_file: dict | None = None, **kwargs):
        super().__init__()
        self.params_ = merge_params(self.defaults, params, kwargs, param_file)

    def _fit(self, dataset: DataFrame) -> PhotoZModel:
        raise NotImplementedError


_ESTIMATORS: dict[str, type] = {}
_MODELS: dict[str, type] = {}


def register(name: str, estimator_cls: type, model_cls: type) -> None:
    """Make an algorithm available by name to :func:`train` and :func:`load_model`."""
    _ESTIMATORS[name] = estimator_cls
    _MODELS[name] = model_cls


def algorithms() -> list[str]:
    return sorted(_ESTIMATORS)


def model_class(name: str) -> type:
    if name not in _MODELS:
        raise KeyError(f"unknown algorithm {name!r}; known: {algorithms()}")
    return _MODELS[name]


def get_estimator(name: str, params: dict | None = None, param_file: dict | None = None) -> PhotoZEstimator:
    if name not in _ESTIMATORS:
        raise KeyError(f"unknown algorithm {name!r}; known: {algorithms()}")
    return _ESTIMATORS[name](params=params, param_file=param_file)


def train(df: DataFrame, algorithm: str = "fzboost", params: dict | None = None,
          param_file: dict | None = None, output: str | None = None) -> PhotoZModel:
    """Fit ``algorithm`` to labelled rows; save under ``output`` when given.

    ``output`` may be a folder, in which case the model goes to
    ``<output>/estimator_<algorithm>``.
    """
    model = get_estimator(algorithm, params, param_file).fit(df)
    if output is not None:
        model.save(model_path(output, algorithm))
    return model


def model_path(folder: str, algorithm: str) -> str:
    return os.path.join(folder, default_model_name(algorithm))


def load_model(spark: SparkSession, path: str) -> PhotoZModel:
    return PhotoZModel.load(spark, path)


def with_pdf_metadata(df: DataFrame, model: PhotoZModel, column: str = "yvals") -> DataFrame:
    """Attach the grid, PDF name and version to the PDF column's metadata.

    Column metadata travels with the schema into Parquet, so the grid is
    stored once per output instead of once per row.
    """
    meta = {"xvals": [float(v) for v in model.grid()], "pdf_name": model.pdf_name,
            "pdf_version": int(model.pdf_version)}
    if column not in df.columns:
        return df
    return df.withMetadata(column, meta)


def finite_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return df.filter(cond)


def model_identity(model: PhotoZModel) -> str:
    """A checksum of a model's algorithm, parameters and state."""
    import hashlib
    h = hashlib.sha256(model.algorithm.encode())
    h.update(json.dumps(model.params_, sort_keys=True, default=str).encode())
    for k in sorted(model.state):
        v = model.state[k]
        h.update(k.encode())
        h.update(np.asarray(v).tobytes() if isinstance(v, np.ndarray) else str(v).encode())
    return h.hexdigest()
