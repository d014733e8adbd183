"""Estimator output: per-file kinds, counts, modes, histograms and stacks.

``files`` has one row per output file (``source``, ``run_id``, ``pdf_name``,
``pdf_version``, ``xvals`` — the file's grid, NULL for Gaussian output);
``estimates`` has one row per object (``source``, ``row_index``,
``objectId``, ``yvals``, ``zmode``, ``loc``, ``scale``).

Estimates are always reduced per file before they meet the file table, so
the wide per-object arrays never cross a join: each task adds them up as
arrays, and only its sums are exploded into (position, value) pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photospark.functions.grid import (DEFAULT_GRID, DEFAULT_POINTS, DEFAULT_STEP,
                                       bin_index, edge, first_argmax, grid_literal,
                                       has_non_finite, trapezoid)
from photospark.functions.photometry import is_finite, round_half_even
from photospark.session import ship_package


def file_grids(files: DataFrame) -> DataFrame:
    """Per file: grid size, whether it comes from the file, whether it is the default."""
    return files.select(
        "source",
        F.coalesce(F.size("xvals").cast("long"), F.lit(DEFAULT_POINTS).cast("long")).alias("grid_points"),
        F.col("xvals").isNotNull().alias("grid_from_file"),
        F.coalesce(F.col("xvals") == grid_literal(), F.lit(False)).alias("on_default_grid"))


#: Per-file and per-grid tables up to these sizes are broadcast to the tasks.
MAX_BROADCAST_FILES = 5_000_000
MAX_BROADCAST_GRIDS = 100_000


def with_file_grid(estimates: DataFrame, files: DataFrame, file_columns=()) -> DataFrame:
    """Attach each estimate's file grid as ``_x`` (the default grid when none is stored).

    Estimates are the widest table, so they never shuffle for this: they meet
    a per-file table of grid ids (one row per file) and a table of distinct
    grids (a handful in practice), each broadcast after its size is checked.
    """
    grid = F.coalesce(F.col("xvals"), grid_literal())
    tagged = files.select("source", *file_columns, F.xxhash64(grid, F.size(grid)).alias("_gid"), grid.alias("_x"))
    ids = tagged.select("source", *file_columns, "_gid")
    grids = tagged.select("_gid", "_x").dropDuplicates(["_gid"])
    if ids.count() <= MAX_BROADCAST_FILES:
        ids = F.broadcast(ids)
    if grids.count() <= MAX_BROADCAST_GRIDS:
        grids = F.broadcast(grids)
    return estimates.join(ids, "source", "left").join(grids, "_gid", "left").drop("_gid")


def _with_total(per_file: DataFrame, total: DataFrame) -> DataFrame:
    return per_file.unionByName(total.withColumn("source", F.lit(None).cast("string")))


def object_count(files: DataFrame, estimates: DataFrame) -> DataFrame:
    """Objects per file (0 for a file without rows) and in total."""
    counts = estimates.groupBy("source").agg(F.count(F.lit(1)).alias("objects"))
    per_file = (files.select("source").join(counts, "source", "left")
                .select("source", F.coalesce("objects", F.lit(0)).cast("long").alias("objects")))
    total = counts.agg(F.coalesce(F.sum("objects"), F.lit(0)).cast("long").alias("objects"))
    return _with_total(per_file, total).select("source", "objects")


def pdf_file_kinds(files: DataFrame, estimates: DataFrame) -> DataFrame:
    """Whether each file holds PDFs, modes and Gaussians, and its grid."""
    kinds = estimates.groupBy("source").agg(
        F.max(F.col("yvals").isNotNull()).alias("has_pdfs"),
        F.max(F.col("zmode").isNotNull()).alias("has_modes"),
        F.max(F.col("loc").isNotNull()).alias("has_gaussians"),
        F.count(F.lit(1)).alias("n_objects"))
    out = (files.select("source", "pdf_name", "pdf_version")
           .join(file_grids(files), "source").join(kinds, "source", "left"))
    return out.select("source", "pdf_name", "pdf_version",
                      F.coalesce("has_pdfs", F.lit(False)).alias("has_pdfs"),
                      F.coalesce("has_modes", F.lit(False)).alias("has_modes"),
                      F.coalesce("has_gaussians", F.lit(False)).alias("has_gaussians"),
                      F.coalesce("n_objects", F.lit(0)).cast("long").alias("n_objects"),
                      "grid_points", "grid_from_file")


def pdf_mode(files: DataFrame, estimates: DataFrame) -> DataFrame:
    """Grid point of highest density of each gridded estimate (first wins ties)."""
    joined = with_file_grid(estimates.select("source", "row_index", "objectId", "yvals"), files)
    pos = first_argmax("yvals")
    x = F.coalesce(F.col("_x"), grid_literal())
    return joined.select("source", "row_index", "objectId",
                         F.when(pos.isNotNull(), F.element_at(x, pos)).alias("mode_z"))


def zmode_counts(files: DataFrame, estimates: DataFrame, n_bins: int = DEFAULT_POINTS - 1,
                 step: float = DEFAULT_STEP) -> DataFrame:
    """(source, bin, count) for files with at least one stored mode, zeros included."""
    with_modes = (estimates.filter(F.col("zmode").isNotNull()).select("source").distinct()
                  .join(files.select("source"), "source", "left_semi"))
    counts = (estimates.select("source", bin_index("zmode", n_bins, step).alias("bin"))
              .filter(F.col("bin").isNotNull())
              .groupBy("source", "bin").agg(F.count(F.lit(1)).alias("count")))
    all_bins = with_modes.select("source", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                F.lit(n_bins - 1).cast("long"))).alias("bin"))
    return (all_bins.join(counts, ["source", "bin"], "left")
            .select("source", "bin", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def zmode_histogram(files: DataFrame, estimates: DataFrame, n_bins: int = DEFAULT_POINTS - 1,
                    step: float = DEFAULT_STEP) -> DataFrame:
    """Mode counts per bin per file and over all files, every bin present."""
    per_file = zmode_counts(files, estimates, n_bins, step)
    total_bins = estimates.sparkSession.range(n_bins).select(F.col("id").alias("bin"))
    totals = per_file.groupBy("bin").agg(F.sum("count").alias("count"))
    total = (total_bins.join(totals, "bin", "left")
             .select("bin", F.coalesce("count", F.lit(0)).cast("long").alias("count")))
    out = _with_total(per_file, total)
    return out.select("source", "bin", edge("bin", step).alias("z_low"),
                      edge(F.col("bin") + 1, step).alias("z_high"), "count")


def _array_sum(df: DataFrame, keys: list[str], arr: str, out: str, positions: int | None = None):
    """Element-wise sum of array column ``arr`` per ``keys`` (NaN counts as 0)."""
    exploded = df.select(*keys, F.posexplode(arr).alias("_pos", "_v"))
    if positions is not None:
        exploded = exploded.filter(F.col("_pos") < positions)
    summed = (exploded.groupBy(*keys, "_pos")
              .agg(F.sum(F.when(F.isnan("_v"), F.lit(0.0)).otherwise(F.col("_v"))).alias("_s")))
    return (summed.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("_pos", "_s"))).alias("_arr"))
            .select(*keys, F.transform("_arr", lambda e: e["_s"]).alias(out)))


def _sum_batches(batches):
    """Arrow task function: (source, n_pdfs, stack) for each file in a batch; NaN and NULL elements count as 0."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        codes = batch.column(0).dictionary_encode()
        arrays = batch.column(1)
        lengths = arrays.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        values = np.nan_to_num(arrays.flatten().to_numpy(zero_copy_only=False).astype(float), posinf=np.inf, neginf=-np.inf)
        # A NULL source is a group of its own, after the named ones.
        code = codes.indices.fill_null(len(codes.dictionary)).to_numpy(zero_copy_only=False).astype(np.int64)
        names = codes.dictionary.to_pylist() + [None]
        width = np.zeros(len(names), dtype=np.int64)
        np.maximum.at(width, code, lengths)
        first = np.cumsum(width) - width
        place = np.arange(len(values)) + np.repeat(first[code] - np.cumsum(lengths) + lengths, lengths)
        total = np.bincount(place, values, int(width.sum()))
        count = np.bincount(code, minlength=len(names))
        stacks = pa.ListArray.from_arrays(pa.array(np.append(first, width.sum()).astype(np.int32)), pa.array(total))
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(count), stacks],
                                         names=["source", "n_pdfs", "stack"]).filter(pa.array(count > 0))


def stack_per_file(files: DataFrame, estimates: DataFrame) -> DataFrame:
    """(source, n_pdfs, stack) of files with PDFs; NaN elements count as 0.

    The per-object arrays are summed per file inside their tasks, and only the
    per-file results are matched against the file table.
    """
    ship_package(estimates.sparkSession)
    pdfs = estimates.filter(F.col("yvals").isNotNull()).select("source", "yvals").mapInArrow(
        _sum_batches, "source string, n_pdfs long, stack array<double>")
    n = pdfs.groupBy("source").agg(F.sum("n_pdfs").alias("n_pdfs"))
    stacks = _array_sum(pdfs, ["source"], "stack", "stack")
    out = n.join(stacks, "source", "left").join(files.select("source"), "source", "left_semi")
    return out.select("source", "n_pdfs",
                      F.coalesce("stack", F.array().cast("array<double>")).alias("stack"))


def stack_pdfs(files: DataFrame, estimates: DataFrame) -> DataFrame:
    """Stacked PDFs per file, and over the files on the default grid."""
    per_file = stack_per_file(files, estimates).join(file_grids(files), "source")
    default = per_file.filter("on_default_grid")
    default = default.withColumn("_k", F.lit(1))
    total_n = default.groupBy("_k").agg(F.sum("n_pdfs").cast("long").alias("n_pdfs"))
    total_stack = _array_sum(default, ["_k"], "stack", "stack")
    # One-row frame keyed by a constant, so an empty selection still yields the total row.
    one = estimates.sparkSession.range(1).select(F.lit(1).alias("_k"))
    total = one.join(total_n, "_k", "left").join(total_stack, "_k", "left")
    total = total.withColumn("n_pdfs", F.coalesce("n_pdfs", F.lit(0)).cast("long")).select(F.lit(None).cast("string").alias("source"), "n_pdfs",
                         F.lit(DEFAULT_POINTS).cast("long").alias("grid_points"),
                         F.lit(True).alias("on_default_grid"), "stack")
    per_file = per_file.select("source", F.col("n_pdfs").cast("long").alias("n_pdfs"),
                               "grid_points", "on_default_grid", "stack")
    return per_file.unionByName(total)


def stack_summary(stacks: DataFrame, grid=DEFAULT_GRID) -> DataFrame:
    """Area, mean redshift, peak and its position of the total stack."""
    total = stacks.filter(F.col("source").isNull())
    z = grid_literal(grid)
    has = F.col("stack").isNotNull() & (F.size("stack") == len(grid)) & (F.col("n_pdfs") > 0)
    area = trapezoid("stack", z)
    zs = F.zip_with(z, F.col("stack"), lambda a, b: a * b)
    mean = trapezoid(zs, z) / area
    peak = F.array_max("stack")
    z_peak = F.element_at(z, F.array_position("stack", peak).cast("int"))
    out = total.select(
        "n_pdfs",
        F.when(has, area).alias("area"),
        F.when(has, round_half_even(mean, 2)).alias("z_mean"),
        F.when(has, round_half_even(peak, 2)).alias("peak"),
        F.when(has, round_half_even(z_peak, 2)).alias("z_peak"),
        F.when(has, round_half_even(peak / area, 2)).alias("unit_peak"))
    return out


def pdf_validation(files: DataFrame, estimates: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Problem counts per output file."""
    joined = with_file_grid(estimates, files, ["pdf_name"]).filter(F.col("pdf_name").isNotNull())
    y = F.col("yvals")
    right_len = F.size(y) == F.size("_x")
    finite = y.isNotNull() & ~has_non_finite(y)
    flags = {
        "wrong_length": y.isNotNull() & ~right_len,
        "non_finite": y.isNotNull() & has_non_finite(y),
        "negative": y.isNotNull() & F.exists(y, lambda v: v < 0),
        "not_unit": finite & right_len & (F.abs(trapezoid(y, "_x") - F.lit(1.0)) > F.lit(tolerance)),
        "bad_gaussian": (F.col("pdf_name") == "norm") & (
            ~is_finite("loc") | F.col("scale").isNull() | F.isnan("scale") | (F.col("scale") <= 0)),
        "empty": y.isNull() & F.col("zmode").isNull() & F.col("loc").isNull(),
    }
    counts = joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()])
    out = files.select("source").join(counts, "source", "left")
    cols = ["n_rows", *flags]
    out = out.select("source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])
    ok = F.lit(True)
    for c in flags:
        ok = ok & (F.col(c) == 0)
    return out.withColumn("ok", ok & (F.col("n_rows") > 0))


def interp_matrix(x: np.ndarray, target: np.ndarray) -> np.ndarray:
    """W with ``y @ W`` = linear interpolation of (x, y) at ``target``, 0 outside [x0, x_last]."""
    n = len(x)
    w = np.zeros((n, len(target)))
    if n == 1:
        w[0, target == x[0]] = 1.0
        return w
    inside = (target >= x[0]) & (target <= x[-1])
    j = np.clip(np.searchsorted(x, target, side="right") - 1, 0, n - 2)
    x0, x1 = x[j], x[j + 1]
    a = np.where(x1 > x0, (target - x0) / np.where(x1 > x0, x1 - x0, 1.0), 0.0)
    cols = np.arange(len(target))[inside]
    np.add.at(w, (j[inside], cols), 1.0 - a[inside])
    np.add.at(w, (j[inside] + 1, cols), a[inside])
    return w


def _interp_batches(grid):
    """Arrow task function: rows sharing a file grid are regridded by one matrix product."""
    target = np.asarray(grid, dtype=float)
    g = len(target)
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)

    def fn(batches):
        cache = {}
        for batch in batches:
            n = batch.num_rows
            out = np.zeros((n, g))
            valid = np.zeros(n, dtype=bool)
            yarr = batch.column("yvals")
            ylen = np.array(yarr.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False), dtype=np.int64)
            yoff = np.asarray(yarr.offsets.to_numpy(zero_copy_only=False), dtype=np.int64)[:n]
            yflat = yarr.values.to_numpy(zero_copy_only=False).astype(float) if len(yarr.values) else np.zeros(0)
            src = batch.column("source").to_numpy(zero_copy_only=False)
            xarr = batch.column("_x")
            for s_val in np.unique(src[ylen >= 0]) if (ylen >= 0).any() else []:
                rows = np.nonzero((src == s_val) & (ylen >= 0))[0]
                x = np.asarray(xarr[int(rows[0])].as_py(), dtype=float)
                ok = rows[ylen[rows] == len(x)]
                if len(x) == 0 or len(ok) == 0:
                    continue
                idx = yoff[ok][:, None] + np.arange(len(x))[None, :]
                Y = yflat[idx]
                good = ~np.isnan(Y).any(axis=1)
                key = (s_val, len(x))
                if key not in cache:
                    cache = {key: interp_matrix(x, target)}
                out[ok[good]] = np.einsum("ij,jk->ik", Y[good], cache[key])
                valid[ok[good]] = True
            loc = batch.column("loc").to_numpy(zero_copy_only=False).astype(float)
            scale = batch.column("scale").to_numpy(zero_copy_only=False).astype(float)
            gauss = (ylen < 0) & np.isfinite(loc) & np.isfinite(scale) & (np.nan_to_num(scale) > 0)
            if gauss.any():
                u = (target[None, :] - loc[gauss, None]) / scale[gauss, None]
                out[gauss] = np.exp(-0.5 * u * u) * inv_sqrt_2pi / scale[gauss, None]
                valid[gauss] = True
            offsets = pa.array(np.arange(0, n * g + 1, g, dtype=np.int32))
            dens = pa.ListArray.from_arrays(offsets, pa.array(out.reshape(-1), type=pa.float64()),
                                            mask=pa.array(~valid))
            yield pa.RecordBatch.from_arrays(
                [batch.column("source"), batch.column("row_index"), batch.column("objectId"), dens],
                names=["source", "row_index", "objectId", "density"])
    return fn


def pdf_on_grid(files: DataFrame, estimates: DataFrame, grid=DEFAULT_GRID) -> DataFrame:
    """Every stored estimate evaluated on one grid.

    Gridded PDFs are interpolated linearly (0 outside their grid) and
    Gaussians evaluated; NumPy does the per-object work on Arrow batches.
    """
    joined = (with_file_grid(estimates.select("source", "row_index", "objectId", "yvals", "loc", "scale"),
                             files)
              .withColumn("_x", F.coalesce("_x", grid_literal())))
    schema = T.StructType([
        T.StructField("source", T.StringType()), T.StructField("row_index", T.LongType()),
        T.StructField("objectId", T.LongType()),
        T.StructField("density", T.ArrayType(T.DoubleType()))])
    ship_package(joined.sparkSession)
    return joined.mapInArrow(_interp_batches(tuple(grid)), schema)


def mode_counts_array(counts: DataFrame, keys: list[str], n_bins: int = DEFAULT_POINTS - 1) -> DataFrame:
    """Per key, the counts as an array in bin order."""
    return (counts.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("bin", "count"))).alias("_a"))
            .select(*keys, F.transform("_a", lambda e: e["count"]).alias("mode_counts")))


def file_partials(files: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per file: objects, mode counts (NULL without modes), PDFs and stack, grid flags."""
    objects = object_count(files, estimates).filter(F.col("source").isNotNull())
    modes = mode_counts_array(zmode_counts(files, estimates), ["source"])
    stacks = stack_per_file(files, estimates)
    return (files.select("source", "run_id").join(file_grids(files), "source")
            .join(objects, "source", "left").join(modes, "source", "left")
            .join(stacks, "source", "left"))


def merge_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Add per-file partials up per ``keys`` (empty list: one total row).

    Objects and mode counts add over every file; PDF counts and stacks only
    over files on the default grid; ``rejected`` counts files with PDFs on
    another grid.
    """
    p = partials.withColumn("_k", F.lit(1))
    gk = keys or ["_k"]
    scalars = p.groupBy(*gk).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("n_pdfs").isNotNull() & ~F.col("on_default_grid"), 1)).alias("rejected"),
        F.coalesce(F.sum("objects"), F.lit(0)).cast("long").alias("objects"),
        F.coalesce(F.sum(F.when(F.col("on_default_grid"), F.col("n_pdfs"))), F.lit(0))
        .cast("long").alias("n_pdfs"))
    modes = (p.filter(F.col("mode_counts").isNotNull())
             .select(*gk, F.posexplode("mode_counts").alias("bin", "count"))
             .groupBy(*gk, "bin").agg(F.sum("count").cast("long").alias("count")))
    modes = mode_counts_array(modes, gk)
    stacks = _array_sum(p.filter(F.col("on_default_grid") & F.col("stack").isNotNull()), gk, "stack", "stack")
    out = scalars.join(modes, gk, "left").join(stacks, gk, "left")
    return out.drop("_k")
