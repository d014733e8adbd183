"""Galactic reddening lookups: polar images and HEALPix maps.

Both lookups turn each object's position into a map key with column
expressions and then equi-join the map. The map is a fixed-size reference
table; it is broadcast when its row count is under a checked limit and
joined by shuffle otherwise, so a full-resolution map still works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photospark.functions.coords import galactic, healpix_ring_pixel, sfd_projection
from photospark.session import materialize

#: Maps with at most this many rows are broadcast to every task.
BROADCAST_MAP_ROWS = 2_000_000

#: Names accepted for the two supported maps ("plank" is a common misspelling).
SFD_NAMES = ("sfd",)
PLANCK_NAMES = ("planck", "plank")


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAP_ROWS) -> DataFrame:
    """Broadcast ``df`` only if it is proven small by counting its rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def fitted_map(dmap: DataFrame, keyed: DataFrame, keys: list[str], max_rows: int,
               name: str) -> DataFrame:
    """The map, broadcast when small; else trimmed to the keys the catalog uses.

    A full-resolution map is larger than any broadcast limit, but a catalog
    touches only its footprint: the distinct keys (a few small columns,
    combined map-side) select the map rows needed, and that trimmed map is
    broadcast when its row count allows, so a dense field never skews a
    shuffle join.
    """
    if dmap.count() <= max_rows:
        return F.broadcast(dmap)
    used = keyed.select(*keys).filter(F.col(keys[0]).isNotNull()).distinct()
    trimmed = materialize(dmap.join(used, keys, "left_semi"), f"{name}-footprint")
    return maybe_broadcast(trimmed, max_rows)


def with_galactic(df: DataFrame, ra: str = "coord_ra", dec: str = "coord_dec") -> DataFrame:
    l_col, b_col = galactic(ra, dec)
    return df.withColumns({"l": l_col, "b": b_col})


def sfd_corners(dust_sfd: DataFrame, width: int) -> DataFrame:
    """Per (hemisphere, x0, y0) the four pixel values of a bilinear cell.

    Each pixel is emitted once for each cell it is a corner of, then one
    aggregation gathers the four corners; no self-join is needed.
    """
    roles = F.array(
        F.struct(F.lit("v00").alias("role"), F.col("x").alias("x0"), F.col("y").alias("y0")),
        F.struct(F.lit("v10").alias("role"), (F.col("x") - 1).alias("x0"), F.col("y").alias("y0")),
        F.struct(F.lit("v01").alias("role"), F.col("x").alias("x0"), (F.col("y") - 1).alias("y0")),
        F.struct(F.lit("v11").alias("role"), (F.col("x") - 1).alias("x0"), (F.col("y") - 1).alias("y0")))
    cells = (dust_sfd.select("hemisphere", "ebv", F.explode(roles).alias("c"))
             .select("hemisphere", "ebv", "c.*")
             .filter((F.col("x0") >= 0) & (F.col("y0") >= 0)
                     & (F.col("x0") <= width - 2) & (F.col("y0") <= width - 2)))
    return (cells.groupBy("hemisphere", "x0", "y0")
            .agg(*[F.max(F.when(F.col("role") == r, F.col("ebv"))).alias(r)
                   for r in ("v00", "v10", "v01", "v11")]))


def lookup_sfd(df: DataFrame, dust_sfd: DataFrame, width: int | None = None,
               max_broadcast_rows: int = BROADCAST_MAP_ROWS) -> DataFrame:
    """Add ``ebv`` interpolated bilinearly in the polar images.

    ``df`` needs ``coord_ra`` and ``coord_dec``. Positions are clamped to the
    image, and the cell's lower corner to ``width - 2``. NULL coordinates give
    NULL ``ebv``. Helper columns are dropped.
    """
    if width is None:
        width = dust_sfd.agg(F.max("x")).collect()[0][0] + 1
    half = width / 2.0
    # Galactic angles get their own projection so the long expressions are
    # evaluated once per row instead of being inlined into every use.
    l_col, b_col = galactic("coord_ra", "coord_dec")
    df = df.withColumns({"_l": l_col, "_b": b_col})
    l_col, b_col = F.col("_l"), F.col("_b")
    hemi, x, y = sfd_projection(l_col, b_col, half)
    top = float(width - 1)
    xc = F.least(F.greatest(x, F.lit(0.0)), F.lit(top))
    yc = F.least(F.greatest(y, F.lit(0.0)), F.lit(top))
    x0 = F.least(F.floor(xc), F.lit(width - 2)).cast("int")
    y0 = F.least(F.floor(yc), F.lit(width - 2)).cast("int")
    has_pos = l_col.isNotNull()
    keyed = df.withColumns({
        "_hemi": F.when(has_pos, hemi.cast("int")),
        "_x": F.when(has_pos, xc), "_y": F.when(has_pos, yc),
        "_x0": F.when(has_pos, x0), "_y0": F.when(has_pos, y0)})
    # The corner table is map-sized; it is written once, then counted and joined.
    corners = materialize(sfd_corners(dust_sfd, width).withColumnsRenamed(
        {"hemisphere": "_hemi", "x0": "_x0", "y0": "_y0"}), "sfd-corners")
    corners = fitted_map(corners, keyed, ["_hemi", "_x0", "_y0"], max_broadcast_rows, "sfd")
    joined = keyed.join(corners, ["_hemi", "_x0", "_y0"], "left")
    dx = F.col("_x") - F.col("_x0")
    dy = F.col("_y") - F.col("_y0")
    ebv = (F.col("v00") * (1 - dx) * (1 - dy) + F.col("v10") * dx * (1 - dy)
           + F.col("v01") * (1 - dx) * dy + F.col("v11") * dx * dy)
    return joined.withColumn("ebv", ebv).drop("_l", "_b", "_hemi", "_x0", "_y0", "_x", "_y",
                                              "v00", "v10", "v01", "v11")


def lookup_healpix(df: DataFrame, dust_healpix: DataFrame, nside: int = 64,
                   max_broadcast_rows: int = BROADCAST_MAP_ROWS,
                   keep_pixel: bool = False) -> DataFrame:
    """Add ``ebv`` from the HEALPix (ring order) pixel holding each object."""
    l_col, b_col = galactic("coord_ra", "coord_dec")
    key = "pixel" if keep_pixel else "_pixel"
    keyed = (df.withColumns({"_l": l_col, "_b": b_col})
             .withColumn(key, healpix_ring_pixel("_l", "_b", nside)).drop("_l", "_b"))
    dmap = fitted_map(dust_healpix.select(F.col("pixel").alias(key), "ebv"), keyed, [key],
                      max_broadcast_rows, "healpix")
    out = keyed.join(dmap, [key], "left")
    return out if keep_pixel else out.drop(key)


def dust_function(name: str, dust_map: DataFrame, **kwargs):
    """A function adding ``ebv`` for the named map: sfd, planck or plank."""
    key = name.lower()
    if key in SFD_NAMES:
        return lambda df: lookup_sfd(df, dust_map, **kwargs)
    if key in PLANCK_NAMES:
        return lambda df: lookup_healpix(df, dust_map, **kwargs)
    raise ValueError(f"unknown dust map {name!r}; use sfd, planck or plank")
