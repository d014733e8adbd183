"""Preprocessing: the raw wide catalog to the skinny magnitude table.

The steps, in order: choose the photometry columns (magnitudes when a file
has all twelve, else fluxes), clear infinities, convert fluxes to magnitudes
and errors, keep the object id, optionally keep primary detections only,
optionally correct for Galactic dust, optionally round. Every step is a
narrow column expression. Chunk numbering shuffles only two key columns and
small per-file tables (the wide rows meet them through broadcast joins), and a
dust map too large to broadcast is joined by shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photospark.functions.bands import (EXTINCTION, FLUX_COLUMNS, MAG_COLUMNS,
                                        BandColumns, CatalogNames)
from photospark.functions.photometry import (deredden, finite_or_null,
                                             flux_err_to_mag_err, flux_to_mag,
                                             round_half_even)
from photospark.operators import chunks

LOG = logging.getLogger(__name__)

ID_COLUMN = "objectId"
COORD_COLUMNS = ("coord_ra", "coord_dec")
PRIMARY_COLUMN = "detect_isPrimary"


class MissingColumnsError(ValueError):
    """A catalog lacks columns a job needs."""


def standard_names(catalog: DataFrame, names: CatalogNames) -> DataFrame:
    """Give the columns listed in ``names`` the names that all jobs here use.

    Another column that already has such a name is dropped: it is not the one meant.
    """
    pairs = dict(zip(names.columns(), CatalogNames().columns()))
    taken = set(pairs.values())
    return catalog.select(*[F.col(f"`{c}`").alias(pairs.get(c, c)) for c in catalog.columns
                            if c in pairs or c not in taken])


def choose_photometry(columns, flux: bool = False,
                      mag_columns: BandColumns = MAG_COLUMNS,
                      flux_columns: BandColumns = FLUX_COLUMNS) -> tuple[str, BandColumns]:
    """Pick the photometry family of a catalog with these columns.

    Magnitudes win when all twelve magnitude and error columns exist and
    ``flux`` is not forced; otherwise all twelve flux columns are required.
    Returns ``("mag" | "flux", columns)``.
    """
    present = set(columns)
    if not flux and all(c in present for c in mag_columns.all_columns()):
        return "mag", mag_columns
    missing = [c for c in flux_columns.all_columns() if c not in present]
    if missing:
        raise MissingColumnsError(f"catalog lacks photometry columns: {missing}")
    return "flux", flux_columns


def needed_columns(columns, flux: bool = False, keep=()) -> list[str]:
    """Catalog columns the skinny table reads, in catalog order."""
    kind, fam = choose_photometry(columns, flux)
    wanted = {ID_COLUMN, *COORD_COLUMNS, PRIMARY_COLUMN, "source", "row_index",
              *fam.all_columns(), *keep}
    return [c for c in columns if c in wanted]


def magnitudes(df: DataFrame, flux: bool = False,
               mag_columns: BandColumns = MAG_COLUMNS) -> list[F.Column]:
    """Magnitude then error columns, named by ``mag_columns``, band order."""
    kind, fam = choose_photometry(df.columns, flux, mag_columns=mag_columns)
    mags, errs = [], []
    for (band, src_v, src_e), out_v, out_e in zip(fam.pairs(), mag_columns.values,
                                                   mag_columns.errors):
        if kind == "mag":
            mags.append(finite_or_null(F.col(src_v).cast("double")).alias(out_v))
            errs.append(finite_or_null(F.col(src_e).cast("double")).alias(out_e))
        else:
            f = F.col(src_v).cast("double")
            e = F.col(src_e).cast("double")
            mags.append(flux_to_mag(f).alias(out_v))
            errs.append(flux_err_to_mag_err(f, e).alias(out_e))
    return mags + errs


def skinny_columns(df: DataFrame, flux: bool = False, keep=()) -> DataFrame:
    """Id, coordinates, primary flag, six magnitudes and six errors.

    Id and flag are copied; NaN or infinite coordinates become NULL. Missing
    id, coordinate or flag columns are left out. ``source``, ``row_index``
    and any ``keep`` columns are carried along unchanged.
    """
    missing = [c for c in (*COORD_COLUMNS, PRIMARY_COLUMN) if c not in df.columns]
    if missing:
        # Coordinates and the primary flag are optional: their absence only
        # disables dust correction and the primary filter.
        LOG.warning("catalog lacks %s; continuing without them", ", ".join(missing))
    cols = []
    if ID_COLUMN in df.columns:
        cols.append(F.col(ID_COLUMN))
    for c in COORD_COLUMNS:
        if c in df.columns:
            cols.append(finite_or_null(F.col(c).cast("double")).alias(c))
    if PRIMARY_COLUMN in df.columns:
        cols.append(F.col(PRIMARY_COLUMN))
    cols += magnitudes(df, flux)
    extra = [c for c in ("source", "row_index", *keep) if c in df.columns]
    return df.select(*cols, *extra)


def primary_only(df: DataFrame) -> DataFrame:
    """Keep rows flagged as primary detections; a no-op without the flag."""
    if PRIMARY_COLUMN not in df.columns:
        return df
    return df.filter(F.col(PRIMARY_COLUMN) == F.lit(True))


def apply_dereddening(df: DataFrame, ebv: str = "ebv",
                      mag_columns: BandColumns = MAG_COLUMNS,
                      extinction: dict | None = None) -> DataFrame:
    """Subtract ``ebv * A_b`` from each magnitude; errors are unchanged."""
    extinction = extinction or EXTINCTION
    return df.withColumns({
        col: deredden(col, ebv, extinction[band])
        for band, col in zip(mag_columns.bands, mag_columns.values)})


def apply_rounding(df: DataFrame, decimals: int | None,
                   mag_columns: BandColumns = MAG_COLUMNS) -> DataFrame:
    """Round magnitudes and errors half to even; ``None`` leaves them."""
    if decimals is None:
        return df
    return df.withColumns({c: round_half_even(c, decimals) for c in mag_columns.all_columns()})


SKINNY_ORDER = [ID_COLUMN, *COORD_COLUMNS, PRIMARY_COLUMN,
                *MAG_COLUMNS.values, *MAG_COLUMNS.errors]


def skinny_table(catalog: DataFrame, rows: int = chunks.DEFAULT_ROWS,
                 primary: bool = False, decimals: int | None = None,
                 flux: bool = False, dust=None) -> DataFrame:
    """Full preprocessing of a raw catalog into chunked skinny rows.

    ``catalog`` needs ``source`` and ``row_index`` (see
    :func:`photospark.sources.catalog.scan_catalog`). Chunks are numbered
    over all rows of a source, before the primary filter. ``dust``, when
    given, is a function adding an ``ebv`` column from the coordinates
    (see :mod:`photospark.operators.dust`); magnitudes are corrected before
    rounding. Output columns: the skinny columns, ``ebv`` with dust, then
    ``source``, ``chunk`` and ``output_name``.
    """
    narrow = catalog.select(*needed_columns(catalog.columns, flux))
    return chunked_table(skinny_columns(narrow, flux), rows, primary, decimals, dust)


def chunked_table(skinny: DataFrame, rows: int = chunks.DEFAULT_ROWS, primary: bool = False,
                  decimals: int | None = None, dust=None) -> DataFrame:
    """The steps of :func:`skinny_table` after the photometry has been chosen."""
    chunked = chunks.assign_chunks(skinny, rows)
    if primary:
        chunked = primary_only(chunked)
    ordered = [c for c in SKINNY_ORDER if c in chunked.columns]
    if dust is not None:
        chunked = apply_dereddening(dust(chunked))
        lead = sum(1 for c in ordered if c in (ID_COLUMN, *COORD_COLUMNS, PRIMARY_COLUMN))
        ordered = ordered[:lead] + ["ebv"] + ordered[lead:]
    chunked = apply_rounding(chunked, decimals)
    return chunked.select(*ordered, "source", "chunk", "output_name")
