"""Cleaning of skinny tables: completeness and magnitude cuts.

A row survives when none of its id, coordinates, primary flag, magnitudes
and errors is missing (NULL, NaN or infinite), the reference-band magnitude
is below 24.5, and every magnitude lies strictly between 16 and 26.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photospark.functions.bands import MAG_COLUMNS, REFERENCE_BAND, BandColumns
from photospark.functions.photometry import is_finite
from photospark.operators.preprocess import COORD_COLUMNS, ID_COLUMN, PRIMARY_COLUMN

#: Default cuts: reference band strictly below 24.5, every band in (16, 26).
REF_MAG_MAX = 24.5
MAG_MIN = 16.0
MAG_MAX = 26.0


def _all(conds):
    return reduce(lambda a, b: a & b, conds)


def complete_condition(columns, mag_columns: BandColumns = MAG_COLUMNS,
                       finite_inputs: bool = False) -> F.Column:
    """True when every checked column is present and holds a usable value.

    ``finite_inputs`` states that the columns are already NULL or finite (as
    the skinny table builds them), so a NULL test suffices; this keeps the
    generated code small once Spark inlines the magnitude expressions here.
    """
    conds = []
    for c in (ID_COLUMN, PRIMARY_COLUMN):
        if c in columns:
            conds.append(F.col(c).isNotNull())
    for c in (*COORD_COLUMNS, *mag_columns.all_columns()):
        if c in columns:
            conds.append(F.col(c).isNotNull() if finite_inputs else is_finite(c))
    return _all(conds)


def cuts_condition(mag_columns: BandColumns = MAG_COLUMNS, ref_max: float = REF_MAG_MAX,
                   mag_min: float = MAG_MIN, mag_max: float = MAG_MAX) -> F.Column:
    """Strict magnitude cuts; apply after :func:`complete_condition`."""
    ref = mag_columns.values[mag_columns.bands.index(REFERENCE_BAND)]
    conds = [F.col(ref) < F.lit(ref_max)]
    conds += [(F.col(c) > F.lit(mag_min)) & (F.col(c) < F.lit(mag_max))
              for c in mag_columns.values]
    return _all(conds)


def drop_incomplete(df: DataFrame, mag_columns: BandColumns = MAG_COLUMNS) -> DataFrame:
    return df.filter(complete_condition(df.columns, mag_columns))


def magnitude_cuts(df: DataFrame, mag_columns: BandColumns = MAG_COLUMNS,
                   ref_max: float = REF_MAG_MAX, mag_min: float = MAG_MIN,
                   mag_max: float = MAG_MAX) -> DataFrame:
    return df.filter(cuts_condition(mag_columns, ref_max, mag_min, mag_max))


def clean(df: DataFrame, mag_columns: BandColumns = MAG_COLUMNS, finite_inputs: bool = False,
          **cuts) -> DataFrame:
    """Drop incomplete rows, then apply the magnitude cuts (one filter)."""
    return df.filter(complete_condition(df.columns, mag_columns, finite_inputs)
                     & cuts_condition(mag_columns, **cuts))
