"""Column expressions for photometry: flux to magnitude, rounding, cuts.

All functions return ``Column`` expressions, so they compile into the same
whole-stage-generated code as the scan that feeds them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from photospark.functions.bands import ZERO_POINT

_LN10 = math.log(10.0)
_INF = float("inf")


def is_finite(c) -> Column:
    """True for a number that is neither NULL, NaN nor +/-infinity.

    Spark orders NaN above every number and treats ``NaN = NaN`` as true, so
    every comparison on raw values must be guarded by this first.
    """
    c = F.col(c) if isinstance(c, str) else c
    # NaN compares above +inf in Spark, so two comparisons exclude NaN and
    # both infinities; coalesce makes NULL give false rather than NULL.
    return F.coalesce((c > F.lit(-_INF)) & (c < F.lit(_INF)), F.lit(False))


def finite_or_null(c) -> Column:
    """The value when finite, else NULL (NaN and infinities become missing)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_finite(c), c)


def flux_to_mag(flux, zero_point: float = ZERO_POINT) -> Column:
    """``zero_point - 2.5 log10(flux)``; NULL unless the flux is finite and > 0."""
    flux = F.col(flux) if isinstance(flux, str) else flux
    return F.when((flux > 0) & (flux < F.lit(_INF)),
                  F.lit(zero_point) - F.lit(2.5) * F.log10(flux))


def flux_err_to_mag_err(flux, flux_err) -> Column:
    """``flux_err / (0.4 ln(10) flux)``, from the original flux.

    NULL unless the flux is finite and > 0 and the error is finite; the
    guard also keeps ANSI mode from raising on a division by zero.
    """
    flux = F.col(flux) if isinstance(flux, str) else flux
    flux_err = F.col(flux_err) if isinstance(flux_err, str) else flux_err
    ok = (flux > 0) & (flux < F.lit(_INF)) & is_finite(flux_err)
    return F.when(ok, flux_err / (F.lit(0.4 * _LN10) * flux))


def round_half_even(c, decimals: int) -> Column:
    """Round to ``decimals`` places, ties to even, as NumPy's ``around`` does.

    ``round`` rounds ties away from zero and ``bround`` rounds the exact
    decimal value; ``rint(x * 10^n) / 10^n`` reproduces NumPy bit for bit.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def deredden(mag, ebv, extinction: float) -> Column:
    """Dust-corrected magnitude ``mag - ebv * A``; NULL when ebv is NULL."""
    mag = F.col(mag) if isinstance(mag, str) else mag
    ebv = F.col(ebv) if isinstance(ebv, str) else ebv
    return mag - ebv * F.lit(extinction)
