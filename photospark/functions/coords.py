"""Sky-coordinate column expressions used by the dust-map lookups.

* ICRS (ra, dec) to Galactic (l, b), with the north Galactic pole at
  RA 192.85948 deg, Dec 27.12825 deg and the celestial pole at l = 122.93192 deg.
* The HEALPix ring-scheme pixel of a direction (Gorski et al. 2005).
* The Lambert zenithal equal-area projection of the two polar reddening
  images (Schlegel, Finkbeiner and Davis 1998).

Everything is a JVM column expression; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from photospark.functions.photometry import is_finite

#: Galactic frame constants in degrees: pole right ascension and declination,
#: and the Galactic longitude of the celestial pole.
NGP_RA = 192.85948
NGP_DEC = 27.12825
L_CELESTIAL_POLE = 122.93192


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def galactic(ra, dec) -> tuple[Column, Column]:
    """Galactic longitude in [0, 360) and latitude, both in degrees.

    NULL when either input is NULL, NaN or infinite.
    """
    ra, dec = _col(ra), _col(dec)
    ok = is_finite(ra) & is_finite(dec)
    dec_r = F.radians(dec)
    dra = F.radians(ra - F.lit(NGP_RA))
    sin_dp = math.sin(math.radians(NGP_DEC))
    cos_dp = math.cos(math.radians(NGP_DEC))
    sin_b = F.sin(dec_r) * F.lit(sin_dp) + F.cos(dec_r) * F.lit(cos_dp) * F.cos(dra)
    # Clamp against rounding just outside [-1, 1] before asin.
    sin_b = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sin_b))
    b = F.degrees(F.asin(sin_b))
    y = F.cos(dec_r) * F.sin(dra)
    x = F.sin(dec_r) * F.lit(cos_dp) - F.cos(dec_r) * F.lit(sin_dp) * F.cos(dra)
    l_raw = F.lit(L_CELESTIAL_POLE) - F.degrees(F.atan2(y, x))
    l_deg = F.pmod(l_raw, F.lit(360.0))
    # pmod can return 360 exactly for a tiny negative input; fold it to 0.
    l_deg = F.when(l_deg >= 360.0, l_deg - 360.0).otherwise(l_deg)
    return F.when(ok, l_deg), F.when(ok, b)


def healpix_ring_pixel(l_deg, b_deg, nside: int) -> Column:
    """HEALPix ring-scheme pixel holding longitude ``l`` and latitude ``b``.

    The direction has colatitude ``90 - b`` and longitude ``l``. Pixel numbers
    lie in ``[0, 12 nside^2)``. NULL when either angle is NULL.
    """
    l_deg, b_deg = _col(l_deg), _col(b_deg)
    n = F.lit(nside).cast("long")
    z = F.sin(F.radians(b_deg))          # cos(colatitude)
    za = F.abs(z)
    tt = F.pmod(F.radians(l_deg) / F.lit(math.pi / 2.0), F.lit(4.0))  # in [0, 4)

    # Equatorial belt, |z| <= 2/3.
    temp1 = F.lit(float(nside)) * (F.lit(0.5) + tt)
    temp2 = F.lit(float(nside)) * z * F.lit(0.75)
    jp = F.floor(temp1 - temp2).cast("long")
    jm = F.floor(temp1 + temp2).cast("long")
    ir = n + F.lit(1) + jp - jm
    kshift = F.lit(1) - F.pmod(ir, F.lit(2))
    ip_eq = F.pmod(F.floor((jp + jm - n + kshift + F.lit(1)) / F.lit(2)).cast("long"),
                   F.lit(4) * n)
    pix_eq = n * (n - F.lit(1)) * F.lit(2) + (ir - F.lit(1)) * F.lit(4) * n + ip_eq

    # Polar caps.
    tp = tt - F.floor(tt)
    tmp = F.lit(float(nside)) * F.sqrt(F.lit(3.0) * (F.lit(1.0) - za))
    jp_c = F.floor(tp * tmp).cast("long")
    jm_c = F.floor((F.lit(1.0) - tp) * tmp).cast("long")
    ir_c = jp_c + jm_c + F.lit(1)
    ip_c = F.pmod(F.floor(tt * ir_c).cast("long"), F.lit(4) * ir_c)
    pix_north = F.lit(2) * ir_c * (ir_c - F.lit(1)) + ip_c
    pix_south = F.lit(12) * n * n - F.lit(2) * ir_c * (ir_c + F.lit(1)) + ip_c
    pix_cap = F.when(z > 0, pix_north).otherwise(pix_south)

    pix = F.when(za <= F.lit(2.0 / 3.0), pix_eq).otherwise(pix_cap)
    return F.when(l_deg.isNotNull() & b_deg.isNotNull(), pix.cast("long"))


def sfd_projection(l_deg, b_deg, half_width: float):
    """Hemisphere and fractional pixel position in a polar reddening image.

    Returns ``(hemisphere, x, y)`` columns: hemisphere is +1 for ``b >= 0``
    and -1 otherwise; ``x`` and ``y`` are the zenithal equal-area pixel
    coordinates, with ``half_width`` half the image width in pixels.
    """
    l_deg, b_deg = _col(l_deg), _col(b_deg)
    n = F.when(b_deg >= 0, F.lit(1)).otherwise(F.lit(-1))
    c = F.lit(float(half_width))
    l_r, b_r = F.radians(l_deg), F.radians(b_deg)
    rho = F.sqrt(F.greatest(F.lit(0.0), F.lit(1.0) - n * F.sin(b_r)))
    x = c * rho * F.cos(l_r) + c - F.lit(0.5)
    y = -c * n * rho * F.sin(l_r) + c - F.lit(0.5)
    return n, x, y
