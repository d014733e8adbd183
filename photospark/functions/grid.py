"""Redshift grids and array-column helpers for PDFs.

The default grid has 301 points ``i * 0.01`` for ``i = 0 .. 300`` on
[0, 3]. Points are built as ``i * 0.01`` (not ``i / 100``) so that they
equal an evenly spaced float grid bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_POINTS = 301
DEFAULT_STEP = 0.01
GRID_END = 3.0


def even_grid(points: int = DEFAULT_POINTS) -> tuple[float, ...]:
    """``points`` evenly spaced redshifts from 0 to 3."""
    if points < 2:
        raise ValueError(f"a grid needs 2 points or more, not {points}")
    return tuple(float(i) * (GRID_END / (points - 1)) for i in range(points))


DEFAULT_GRID = even_grid()


def grid_literal(grid=DEFAULT_GRID) -> Column:
    return F.array(*[F.lit(float(v)) for v in grid])


def edge(i, step: float = DEFAULT_STEP) -> Column:
    """Bin edge ``i * step`` as a double, the same value as the Python grid."""
    i = F.col(i) if isinstance(i, str) else i
    return i.cast("double") * F.lit(step)


def bin_index(z, n_bins: int = DEFAULT_POINTS - 1, step: float = DEFAULT_STEP) -> Column:
    """Bin of ``z`` with edges ``i * step``: ``e_i <= z < e_(i+1)``.

    The last bin is closed, so ``z = n_bins * step`` falls in it. Values
    outside the edges, NULL and NaN give NULL. A first guess from division
    is corrected against the actual edges, so values on or beside an edge
    are never misplaced.
    """
    z = F.col(z) if isinstance(z, str) else z
    top = float(n_bins) * step
    ok = z.isNotNull() & ~F.isnan(z) & (z >= F.lit(0.0)) & (z <= F.lit(top))
    guess = F.least(F.greatest(F.floor(z / F.lit(step)).cast("long"), F.lit(0)), F.lit(n_bins - 1))
    down = F.when(z < edge(guess, step), guess - 1).otherwise(guess)
    fixed = F.when((down < n_bins - 1) & (z >= edge(down + 1, step)), down + 1).otherwise(down)
    return F.when(ok, fixed)


def trapezoid(y, x) -> Column:
    """Trapezoid integral of array ``y`` over array ``x`` (same length)."""
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    idx = F.sequence(F.lit(1), F.size(y) - 1)
    return F.when(F.size(y) >= 2, F.aggregate(
        idx, F.lit(0.0),
        lambda acc, i: acc + (F.element_at(x, i + 1) - F.element_at(x, i))
        * (F.element_at(y, i + 1) + F.element_at(y, i)) / F.lit(2.0))).otherwise(F.lit(0.0))


def has_nan(arr) -> Column:
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.exists(arr, lambda v: F.isnan(v))


def has_non_finite(arr) -> Column:
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.exists(arr, lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))


def first_argmax(arr) -> Column:
    """1-based position of the first maximum; NULL for NULL, empty or NaN."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    ok = arr.isNotNull() & (F.size(arr) > 0) & ~has_nan(arr)
    return F.when(ok, F.array_position(arr, F.array_max(arr)).cast("int"))
