"""Grouped (nested) tables, such as labelled spectroscopic samples.

A grouped file keeps its datasets under named groups, e.g. a
``photometry`` struct with ``id``, ``redshift``, ``mag_{band}_lsst`` and
``mag_err_{band}_lsst`` fields. :func:`scan_group` selects one group and
:func:`standardize_names` flattens every group to root-level columns with
the standard magnitude names.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def standard_name(name: str) -> str:
    """Drop a trailing ``_lsst`` and spell ``mag_err`` as ``magerr``."""
    name = re.sub(r"_lsst$", "", name)
    return name.replace("mag_err", "magerr")


def _leaves(schema: T.StructType, prefix: tuple[str, ...] = ()):
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            yield from _leaves(field.dataType, path)
        else:
            yield path


class NameCollisionError(ValueError):
    """Two fields would get the same name after flattening."""


def standardize_names(df: DataFrame, keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Flatten all groups to the root under standard names, types kept.

    Columns in ``keep`` stay as they are and first. Raises
    :class:`NameCollisionError` when two renamed fields would collide.
    """
    cols, seen = [], {}
    for k in keep:
        if k in df.columns:
            cols.append(F.col(k))
            seen[k] = (k,)
    for path in _leaves(df.schema):
        if len(path) == 1 and path[0] in keep:
            continue
        new = standard_name(path[-1])
        if new in seen:
            raise NameCollisionError(f"{'/'.join(path)} and {'/'.join(seen[new])} both become {new}")
        seen[new] = path
        cols.append(F.col(".".join(f"`{p}`" for p in path)).alias(new))
    return df.select(*cols)


def scan_group(df: DataFrame, group: str | None = None, keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """The table under ``group`` (root when None), flattened and renamed."""
    if group is None:
        return standardize_names(df, keep)
    if group not in df.columns:
        raise ValueError(f"no group {group!r} in the table")
    sub = df.select(*[k for k in keep if k in df.columns], F.col(group))
    return standardize_names(sub, keep)
