"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from importlib import resources

import duckdb

TABLES = ("catalog_objects", "spec_sample", "pdf_files", "pdf_estimates", "log_lines",
          "run_commands", "run_files", "dust_sfd", "dust_healpix", "sed_templates")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def reference_sql(name: str) -> str:
    return resources.files("photospark.plans").joinpath("sql", f"{name}.sql").read_text()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.4e}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare_rows(spark_rows, ref_rows, rel=1e-9, abs_tol=1e-9):
    """Multiset comparison with a float tolerance; returns a message or None."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_sort_key)
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if not _close(a, b, rel, abs_tol):
            return f"row {i} differs:\n  spark  {a}\n  duckdb {b}"
    return None


def compare_with_sql(df, data_dir: str, sql: str, rel=1e-9, abs_tol=1e-9):
    cols, ref = duckdb_rows(data_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: {df.columns} vs {cols}"
    rows = [tuple(r) for r in df.collect()]
    return compare_rows(rows, ref, rel, abs_tol)
