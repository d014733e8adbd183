"""Every job that has reference SQL beside it matches DuckDB on the small tables."""

import importlib
import os
from importlib import resources

import pytest

from helpers import compare_with_sql, reference_sql

JOB_MODULES = ["photospark.plans.catalog", "photospark.plans.logs", "photospark.plans.pdfs",
               "photospark.plans.sample", "photospark.plans.runs"]


def _jobs():
    names = sorted(p.name[:-4] for p in resources.files("photospark.plans").joinpath("sql").iterdir()
                   if p.name.endswith(".sql"))
    out = []
    for name in names:
        for mod in JOB_MODULES:
            m = importlib.import_module(mod)
            if hasattr(m, name):
                out.append((name, m))
                break
    return out


@pytest.mark.parametrize("name,module", _jobs(), ids=[n for n, _ in _jobs()])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, module, folder):
    data_dir = os.path.join(data_root, folder)
    msg = compare_with_sql(getattr(module, name)(spark, data_dir), data_dir, reference_sql(name))
    assert msg is None, msg
