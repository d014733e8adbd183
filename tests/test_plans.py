"""Physical plans stay lean: pruned scans, no shuffle where none is needed."""

from photospark.plans import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_primary_clean_photometry_is_one_scan(spark, sf001):
    plan = _plan(catalog.primary_clean_photometry(spark, sf001))
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert "refExtendedness" not in plan and "tract" not in plan


def test_row_counts_read_only_source(spark, sf001):
    plan = _plan(catalog.count_catalog_rows(spark, sf001))
    assert "ReadSchema: struct<source:string>" in plan


def test_estimates_meet_grids_without_shuffle(spark, sf001):
    from photospark.plans import pdfs
    plan = _plan(pdfs.pdf_mode(spark, sf001))
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    # The only shuffle de-duplicates grids of the file table; estimates are broadcast-joined.
    assert all("_gid" in line for line in exchanges)
    assert plan.count("BroadcastHashJoin") == 2


def test_each_object_is_fitted_once(spark, sf001):
    from photospark.plans.estimation import redshift_distribution
    plan = redshift_distribution(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
