"""Photometry, cuts, chunking and coordinates on small made-up rows."""

import math

import numpy as np
import pytest

from photospark.functions.coords import galactic, healpix_ring_pixel
from photospark.functions.photometry import flux_err_to_mag_err, flux_to_mag, round_half_even
from photospark.operators import chunks, clean, preprocess


def test_flux_to_magnitude_examples(spark):
    rows = [(1000.0, 10.0), (100.0, 10.0), (0.0, 10.0), (-5.0, 10.0),
            (float("inf"), 10.0), (float("nan"), 10.0), (None, 10.0), (100.0, float("nan"))]
    df = spark.createDataFrame(rows, "f double, e double")
    got = df.select(flux_to_mag("f").alias("m"), flux_err_to_mag_err("f", "e").alias("s")).collect()
    assert got[0].m == pytest.approx(23.9) and got[0].s == pytest.approx(0.010857362, rel=1e-8)
    assert got[1].m == pytest.approx(26.4) and got[1].s == pytest.approx(0.108573620, rel=1e-8)
    for r in got[2:7]:
        assert r.m is None and r.s is None
    assert got[7].m == pytest.approx(26.4) and got[7].s is None


def test_round_half_even_matches_numpy(spark):
    vals = [i / 1000 + 0.0005 for i in range(2000)] + [2.675, -1.005, 0.125]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 3)).collect()]
    assert got == [float(x) for x in np.around(np.array(vals), 3)]


def test_dereddening_example(spark):
    df = spark.createDataFrame([tuple([24.0] * 6 + [0.1])],
                               ", ".join(f"mag_{b} double" for b in "ugrizy") + ", ebv double")
    row = preprocess.apply_dereddening(df).first()
    assert [round(row[f"mag_{b}"], 3) for b in "ugrizy"] == [23.519, 23.636, 23.73, 23.794, 23.842, 23.869]


def test_cuts_are_strict_and_nan_is_dropped(spark):
    good = [20.0] * 6
    cases = [good, [20, 20, 20, 24.5, 20, 20], [16, 20, 20, 20, 20, 20], [20, 20, 20, 20, 20, 26],
             [20, 20, float("nan"), 20, 20, 20]]
    rows = [(1, 1.0, 1.0, True, *map(float, c), *[0.1] * 6) for c in cases]
    schema = ("objectId long, coord_ra double, coord_dec double, detect_isPrimary boolean, "
              + ", ".join(f"mag_{b} double" for b in "ugrizy") + ", "
              + ", ".join(f"magerr_{b} double" for b in "ugrizy"))
    assert clean.clean(spark.createDataFrame(rows, schema)).count() == 1


def _plan_sizes(spark, n, rows):
    df = spark.createDataFrame([("dir/a.parquet",)] * n, "source string")
    return [r.n_rows for r in chunks.chunk_plan(df, rows).orderBy("chunk").collect()]


def test_chunk_sizes(spark):
    assert _plan_sizes(spark, 10, 4) == [4, 4, 2]
    assert _plan_sizes(spark, 9, 3) == [3, 3, 3]
    counts = spark.createDataFrame([("x/y.parquet", 360000)], "source string, n_rows long")
    k = math.ceil(360000 / 150000)
    assert k == 3 and math.ceil(360000 / k) == 120000


def test_chunks_with_copies_match_row_numbers(spark):
    """Copies straddling a chunk edge are split exactly like consecutive rows."""
    rows = [("a/f1.parquet", i) for i in range(11)] + [("a/f1.parquet", 3)] * 3 \
        + [("b/f2.parquet", i) for i in range(5)]
    df = spark.createDataFrame(rows, "source string, row_index long")
    got = sorted((r.source, r.row_index, r.chunk) for r in chunks.assign_chunks(df, 4, bucket_rows=3).collect())
    want = []
    for src in ("a/f1.parquet", "b/f2.parquet"):
        idx = sorted(r for s, r in rows if s == src)
        n = len(idx)
        k = math.ceil(n / 4)
        size = math.ceil(n / k)
        want += [(src, r, p // size) for p, r in enumerate(idx)]
    assert got == sorted(want)
    names = {r.output_name for r in chunks.assign_chunks(df, 4).collect()}
    assert "f1-part0.hdf5" in names and "f2-part1.hdf5" in names


def test_galactic_centre_and_pole(spark):
    df = spark.createDataFrame([(266.40499, -28.93617), (192.85948, 27.12825), (float("nan"), 1.0)],
                               "ra double, dec double")
    l_col, b_col = galactic("ra", "dec")
    rows = df.select(l_col.alias("l"), b_col.alias("b")).collect()
    assert min(rows[0].l, 360 - rows[0].l) < 1e-3 and abs(rows[0].b) < 1e-3
    assert rows[1].b == pytest.approx(90.0, abs=1e-6)
    assert rows[2].l is None and rows[2].b is None


def test_healpix_pixels_have_equal_area(spark):
    """Uniform points on the sphere fill the 12 nside^2 pixels evenly."""
    nside = 4
    rng = np.random.default_rng(7)
    n = 192000
    lon = rng.uniform(0, 360, n)
    lat = np.degrees(np.arcsin(rng.uniform(-1, 1, n)))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(lon, lat)], "l double, b double")
    counts = [r[1] for r in df.select(healpix_ring_pixel("l", "b", nside).alias("p"))
              .groupBy("p").count().collect()]
    assert len(counts) == 12 * nside * nside
    expected = n / (12 * nside * nside)
    assert max(abs(c - expected) for c in counts) < 6 * math.sqrt(expected)


def test_healpix_known_pixels(spark):
    # The north pole lies in pixel 0..3, the south pole in the last four, and
    # (l=0, b=0) on the equator belt of ring scheme nside=1 is pixel 4.
    df = spark.createDataFrame([(45.0, 89.9), (45.0, -89.9), (0.0, 0.0)], "l double, b double")
    got = [r[0] for r in df.select(healpix_ring_pixel("l", "b", 1)).collect()]
    assert got[0] in range(0, 4) and got[1] in range(8, 12) and got[2] == 4


def test_missing_coordinates_only_warn_and_missing_flux_fails(spark, caplog):
    import logging
    import pytest
    cols = [f"{b}_cModelFlux" for b in "ugrizy"] + [f"{b}_cModelFluxErr" for b in "ugrizy"]
    df = spark.createDataFrame([tuple([1000.0] * 12)], ", ".join(f"{c} double" for c in cols))
    with caplog.at_level(logging.WARNING):
        out = preprocess.skinny_columns(df)
    assert "coord_ra" not in out.columns and out.first().mag_i == pytest.approx(23.9)
    assert "lacks" in caplog.text
    with pytest.raises(preprocess.MissingColumnsError):
        preprocess.skinny_columns(df.drop("g_cModelFluxErr"))
