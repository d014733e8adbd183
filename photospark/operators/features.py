"""Estimator inputs from magnitude tables: limits, errors, colours, splits.

Magnitude conventions of labelled samples: 99 means not detected (the
magnitude is then replaced by the band's limiting magnitude), -99 means not
observed (the band is marked and left missing). NaN, infinities and NULL are
treated like a non-detection, and unusable errors become 0.1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photospark.functions.bands import BANDS, MAG_LIMITS
from photospark.functions.photometry import is_finite

NOT_DETECTED = 99.0
NOT_OBSERVED = -99.0
BAD_ERROR = 0.1
DEFAULT_TRAINFRAC = 0.75
DEFAULT_SEED = 1138


def prepare_features(df: DataFrame, limits: dict | None = None, bands=BANDS,
                     keep: tuple[str, ...] = ("source", "id")) -> DataFrame:
    """Band limits for non-detections, 0.1 for bad errors, colours.

    Output: ``keep`` columns, ``redshift`` (double, when present), per band
    ``mag_b`` and ``magerr_b`` (double), per band ``observed_b``,
    ``ref_mag`` and the colours of consecutive bands ``c_ug`` ... ``c_zy``.
    """
    limits = limits or MAG_LIMITS
    out = [F.col(k) for k in keep if k in df.columns]
    if "redshift" in df.columns:
        out.append(F.col("redshift").cast("double").alias("redshift"))
    mags, errs, obs = {}, {}, {}
    for b in bands:
        m = F.col(f"mag_{b}").cast("double")
        e = F.col(f"magerr_{b}").cast("double")
        observed = ~(F.coalesce(m == F.lit(NOT_OBSERVED), F.lit(False)))
        replaced = ~is_finite(m) | (m == F.lit(NOT_DETECTED))
        mags[b] = F.when(~observed, F.lit(None).cast("double")).when(
            replaced, F.lit(float(limits[b]))).otherwise(m)
        bad_err = replaced | ~is_finite(e) | (e <= F.lit(0.0))
        errs[b] = F.when(~observed, F.lit(None).cast("double")).when(
            bad_err, F.lit(BAD_ERROR)).otherwise(e)
        obs[b] = observed
    out += [mags[b].alias(f"mag_{b}") for b in bands]
    out += [errs[b].alias(f"magerr_{b}") for b in bands]
    out += [obs[b].alias(f"observed_{b}") for b in bands]
    staged = df.select(*out)
    extra = [F.col("mag_i").alias("ref_mag")]
    extra += [(F.col(f"mag_{a}") - F.col(f"mag_{b}")).alias(f"c_{a}{b}") for a, b in zip(bands, bands[1:])]
    return staged.select("*", *extra)


def split_flag(cols: list[str], trainfrac: float = DEFAULT_TRAINFRAC, seed: int = DEFAULT_SEED) -> Column:
    """True for training rows: a seeded hash of the row's values.

    The choice depends only on the values and the seed, never on
    partitioning or order, so copies of a row always land together.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return u < F.lit(float(trainfrac))


def train_split(df: DataFrame, trainfrac: float = DEFAULT_TRAINFRAC, seed: int = DEFAULT_SEED,
                cols: list[str] | None = None) -> DataFrame:
    """Add ``is_train``; ``cols`` (default all columns) feed the hash."""
    return df.withColumn("is_train", split_flag(cols or df.columns, trainfrac, seed))
