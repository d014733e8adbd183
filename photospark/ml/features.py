"""Feature columns shared by the learned estimators.

Features are the reference-band magnitude and the five colours of
consecutive bands. A missing value (an unobserved band) becomes a fixed
sentinel far outside the data, which tree learners treat as its own
region; magnitude errors come along for the methods that use them.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photospark.functions.bands import BANDS, MAG_LIMITS

MISSING = -99.0
FEATURES = ["f_ref", *[f"f_c{a}{b}" for a, b in zip(BANDS, BANDS[1:])]]


def detected(band: str) -> Column:
    """The band's magnitude, NULL for a non-detection (which has the band's limit as its magnitude)."""
    mag = F.col(f"mag_{band}")
    return F.when(mag != F.lit(MAG_LIMITS[band]), mag)


def magnitude_columns(mag=lambda b: F.col(f"mag_{b}"), missing: float | None = MISSING) -> dict[str, Column]:
    """Feature expressions from per-band magnitude expressions; ``missing`` stands for unknown colours."""
    out = {"f_ref": F.coalesce(mag("i"), F.lit(MAG_LIMITS["i"]))}
    for a, b in zip(BANDS, BANDS[1:]):
        out[f"f_c{a}{b}"] = F.coalesce(mag(a) - mag(b), F.lit(missing).cast("double"))
    return out


def with_features(df: DataFrame, mag=lambda b: F.col(f"mag_{b}"), missing: float | None = MISSING) -> DataFrame:
    """Add the feature columns (and nothing else) to ``df``."""
    return df.withColumns(magnitude_columns(mag, missing))


def one_task_per_core(rows: DataFrame) -> DataFrame:
    """``rows`` in no more partitions than the cluster has cores.

    Iterative training runs a task for each partition in every step, and each task reports to the driver.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def assemble(df: DataFrame, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol=out, handleInvalid="keep").transform(df)
