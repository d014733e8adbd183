"""A colour-cell estimator: the redshift histogram of a cell of colour space.

This small algorithm shows how a user adds an estimator under a new name:
subclass :class:`PhotoZEstimator` and :class:`PhotoZModel` and call
:func:`register`. An object gets the redshift histogram of the labelled rows
in its cell, or that of all labelled rows when its cell has none. Training is
one Spark aggregation and estimation one join; the cell table stays in Spark,
however many cells there are. Up to :data:`MAX_BROADCAST_CELLS` cells go to the
objects, which then need no shuffle, however many of them share a cell.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photospark.functions.bands import BANDS
from photospark.functions.grid import DEFAULT_GRID, grid_literal
from photospark.ml.base import PhotoZEstimator, PhotoZModel, register
from photospark.session import materialize


#: About 100 MB of histograms.
MAX_BROADCAST_CELLS = 40_000


#: The trapezoid rule counts the first and the last point half.
_ENDS = np.array([0.5] + [1.0] * (len(DEFAULT_GRID) - 2) + [0.5])


def _cell(width: float) -> F.Column:
    """The cell of an object: the whole multiple of ``width`` below each colour."""
    return F.array(*[F.floor((F.col(f"mag_{a}") - F.col(f"mag_{b}")) / F.lit(width)).cast("long")
                     for a, b in zip(BANDS, BANDS[1:])])


def _histograms(labels: DataFrame, *keys: str) -> DataFrame:
    """Per key, the labels' histogram on the grid with unit area (``_yvals``) and its mode (``_zmode``)."""
    # The nearest grid point, the lower one on a tie, the end point outside the grid.
    point = F.least(F.greatest(F.ceil(F.col("redshift") * 100 - 0.5), F.lit(0)), F.lit(len(DEFAULT_GRID) - 1))
    counts = labels.groupBy(*keys, point.cast("int").alias("point")).count()
    by_point = F.map_from_entries(F.collect_list(F.struct("point", F.col("count").cast("double"))))
    # The area and the mode are sums over the counts: worked out from the finished
    # histogram, they would be worked out again for each of its points.
    width = F.element_at(F.array(*[F.lit(float(w)) for w in np.gradient(DEFAULT_GRID) * _ENDS]), F.col("point") + 1)
    found = counts.groupBy(*keys).agg(by_point.alias("n"), F.sum(F.col("count") * width).alias("area"),
                                      F.max_by("point", F.struct("count", -F.col("point"))).alias("mode"))
    y = F.transform(F.sequence(F.lit(0), F.lit(len(DEFAULT_GRID) - 1)),
                    lambda i: F.coalesce(F.try_element_at("n", i), F.lit(0.0)) / F.col("area"))
    return found.select(*keys, y.alias("_yvals"), F.element_at(grid_literal(), F.col("mode") + 1).alias("_zmode"))


class ColorCellModel(PhotoZModel):
    algorithm = "colorcell"

    def __init__(self, params=None, state=None, cells: DataFrame | None = None):
        super().__init__(params, state)
        self.cells = cells

    def _transform(self, dataset: DataFrame) -> DataFrame:
        everything = [float(v) for v in self.state["yvals"]]
        cells = F.broadcast(self.cells) if self.cells.count() <= MAX_BROADCAST_CELLS else self.cells
        out = dataset.withColumn("_cell", _cell(float(self.params_["width"]))).join(cells, "_cell", "left")
        return out.withColumns({
            "zmode": F.coalesce("_zmode", F.lit(float(self.state["zmode"]))),
            "yvals": F.coalesce("_yvals", F.array(*[F.lit(v) for v in everything]))}
        ).drop("_cell", "_zmode", "_yvals")

    def save(self, path: str) -> None:
        super().save(path)
        self.cells.write.mode("overwrite").parquet(os.path.join(path, "cells"))

    @classmethod
    def from_saved(cls, spark, path: str, params: dict, state: dict) -> "ColorCellModel":
        return cls(params, state, spark.read.parquet(os.path.join(path, "cells")))


class ColorCellEstimator(PhotoZEstimator):
    algorithm = "colorcell"
    defaults = {"width": 0.5}
    model_class = ColorCellModel

    def _fit(self, dataset: DataFrame) -> ColorCellModel:
        labels = dataset.select("redshift", _cell(float(self.params_["width"])).alias("_cell")).where(
            "redshift is not null and not isnan(redshift) and not exists(_cell, c -> c is null)")
        every = _histograms(labels).first()
        if every is None:
            raise ValueError("no labelled row has a redshift and all colours")
        state = {"grid": np.asarray(DEFAULT_GRID, dtype=float), "yvals": np.array(every["_yvals"]),
                 "zmode": every["_zmode"]}
        return ColorCellModel(dict(self.params_), state, materialize(_histograms(labels, "_cell"), "colour-cells"))


def register_colorcell() -> None:
    register("colorcell", ColorCellEstimator, ColorCellModel)
