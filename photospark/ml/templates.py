"""Template-fitting estimators: flat-prior fit, BPZ-style prior, LePhare-style fit.

An object's fluxes ``f_b = 10^(-0.4 mag_b)`` are compared with each template
row's fluxes ``t_b`` at the best amplitude:

    chi2 = sum f^2/s^2 - (sum f t/s^2)^2 / (sum t^2/s^2),

with ``s_b = 0.4 ln(10) f_b sqrt(max(err_b, 0.005)^2 + 0.01^2)`` (an error
floor and a zero-point error). Bands without a usable magnitude drop out
of the sums. The template table is a fixed-size reference table: it is
collected once (after a size check) and shipped with the kernel, while the
catalog stays distributed and is processed batch by batch.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photospark.functions.bands import BANDS
from photospark.functions.grid import even_grid
from photospark.ml.base import (PDF_OUTPUTS, ParameterError, PhotoZEstimator,
                                PhotoZModel, normalise_rows, register, rowdot,
                                trapezoid_rows)

ERROR_FLOOR = 0.005
ZERO_POINT_ERROR = 0.01
MAX_TEMPLATE_ROWS = 2_000_000
FLUX_COLUMNS = [f"flux_{b}" for b in BANDS]
_K = 0.4 * math.log(10.0)


class TemplateTableTooLarge(ValueError):
    pass


def collect_templates(sed: DataFrame, kinds=("galaxy", "qso", "star"),
                      max_rows: int = MAX_TEMPLATE_ROWS) -> dict:
    """Template rows of the given kinds as NumPy arrays, size-checked first.

    Rows are ordered by (kind, z, template_id), so a first minimum over a kind
    prefers the smaller redshift, then the smaller template id.
    """
    sel = sed.filter(F.col("kind").isin(*kinds))
    n = sel.count()
    if n > max_rows:
        raise TemplateTableTooLarge(f"{n} template rows exceed the limit of {max_rows}")
    rows = sel.select("template_id", "kind", "z_idx", "z", *FLUX_COLUMNS).collect()
    rows.sort(key=lambda r: (r["kind"], r["z"], r["template_id"]))
    return {
        "template_id": np.array([r["template_id"] for r in rows], dtype=float),
        "kind": np.array([r["kind"] for r in rows]),
        "z_idx": np.array([r["z_idx"] for r in rows], dtype=float),
        "z": np.array([r["z"] for r in rows], dtype=float),
        "flux": np.array([[r[c] for c in FLUX_COLUMNS] for r in rows], dtype=float),
    }


def galaxy_cube(tpl: dict) -> dict:
    """Galaxy templates arranged as (template, grid point, band)."""
    g = tpl["kind"] == "galaxy"
    ids = np.unique(tpl["template_id"][g])
    zidx = np.unique(tpl["z_idx"][g])
    zvals = np.zeros(len(zidx))
    cube = np.full((len(ids), len(zidx), len(BANDS)), np.nan)
    id_pos = {v: i for i, v in enumerate(ids)}
    z_pos = {v: i for i, v in enumerate(zidx)}
    for tid, zi, z, fl in zip(tpl["template_id"][g], tpl["z_idx"][g], tpl["z"][g], tpl["flux"][g]):
        cube[id_pos[tid], z_pos[zi]] = fl
        zvals[z_pos[zi]] = z
    return {"ids": ids, "grid": zvals, "cube": cube}


def on_grid(cube: dict, points: int | None) -> dict:
    """The galaxy templates on an even grid of ``points`` redshifts; None keeps their own grid.

    Between two template redshifts the fluxes are interpolated.
    """
    old = cube["grid"]
    if points is None or (points == len(old) and np.allclose(old, even_grid(points), atol=1e-9)):
        return cube
    grid = np.array(even_grid(points))
    low = np.clip(np.searchsorted(old, grid + 1e-9, side="right") - 1, 0, len(old) - 2)
    part = (grid - old[low]) / (old[low + 1] - old[low])
    part = np.where(np.abs(part - np.round(part)) < 1e-6, np.round(part), part).clip(0, 1)[None, :, None]
    fluxes = np.where(part == 0, cube["cube"][:, low], np.where(
        part == 1, cube["cube"][:, low + 1], (1 - part) * cube["cube"][:, low] + part * cube["cube"][:, low + 1]))
    return {"ids": cube["ids"], "grid": grid, "cube": fluxes}


def fluxes_and_weights(mags: np.ndarray, errs: np.ndarray, offsets=None):
    """Object fluxes and inverse variances; unusable bands get weight 0."""
    if offsets is not None:
        mags = mags + np.asarray(offsets)[None, :]
    ok = np.isfinite(mags) & np.isfinite(errs)
    m = np.where(ok, mags, 0.0)
    e = np.where(ok, errs, 1.0)
    f = np.power(10.0, -0.4 * m)
    s = np.maximum(e, ERROR_FLOOR)
    sig = _K * f * np.sqrt(s * s + ZERO_POINT_ERROR ** 2)
    w = np.where(ok, 1.0 / (sig * sig), 0.0)
    return np.where(ok, f, 0.0), w


def chi2(f: np.ndarray, w: np.ndarray, tflux: np.ndarray) -> np.ndarray:
    """chi-square of each object (rows) against each template row (columns)."""
    a = (f * f * w).sum(axis=1)
    b = rowdot(f * w, tflux.T)
    c = rowdot(w, (tflux * tflux).T)
    with np.errstate(divide="ignore", invalid="ignore"):
        out = a[:, None] - b * b / c
    return np.where(c > 0, out, np.inf)


def pdf_from_chi2(chi: np.ndarray, grid: np.ndarray, prior=None) -> tuple[np.ndarray, np.ndarray]:
    """Sum over templates of exp(-(chi2 - min)/2) (times a prior), normalised.

    ``chi`` is (objects, templates, grid points). Returns (zmode, pdf).
    """
    m = np.min(chi.reshape(chi.shape[0], -1), axis=1)
    like = np.exp(-0.5 * (chi - m[:, None, None]))
    if prior is not None:
        like = like * prior
    pdf = normalise_rows(like.sum(axis=1), grid)
    zmode = grid[np.argmax(pdf, axis=1)]
    return zmode, pdf


class TemplateFitModel(PhotoZModel):
    """Flat-prior template fit over the galaxy templates."""

    algorithm = "template"

    def kernel(self, X):
        nb = len(BANDS)
        f, w = fluxes_and_weights(X[:, :nb], X[:, nb:], self.state.get("offsets"))
        cube = self.state["cube"]
        nt, nz, _ = cube.shape
        chi = chi2(f, w, cube.reshape(nt * nz, nb)).reshape(len(f), nt, nz)
        zmode, pdf = pdf_from_chi2(chi, self.state["grid"])
        return {"zmode": zmode, "yvals": pdf}


class TemplateFitEstimator(PhotoZEstimator):
    """Builds a :class:`TemplateFitModel` from a template table (no labels needed)."""

    algorithm = "template"
    defaults = {"nzbins": None}
    model_class = TemplateFitModel

    def __init__(self, templates: DataFrame | None = None, **kw):
        super().__init__(**kw)
        self.templates = templates

    def _fit(self, dataset):
        cube = on_grid(galaxy_cube(collect_templates(self.templates, ("galaxy",))), self.params_["nzbins"])
        return TemplateFitModel(dict(self.params_), {"cube": cube["cube"], "grid": cube["grid"], "ids": cube["ids"]})


def template_fit_model(sed: DataFrame) -> TemplateFitModel:
    cube = galaxy_cube(collect_templates(sed, ("galaxy",)))
    return TemplateFitModel({}, {"cube": cube["cube"], "grid": cube["grid"], "ids": cube["ids"]})


# --- LePhare-style best fits ---------------------------------------------------

LEPHARE_OUTPUTS = [
    T.StructField("Z_BEST", T.DoubleType()), T.StructField("CHI_BEST", T.DoubleType()),
    T.StructField("ZQ_BEST", T.DoubleType()), T.StructField("CHI_QSO", T.DoubleType()),
    T.StructField("MOD_STAR", T.LongType()), T.StructField("CHI_STAR", T.DoubleType())]


def _best(chi: np.ndarray, sel: np.ndarray, values: np.ndarray):
    if not sel.any():
        n = chi.shape[0]
        return np.full(n, np.nan), np.full(n, np.nan)
    sub = chi[:, sel]
    idx = np.argmin(sub, axis=1)
    return values[sel][idx], sub[np.arange(len(sub)), idx]


class LephareModel(PhotoZModel):
    """Best galaxy, quasar and star fits, and a galaxy PDF from the chi-square."""

    algorithm = "lephare"

    def outputs(self):
        return LEPHARE_OUTPUTS + ([] if self.params_.get("summary_only") else PDF_OUTPUTS)

    def kernel(self, X):
        nb = len(BANDS)
        f, w = fluxes_and_weights(X[:, :nb], X[:, nb:], self.state.get("offsets"))
        kind = self.state["kind"]
        chi = chi2(f, w, self.state["flux"])
        zg, cg = _best(chi, kind == 0, self.state["z"])
        zq, cq = _best(chi, kind == 1, self.state["z"])
        ms, cs = _best(chi, kind == 2, self.state["template_id"])
        out = {"Z_BEST": zg, "CHI_BEST": cg, "ZQ_BEST": zq, "CHI_QSO": cq,
               "MOD_STAR": np.where(np.isfinite(ms), ms, -1).astype(np.int64), "CHI_STAR": cs}
        if not self.params_.get("summary_only"):
            grid = self.state["grid"]
            gsel = kind == 0
            zi = np.searchsorted(grid, self.state["z"][gsel])
            # Minimum chi-square over galaxy templates at each grid point.
            cmin = np.full((len(f), len(grid)), np.inf)
            gchi = chi[:, gsel]
            for j in range(len(grid)):
                cols = zi == j
                if cols.any():
                    cmin[:, j] = gchi[:, cols].min(axis=1)
            like = np.exp(-0.5 * (cmin - cg[:, None]))
            pdf = normalise_rows(like, grid)
            out["yvals"] = pdf
            out["zmode"] = grid[np.argmax(pdf, axis=1)]
        return out


def lephare_state(sed: DataFrame) -> dict:
    tpl = collect_templates(sed)
    kind = np.select([tpl["kind"] == "galaxy", tpl["kind"] == "qso", tpl["kind"] == "star"],
                     [0, 1, 2], -1).astype(float)
    grid = np.unique(tpl["z"][tpl["kind"] == "galaxy"])
    return {"flux": tpl["flux"], "z": tpl["z"], "template_id": tpl["template_id"], "kind": kind,
            "grid": grid, "offsets": np.zeros(len(BANDS))}


def lephare_model(sed: DataFrame, offsets=None, summary_only: bool = False) -> LephareModel:
    state = lephare_state(sed)
    if offsets is not None:
        state["offsets"] = np.asarray(offsets, dtype=float)
    return LephareModel({"summary_only": summary_only}, state)


def best_template_at_truth(train: DataFrame, sed: DataFrame, step: float = 0.01) -> DataFrame:
    """Each training object's best galaxy template at its known redshift.

    A Spark job: objects are matched to the template rows at the grid point
    nearest their redshift by an equi-join on the grid index (the template
    table is fixed-size and broadcast), chi-square is a column expression and
    ``min_by`` picks the template. Adds ``template_id``, ``amp`` (best
    amplitude) and, per band, the model magnitude ``model_<b>``.
    """
    gal = sed.filter(F.col("kind") == "galaxy").select("template_id", "z_idx", *FLUX_COLUMNS)
    # A row id keeps whole-row copies apart in the per-object aggregation.
    # A redshift beyond the grid takes its end point, as in the learned estimators.
    last = gal.agg(F.max("z_idx")).first()[0] or 0
    nearest = F.round(F.col("redshift") / F.lit(step)).cast("long")
    obj = (train.withColumn("_rid", F.monotonically_increasing_id())
           .withColumn("z_idx", F.least(F.greatest(nearest, F.lit(0)), F.lit(last))))
    f = {b: F.pow(F.lit(10.0), F.lit(-0.4) * F.col(f"mag_{b}")) for b in BANDS}
    terms = []
    for b in BANDS:
        e = F.greatest(F.col(f"magerr_{b}"), F.lit(ERROR_FLOOR))
        sig = F.lit(_K) * f[b] * F.sqrt(e * e + F.lit(ZERO_POINT_ERROR ** 2))
        w = F.when(F.col(f"mag_{b}").isNotNull() & F.col(f"magerr_{b}").isNotNull(), 1.0 / (sig * sig)).otherwise(0.0)
        terms.append((b, F.coalesce(f[b], F.lit(0.0)), w))
    joined = obj.join(F.broadcast(gal), "z_idx")
    a = sum((fv * fv * w for _, fv, w in terms), F.lit(0.0))
    bt = sum((fv * F.col(f"flux_{b}") * w for b, fv, w in terms), F.lit(0.0))
    ct = sum((F.col(f"flux_{b}") ** 2 * w for b, _, w in terms), F.lit(0.0))
    scored = joined.withColumns({"_chi": a - F.try_divide(bt * bt, ct), "_amp": F.try_divide(bt, ct)})
    keys = ["_rid", *train.columns]
    best = scored.filter(F.col("_chi").isNotNull()).groupBy(*keys).agg(
        F.min_by(F.struct("template_id", "_amp", *FLUX_COLUMNS), F.struct("_chi", "template_id")).alias("_b"))
    out = best.select(*train.columns, F.col("_b.template_id").alias("template_id"), F.col("_b._amp").alias("amp"),
                      *[(-2.5 * F.log10(F.col("_b._amp") * F.col(f"_b.flux_{b}"))).alias(f"model_{b}")
                        for b in BANDS])
    return out


class LephareEstimator(PhotoZEstimator):
    """Zero-point offsets per band from residuals at known redshift."""

    algorithm = "lephare"
    defaults = {"summary_only": False}
    model_class = LephareModel

    def __init__(self, templates: DataFrame | None = None, **kw):
        super().__init__(**kw)
        self.templates = templates

    def _fit(self, dataset: DataFrame) -> LephareModel:
        fits = best_template_at_truth(dataset, self.templates)
        resid = fits.agg(*[F.avg(F.col(f"model_{b}") - F.col(f"mag_{b}")).alias(b) for b in BANDS]).first()
        offsets = np.array([resid[b] if resid[b] is not None else 0.0 for b in BANDS], dtype=float)
        state = lephare_state(self.templates)
        state["offsets"] = offsets
        return LephareModel(dict(self.params_), state)


# --- BPZ-style prior ------------------------------------------------------------

TYPE_OUTPUTS = [T.StructField("type_shares", T.ArrayType(T.DoubleType())), T.StructField("best_type", T.LongType())]


class BPZModel(PhotoZModel):
    """Template likelihood times a magnitude-dependent prior, summed over templates.

    The prior holds for spectral types of one or more templates each. With the
    parameter ``report_types``, the posterior share of every type and the
    position of the largest are given too.
    """

    algorithm = "bpz"

    def outputs(self):
        return PDF_OUTPUTS + (TYPE_OUTPUTS if self.params_.get("report_types") else [])

    def type_sizes(self) -> np.ndarray:
        """Templates of each type; the templates are ordered by type."""
        return np.asarray(self.state.get("type_sizes", np.ones(len(self.state["f"])))).astype(int)

    def prior(self, ref_mag: np.ndarray) -> np.ndarray:
        """p(T | m) p(z | T, m) on the grid: (objects, templates, grid points).

        A type's probability is shared equally among its templates.
        """
        s = self.state
        grid = s["grid"]
        m = np.clip(ref_mag, s["m_min"], s["m_max"]) - s["m0"]
        sizes = self.type_sizes()
        if self.params_.get("flat_prior"):
            return np.ones((len(m), sizes.sum(), len(grid)))
        frac = s["f"][None, :-1] * np.exp(-s["k"][None, :-1] * m[:, None])
        frac = np.clip(frac, 0.0, None)
        total = frac.sum(axis=1)
        over = total > 1.0
        frac = np.where(over[:, None], frac / np.where(over, total, 1.0)[:, None], frac)
        p_t = np.concatenate([frac, np.clip(1.0 - frac.sum(axis=1), 0.0, None)[:, None]], axis=1)
        pz = zdist(grid, s["alpha"], s["z0"], s["km"], m)
        return np.repeat((p_t / sizes)[:, :, None] * pz, sizes, axis=1)

    def kernel(self, X):
        nb = len(BANDS)
        mags = X[:, :nb]
        f, w = fluxes_and_weights(mags, X[:, nb:])
        cube = self.state["cube"]
        nt, nz, _ = cube.shape
        chi = chi2(f, w, cube.reshape(nt * nz, nb)).reshape(len(f), nt, nz)
        ref = mags[:, BANDS.index("i")]
        prior = self.prior(np.nan_to_num(ref, nan=self.state["m0"]))
        zmode, pdf = pdf_from_chi2(chi, self.state["grid"], prior)
        out = {"zmode": zmode, "yvals": pdf}
        if self.params_.get("report_types"):
            like = np.exp(-0.5 * (chi - chi.min(axis=(1, 2), keepdims=True))) * prior
            first = np.cumsum(self.type_sizes()) - self.type_sizes()
            shares = np.stack([trapezoid_rows(part, self.state["grid"])
                               for part in np.moveaxis(np.add.reduceat(like, first, axis=1), 1, 0)], axis=1)
            total = shares.sum(axis=1, keepdims=True)
            out["type_shares"] = np.where(total > 0, shares / np.where(total > 0, total, 1.0), 1.0 / len(first))
            out["best_type"] = out["type_shares"].argmax(axis=1) + 1
        return out


def zdist(grid, alpha, z0, km, m):
    """p(z | T, m) per type on the grid, unit trapezoid area: (objects, types, grid)."""
    zm = np.clip(z0[None, :] + km[None, :] * m[:, None], 1e-3, None)
    z = grid[None, None, :]
    a = alpha[None, :, None]
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        p = np.power(z, a) * np.exp(-np.power(z / zm[:, :, None], a))
    p = np.nan_to_num(p)
    area = ((p[:, :, 1:] + p[:, :, :-1]) * 0.5 * np.diff(grid)[None, None, :]).sum(axis=2)
    return p / np.where(area > 0, area, 1.0)[:, :, None]


class BPZEstimator(PhotoZEstimator):
    """Fits the prior by maximum likelihood on binned counts of the labelled sample.

    Each training object is typed by its best galaxy template at its known
    redshift (a Spark join and ``min_by``); the counts per (type, magnitude
    bin, redshift bin) are the only data that reach the driver, where the
    prior parameters are fitted by coordinate search.
    """

    algorithm = "bpz"
    defaults = {"m0": 20.0, "m_min": 18.0, "m_max": 29.0, "kt": 0.3, "zo": 0.4, "alpha": 1.8,
                "km": 0.1, "mag_bin": 0.5, "flat_prior": False,
                # Galaxy templates of each spectral type, in order of template_id; None: each is a type.
                "nt_array": None, "report_types": False}
    model_class = BPZModel

    def __init__(self, templates: DataFrame | None = None, **kw):
        super().__init__(**kw)
        self.templates = templates

    def _fit(self, dataset: DataFrame) -> BPZModel:
        p = self.params_
        cube = galaxy_cube(collect_templates(self.templates, ("galaxy",)))
        grid = cube["grid"]
        ids = cube["ids"]
        sizes = np.array(p["nt_array"] or [1] * len(ids), dtype=int)
        if sizes.sum() != len(ids) or (sizes < 1).any():
            raise ParameterError(f"nt_array {list(map(int, sizes))} doesn't add up to the {len(ids)} galaxy templates")
        typed = best_template_at_truth(dataset, self.templates)
        mag = F.least(F.greatest(F.col("mag_i"), F.lit(p["m_min"])), F.lit(p["m_max"]))
        counts = (typed.select(
            "template_id", F.floor((mag - F.lit(p["m_min"])) / F.lit(p["mag_bin"])).cast("long").alias("mb"),
            F.round(F.col("redshift") / F.lit(0.01)).cast("long").alias("zb"))
            .groupBy("template_id", "mb", "zb").count().collect())
        nt = len(sizes)
        tpos = dict(zip(ids, np.repeat(np.arange(nt), sizes)))
        t_idx = np.array([tpos[r["template_id"]] for r in counts], dtype=int)
        m_c = np.array([p["m_min"] + (r["mb"] + 0.5) * p["mag_bin"] for r in counts]) - p["m0"]
        z_c = np.clip(np.array([r["zb"] for r in counts], dtype=int), 0, len(grid) - 1)
        n_c = np.array([r["count"] for r in counts], dtype=float)
        state = fit_prior(t_idx, m_c, z_c, n_c, nt, grid, p)
        state.update({"type_sizes": sizes, "cube": cube["cube"], "grid": grid, "ids": ids, "m0": p["m0"],
                      "m_min": p["m_min"], "m_max": p["m_max"]})
        return BPZModel(dict(p), state)


def _type_loglike(f, k, t_idx, m_c, n_c, nt):
    frac = f[None, :-1] * np.exp(-k[None, :-1] * m_c[:, None])
    last = 1.0 - frac.sum(axis=1)
    if (frac < 0).any() or (last <= 1e-9).any():
        return -np.inf
    p_t = np.concatenate([frac, last[:, None]], axis=1)
    return float((n_c * np.log(np.clip(p_t[np.arange(len(t_idx)), t_idx], 1e-300, None))).sum())


def _z_loglike(alpha, z0, km, t, t_idx, m_c, z_c, n_c, grid):
    sel = t_idx == t
    if not sel.any():
        return 0.0
    pz = zdist(grid, np.array([alpha]), np.array([z0]), np.array([km]), m_c[sel])[:, 0, :]
    return float((n_c[sel] * np.log(np.clip(pz[np.arange(sel.sum()), z_c[sel]], 1e-300, None))).sum())


def _search(fn, x0, lo, hi, rounds=3, points=9):
    """Coordinate search: refine each coordinate on a shrinking grid."""
    x = np.array(x0, dtype=float)
    width = (np.array(hi) - np.array(lo)) / 2.0
    best = fn(x)
    for _ in range(rounds):
        for i in range(len(x)):
            cands = np.clip(np.linspace(x[i] - width[i], x[i] + width[i], points), lo[i], hi[i])
            for c in cands:
                y = x.copy()
                y[i] = c
                v = fn(y)
                if v > best:
                    best, x = v, y
        width = width / 3.0
    return x


def fit_prior(t_idx, m_c, z_c, n_c, nt, grid, p) -> dict:
    """Maximum-likelihood prior parameters from binned training counts."""
    alpha = np.full(nt, p["alpha"])
    z0 = np.full(nt, p["zo"])
    km = np.full(nt, p["km"])
    for t in range(nt):
        best = _search(lambda v: _z_loglike(v[0], v[1], v[2], t, t_idx, m_c, z_c, n_c, grid),
                       [p["alpha"], p["zo"], p["km"]], [0.5, 0.01, -0.2], [5.0, 2.0, 0.5])
        alpha[t], z0[t], km[t] = best
    share = np.bincount(t_idx, weights=n_c, minlength=nt) / max(n_c.sum(), 1.0)
    f0 = np.clip(share, 1e-3, None)
    f0 = f0 / f0.sum()
    x0 = np.concatenate([f0[:-1], np.full(nt - 1, p["kt"] * 0.1)])

    def ll(v):
        f = np.concatenate([v[:nt - 1], [0.0]])
        k = np.concatenate([v[nt - 1:], [0.0]])
        return _type_loglike(f, k, t_idx, m_c, n_c, nt)

    lo = [0.0] * (nt - 1) + [-1.0] * (nt - 1)
    hi = [1.0] * (nt - 1) + [1.0] * (nt - 1)
    v = _search(ll, x0, lo, hi, rounds=3, points=7) if nt > 1 else x0
    f = np.concatenate([v[:nt - 1], [0.0]])
    k = np.concatenate([v[nt - 1:], [0.0]])
    return {"f": f, "k": k, "alpha": alpha, "z0": z0, "km": km}


register("bpz", BPZEstimator, BPZModel)
register("lephare", LephareEstimator, LephareModel)
register("template", TemplateFitEstimator, TemplateFitModel)
