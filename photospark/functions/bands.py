"""Band families of a survey catalog and the per-band constants.

Catalog columns come in families named by a template with a ``{band}``
placeholder, for example ``{band}_cModelFlux``. Expanding a template over the
six survey bands gives the physical column names; :class:`BandColumns` keeps
the pairing of each value column with its error column.
"""

from __future__ import annotations

from dataclasses import dataclass

#: The six survey bands, bluest first; ``i`` is the reference band.
BANDS = ("u", "g", "r", "i", "z", "y")
REFERENCE_BAND = "i"

#: Extinction per unit E(B-V) for u, g, r, i, z, y.
EXTINCTION = {"u": 4.81, "g": 3.64, "r": 2.70, "i": 2.06, "z": 1.58, "y": 1.31}

#: Limiting magnitudes for u, g, r, i, z, y, used for non-detections.
MAG_LIMITS = {"u": 27.79, "g": 29.04, "r": 29.06, "i": 28.62, "z": 27.98, "y": 27.05}

#: AB zero point of the catalog fluxes (nJy): mag = ZERO_POINT - 2.5 log10(flux).
ZERO_POINT = 31.4

#: Default column templates of the raw catalog and of the skinny table.
FLUX_TEMPLATE = "{band}_cModelFlux"
FLUX_ERR_TEMPLATE = "{band}_cModelFluxErr"
MAG_TEMPLATE = "mag_{band}"
MAG_ERR_TEMPLATE = "magerr_{band}"


def map_bands(template: str, bands=BANDS) -> list[str]:
    """Expand a ``{band}`` template over the bands, in band order."""
    return [template.format(band=b) for b in bands]


@dataclass(frozen=True)
class BandColumns:
    """Value and error columns of one band family."""

    values: tuple[str, ...]
    errors: tuple[str, ...]
    bands: tuple[str, ...] = BANDS

    @classmethod
    def from_templates(cls, value_template: str, error_template: str,
                       bands=BANDS) -> "BandColumns":
        return cls(tuple(map_bands(value_template, bands)),
                   tuple(map_bands(error_template, bands)), tuple(bands))

    def pairs(self):
        """(band, value column, error column) triples in band order."""
        return list(zip(self.bands, self.values, self.errors))

    def all_columns(self) -> list[str]:
        return list(self.values) + list(self.errors)

    def reference(self) -> tuple[str, str]:
        idx = self.bands.index(REFERENCE_BAND)
        return self.values[idx], self.errors[idx]

    def limits(self, limits: dict | None = None) -> dict[str, float]:
        """Per value column limiting magnitude."""
        limits = limits or MAG_LIMITS
        return {col: limits[b] for b, col in zip(self.bands, self.values)}


@dataclass(frozen=True)
class CatalogNames:
    """What a catalog calls the columns that jobs read; band columns are templates."""

    object_id: str = "objectId"
    ra: str = "coord_ra"
    dec: str = "coord_dec"
    primary: str = "detect_isPrimary"
    mag: str = MAG_TEMPLATE
    mag_err: str = MAG_ERR_TEMPLATE
    flux: str = FLUX_TEMPLATE
    flux_err: str = FLUX_ERR_TEMPLATE

    def columns(self) -> list[str]:
        """All names, in the same order for every catalog."""
        return [self.object_id, self.ra, self.dec, self.primary,
                *(c for t in (self.mag, self.mag_err, self.flux, self.flux_err) for c in map_bands(t))]


FLUX_COLUMNS = BandColumns.from_templates(FLUX_TEMPLATE, FLUX_ERR_TEMPLATE)
MAG_COLUMNS = BandColumns.from_templates(MAG_TEMPLATE, MAG_ERR_TEMPLATE)
