"""Column expressions for positions on the sky.

Angles are in degrees unless a name says otherwise. All expressions are
built-in Spark functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCSEC_PER_DEG = 3600.0
MAS_PER_DEG = 3.6e6


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """True for a value that is neither NaN nor infinite; null for null."""
    return F.abs(_c(c)) < F.lit(math.inf)


def valid_position(ra: Column | str = "ra", decl: Column | str = "decl") -> Column:
    """True for finite coordinates with 0 <= ra < 360 and -90 <= decl <= 90.

    NaN and infinities fail the range tests, and nulls give null, which
    filters treat as false.
    """
    ra, decl = _c(ra), _c(decl)
    return (~F.isnan(ra) & ~F.isnan(decl)
            & (ra >= 0.0) & (ra < 360.0) & (decl >= -90.0) & (decl <= 90.0))


def wrapped_delta(ra: Column | str, ra0: Column | str) -> Column:
    """ra - ra0 brought into [-180, 180), for ra and ra0 in [0, 360).

    The difference is shifted by a whole turn only when needed, so small
    offsets keep full precision.
    """
    w = _c(ra) - _c(ra0)
    return F.when(w >= 180.0, w - 360.0).when(w < -180.0, w + 360.0).otherwise(w)


def angular_separation(ra1: Column | str, dec1: Column | str,
                       ra2: Column | str, dec2: Column | str) -> Column:
    """Great-circle angle in degrees, by the haversine formula.

    2 asin(sqrt(sin^2(dd/2) + cos d1 cos d2 sin^2(dr/2))); well conditioned for
    small angles and correct across ra = 0.
    """
    d1, d2 = F.radians(_c(dec1)), F.radians(_c(dec2))
    dr = F.radians(_c(ra2) - _c(ra1))
    dd = F.radians(_c(dec2) - _c(dec1))
    h = F.pow(F.sin(dd / 2.0), 2) + F.cos(d1) * F.cos(d2) * F.pow(F.sin(dr / 2.0), 2)
    return F.degrees(F.lit(2.0) * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))


def unit_vector(ra: Column | str, decl: Column | str) -> tuple[Column, Column, Column]:
    """Cartesian unit vector (x, y, z) of a sky position."""
    r, d = F.radians(_c(ra)), F.radians(_c(decl))
    return F.cos(d) * F.cos(r), F.cos(d) * F.sin(r), F.sin(d)


def planar_diagonal(min_ra: Column | str, max_ra: Column | str,
                    min_decl: Column | str, max_decl: Column | str) -> Column:
    """sqrt(dx*dx + dy*dy) of a coordinate box, deliberately without cos(decl)."""
    dx = _c(max_ra) - _c(min_ra)
    dy = _c(max_decl) - _c(min_decl)
    return F.sqrt(dx * dx + dy * dy)


def flux_to_ab_mag(flux: Column | str) -> Column:
    """AB magnitude of a flux in erg/s/cm^2/Hz; null unless the flux is positive."""
    f = _c(flux)
    return F.when(f > 0, F.lit(-2.5) * F.log10(f) - F.lit(48.6))


def decl_band(decl: Column | str, height_deg: float) -> Column:
    """Index of the declination band of the given height holding decl."""
    return F.floor((_c(decl) + F.lit(90.0)) / F.lit(height_deg)).cast("long")


def max_ra_reach(decl_deg: float, radius_deg: float) -> float:
    """Largest ra difference (deg) of a point within radius of a point at |decl|<=decl_deg."""
    edge = abs(decl_deg) + radius_deg
    if edge >= 90.0:
        return 180.0
    return min(180.0, math.degrees(math.asin(min(1.0, math.sin(math.radians(radius_deg))
                                                 / math.cos(math.radians(edge))))))
