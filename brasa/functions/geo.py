"""Great-circle distance between detections."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasa.schema import EARTH_RADIUS_KM


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``h`` is clamped to 1 so that rounding can never push ``asin`` out of its
    domain. A NULL coordinate gives a NULL distance.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > F.lit(1.0), F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(h))


def chord(radius_km: float) -> float:
    """Straight distance, on the unit sphere, of points ``radius_km`` apart; a little more,
    so that rounding never separates them."""
    angle = min(radius_km / (2.0 * EARTH_RADIUS_KM), math.pi / 2)
    return 2.0 * math.sin(angle) * (1.0 + 1e-9) + 1e-12


def on_sphere(lat, lon) -> list[Column]:
    """A position as a point on the unit sphere: x, y and z."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]
