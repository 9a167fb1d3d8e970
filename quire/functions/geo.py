"""Address lookup text and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def geocode_query(adresse, code_postal) -> Column:
    """The text sent to the geocoder: address, one space, postal code; NULL counts as ''."""
    a = F.col(adresse) if isinstance(adresse, str) else adresse
    cp = F.col(code_postal) if isinstance(code_postal, str) else code_postal
    return F.concat(F.coalesce(a, F.lit("")), F.lit(" "), F.coalesce(cp, F.lit("")))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between points given in degrees (doubles)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))
