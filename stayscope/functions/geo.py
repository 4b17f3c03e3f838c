"""Great-circle distance as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, and the neighbourhood radius.
EARTH_RADIUS_KM = 6371.0
NEIGHBOURHOOD_KM = 2.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1: Column | str, lon1: Column | str,
                 lat2: Column | str, lon2: Column | str,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a`` is clamped to [0, 1] with ``when`` so that rounding near antipodal
    points cannot produce NaN; a NULL coordinate gives a NULL distance.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    a = (F.sin(half_dlat) * F.sin(half_dlat)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
         * F.sin(half_dlon) * F.sin(half_dlon))
    a = F.when(a > 1, F.lit(1.0)).when(a < 0, F.lit(0.0)).otherwise(a)
    return F.lit(radius_km) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str,
                  radius_km: float = EARTH_RADIUS_KM) -> str:
    """The same distance as SQL text, for reference queries in tests."""
    a = (f"(sin(radians({lat2} - {lat1}) / 2) * sin(radians({lat2} - {lat1}) / 2)"
         f" + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * sin(radians({lon2} - {lon1}) / 2) * sin(radians({lon2} - {lon1}) / 2))")
    # CASE, not least/greatest: those skip NULL and would turn a missing
    # coordinate into a distance.
    a = f"(CASE WHEN {a} > 1.0 THEN 1.0 WHEN {a} < 0.0 THEN 0.0 ELSE {a} END)"
    return f"({radius_km} * 2 * atan2(sqrt({a}), sqrt(1 - {a})))"
