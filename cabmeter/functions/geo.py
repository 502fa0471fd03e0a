"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmeter.spec import EARTH_RADIUS_KM


def _cap_at_one(x: Column) -> Column:
    """Cap ``x`` at 1, keeping NULL as NULL and NaN as NaN.

    ``least`` is avoided: it skips NULL, and Spark orders NaN above every
    number, so either would silently become 1.
    """
    return F.when((x > 1.0) & ~F.isnan(x), F.lit(1.0)).otherwise(x)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    The arcsine argument is capped at 1 so antipodal points give half the
    circumference instead of NaN.  NULL in any coordinate gives NULL.
    """
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    # a lies in [0, 1] mathematically; abs() absorbs rounding just below 0,
    # the cap absorbs rounding just above 1 (antipodes).
    return F.lit(2.0 * radius_km) * F.asin(_cap_at_one(F.sqrt(F.abs(a))))
