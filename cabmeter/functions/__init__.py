"""Column expressions built only from Spark's built-in functions.

Everything here stays inside the JVM and whole-stage code generation; no
Python runs per row.
"""

from cabmeter.functions.geo import haversine_km
from cabmeter.functions.hashing import uniform
from cabmeter.functions.metrics import smooth_l1
from cabmeter.functions.time import (
    am_pm_flag,
    epoch_seconds,
    hour_of_day,
    local_time,
    parse_pickup_utc,
    weekday_index,
)

__all__ = [
    "am_pm_flag",
    "epoch_seconds",
    "haversine_km",
    "hour_of_day",
    "local_time",
    "parse_pickup_utc",
    "smooth_l1",
    "uniform",
    "weekday_index",
]
