"""Column roles, cleaning bounds and fixed settings shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# Label, categorical and continuous feature columns; the order is significant
# because model inputs are packed in exactly this order.
LABEL = "fare_amount"
CAT_COLS = ("hour", "am_pm", "weekday")
CONT_COLS = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "passenger_count",
    "distance_km",
)
COORD_COLS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")

# Columns of a cleaned feature row, in output order.
FEATURE_COLS = ("trip_id", LABEL) + CAT_COLS + CONT_COLS

# Mean Earth radius in km used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0

# Local time is UTC minus this many hours, all year.
LOCAL_SHIFT_HOURS = 4

# Seed that salts every reproducible random choice (splits, samples, batches).
SEED = 42


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive bounds a raw trip must satisfy to become a feature row."""

    lat_min: float = 40.0
    lat_max: float = 42.0
    lon_min: float = -75.0
    lon_max: float = -72.0
    passengers_min: int = 1
    passengers_max: int = 6
    fare_min: float = 2.5
    fare_max: float = 200.0
    distance_min_km: float = 0.01


DEFAULT_RULES = CleaningRules()


@dataclass(frozen=True)
class TrainingSettings:
    """Settings of the final fit and of tuning trials."""

    train_fraction: float = 0.95
    epochs: int = 3
    batch_size: int = 32768
    tuning_batch_size: int = 4096
    batch_size_ratio: int = 8
    tuning_rows: int = 100_000
    holdout_fraction: float = 0.8
    max_rows_per_shard: int = 1_000_000
    stddev_floor: float = 1e-5


DEFAULT_TRAINING = TrainingSettings()
