"""Tunable constants: cleaning bounds, risk weights and score bands."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

# Columns that identify one trip; a row missing any of them cannot be cleaned.
TRIP_KEY = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
)

# Columns every raw trip file must carry for cleaning to run.
REQUIRED_TRIP_COLUMNS = TRIP_KEY + ("passenger_count", "trip_distance", "total_amount")

# Money and distance columns rounded to cents during normalization, when present.
ROUNDED_AMOUNTS = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

# Columns truncated to whole numbers during normalization, when present.
INTEGER_COLUMNS = ("passenger_count", "PULocationID", "DOLocationID", "VendorID", "RatecodeID")

# Free-text categories upper-cased during normalization, when present.
CATEGORY_COLUMNS = ("payment_type", "trip_type")


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive bounds of a plausible trip; a NULL value breaks no bound."""

    min_distance: float = 0.1
    max_distance: float = 100.0
    min_fare: float = 2.5
    max_fare: float = 500.0
    min_passengers: float = 1.0
    max_passengers: float = 6.0
    min_duration_seconds: int = 60
    max_duration_seconds: int = 8 * 3600
    as_of: datetime = datetime(2025, 2, 15, 0, 0, 0)

    def with_bounds(self, **changes) -> "CleaningRules":
        return replace(self, **changes)


DEFAULT_RULES = CleaningRules()

# Stricter bounds, to assess a proposed change of the rule constants before adopting it.
STRICT_RULES = CleaningRules(
    min_distance=0.5,
    max_distance=60.0,
    min_fare=3.0,
    max_fare=300.0,
    min_passengers=1.0,
    max_passengers=4.0,
    min_duration_seconds=120,
    max_duration_seconds=3 * 3600,
)

# Risk score weights: 0.4 x exposure + 30 x congestion share + 30 x volatility share.
EXPOSURE_WEIGHT = "0.4"
CONGESTION_WEIGHT = 30
VOLATILITY_WEIGHT = 30

# A zone is high risk when its risk score reaches this value in some hour.
HIGH_RISK_THRESHOLD = 50

# Driver score scale: 10 is safest, 80 riskiest.
SCORE_FLOOR = 10
SCORE_SPAN = 70
SCORE_CEILING = 80

# Driver risk levels on the rounded score: below 25, 45, 65, and the rest.
SCORE_LEVELS = ((25, "Low"), (45, "Medium"), (65, "High"))
TOP_SCORE_LEVEL = "Very High"

# Operation risk bands on the 0-1 zone risk: below 0.33, below 0.67, and the rest.
OPERATION_BANDS = (("0.33", "Low"), ("0.67", "Medium"))
TOP_OPERATION_BAND = "High"

HOURS_PER_DAY = 24
