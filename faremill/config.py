"""Cleaning thresholds and the code lists that label raw trip codes."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningConfig:
    """Validity thresholds for one month of trip records.

    ``year`` and ``month`` name the service month a file is published for;
    pickups outside it are dropped.  The three limits are inclusive upper
    bounds of the duration (minutes), distance (miles) and passenger rules.
    """

    year: int = 2025
    month: int = 1
    max_duration_min: float = 180.0
    max_distance_miles: float = 100.0
    max_passengers: int = 6


DEFAULT_CONFIG = CleaningConfig()

# Rate code labels, by RatecodeID.  Any code not listed (NULL included) is
# labelled UNKNOWN_RATECODE_LABEL.
RATECODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Unknown/Null",
}
UNKNOWN_RATECODE_LABEL = "Unknown/Null"

# Payment method labels, by payment_type.  Any code not listed (NULL
# included) is labelled UNKNOWN_PAYMENT_LABEL.
PAYMENT_TYPE_LABELS = {
    0: "Flex Fare",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
UNKNOWN_PAYMENT_LABEL = "Unknown"

# English weekday names, Monday first; the position is the weekday index.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Time-of-day buckets by pickup hour: (label, first hour, last hour).
# Hours outside every bucket, and a missing hour, are NIGHT_LABEL.
TIME_PERIODS = (
    ("Morning", 5, 11),
    ("Afternoon", 12, 16),
    ("Evening", 17, 20),
)
NIGHT_LABEL = "Night"

# Values written into missing fields before any validity rule runs.
MISSING_RATECODE = 99.0
MISSING_STORE_FLAG = "Unknown"
FEE_COLUMNS = ("congestion_surcharge", "Airport_fee")
