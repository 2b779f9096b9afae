"""Column expressions for the thirteen derived trip fields.

Every expression is a built-in Spark expression, so the whole derivation
stays inside whole-stage code generation.  The expressions must be defined
for invalid rows too (they run before the validity rules): ratios are NULL
unless their denominator is positive, and a NULL operand gives NULL.

Pickup and drop-off are wall-clock times without a zone, so nothing here
depends on the session time zone: the duration is a difference of two
zoneless timestamps, and the weekday comes from the calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faremill.config import (
    NIGHT_LABEL,
    PAYMENT_TYPE_LABELS,
    RATECODE_LABELS,
    TIME_PERIODS,
    UNKNOWN_PAYMENT_LABEL,
    UNKNOWN_RATECODE_LABEL,
    WEEKDAY_NAMES,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(pickup: str | Column = PICKUP, dropoff: str | Column = DROPOFF) -> Column:
    """Signed, fractional minutes from pickup to drop-off.

    The zoneless difference is an interval; as whole seconds with six
    decimals it converts exactly to the microsecond count / 1e6.
    """
    seconds = (_col(dropoff) - _col(pickup)).cast("interval second").cast("decimal(20,6)")
    return seconds.cast("double") / F.lit(60.0)


def weekday_index(day: str | Column) -> Column:
    """1 for Monday through 7 for Sunday, from a date or timestamp."""
    return F.weekday(_col(day)) + F.lit(1)


def weekday_name(day: str | Column) -> Column:
    """Full English weekday name of a date or timestamp; NULL for a missing one.

    The explicit NULL branch matters: ``element_at`` with a NULL index does
    not reliably yield NULL.
    """
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    date = F.to_date(_col(day))
    return F.when(date.isNotNull(), F.element_at(names, weekday_index(date)))


def is_weekend(pickup: str | Column = PICKUP) -> Column:
    """Saturday or Sunday; false when the pickup is missing."""
    return F.coalesce(F.weekday(F.to_date(_col(pickup))) >= F.lit(5), F.lit(False))


def time_period(hour: str | Column) -> Column:
    """Morning, Afternoon or Evening by hour bucket; anything else is Night."""
    h = _col(hour)
    expr = None
    for label, first, last in TIME_PERIODS:
        cond = h.between(first, last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(NIGHT_LABEL))


def guarded_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator when the denominator is positive, else NULL.

    A zero or negative denominator gives NULL rather than an error (ANSI
    mode) or a negative ratio.
    """
    den = _col(denominator)
    return F.when(den > F.lit(0), _col(numerator) / den)


def code_label(code: str | Column, labels: dict, default: str) -> Column:
    """Label of a numeric code from a literal lookup, ``default`` for any other code."""
    c = _col(code)
    expr = None
    for key, label in labels.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def ratecode_label(code: str | Column = "RatecodeID") -> Column:
    return code_label(code, RATECODE_LABELS, UNKNOWN_RATECODE_LABEL)


def payment_type_label(code: str | Column = "payment_type") -> Column:
    return code_label(code, PAYMENT_TYPE_LABELS, UNKNOWN_PAYMENT_LABEL)


def derived_columns() -> list[Column]:
    """The thirteen derived fields, in their output order, over raw trip columns."""
    duration = duration_minutes()
    hour = F.hour(F.col(PICKUP))
    return [
        duration.alias("trip_duration_min"),
        hour.alias("pickup_hour"),
        weekday_name(PICKUP).alias("pickup_day_of_week"),
        F.to_date(F.col(PICKUP)).alias("pickup_date"),
        F.month(F.col(PICKUP)).alias("pickup_month"),
        is_weekend().alias("is_weekend"),
        time_period(hour).alias("time_period"),
        guarded_ratio("fare_amount", "trip_distance").alias("fare_per_mile"),
        guarded_ratio("fare_amount", duration).alias("fare_per_minute"),
        guarded_ratio(duration, "trip_distance").alias("duration_per_mile"),
        guarded_ratio("tip_amount", "fare_amount").alias("tip_rate"),
        ratecode_label().alias("ratecode_label"),
        payment_type_label().alias("payment_type_label"),
    ]
