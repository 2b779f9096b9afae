"""Records to look into: what cleaning rejects, fares that nothing explains, revenue that does not add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.config import DEFAULT_CONFIG, CleaningConfig
from faremill.functions.trip_features import duration_minutes
from faremill.operators.cleaning import CLEAN_TRIPS_CTES, imputed_columns, median_subquery, validity_rules

#: What a trip's total is made of, besides fare, tip and tolls.
FEES = ("extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee")
PARTS = ("fare_amount", "tip_amount", "tolls_amount", *FEES)

#: Share of a measure's variance below which another measure is taken to determine it.
DETERMINED = 1e-10


def rejected_trips(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG, median: float | Column | None = None) -> DataFrame:
    """Raw records that break a validity rule, as delivered, with ``failed_rules``: the names of all they break.

    Rules see filled values, as in cleaning; a NULL operand breaks a rule.
    Repeated records stay, and valid ones that cleaning drops as repeats are
    not listed.  ``median`` is the passenger count to fill in, by default
    that of ``raw``.
    """
    filled = raw.select(F.struct(*[F.col(f"`{c}`") for c in raw.columns]).alias("__delivered"), *imputed_columns(raw.columns, median_subquery(raw) if median is None else median))
    rules = validity_rules(config, duration=duration_minutes())
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(r.condition, F.lit(False)), r.name) for r in rules]))
    return filled.select("__delivered", failed.alias("failed_rules")).where(F.size("failed_rules") > 0).select("__delivered.*", "failed_rules")


def fare_outliers(clean: DataFrame, deviations: float = 3.0, dollars: float = 1.0) -> DataFrame:
    """Trips whose fare their distance, duration and rate code don't explain.

    Each rate code has its own least-squares fit of the fare.  A trip is
    listed when its fare is off by more than ``deviations`` times the root of
    its rate code's mean squared difference, and by more than ``dollars``.

    The fits come from the variances and covariances of one aggregation, so
    only a row per rate code meets the trips again.  A measure that is
    constant, or that the other one determines, gets no weight of its own;
    the expected fares are the same whichever of the two carries it.
    """
    distance, duration, fare = "trip_distance", "trip_duration_min", "fare_amount"
    moments = clean.groupBy("ratecode_label").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in (distance, duration, fare)],
        F.var_pop(distance).alias("xx"), F.var_pop(duration).alias("zz"), F.var_pop(fare).alias("yy"),
        F.covar_pop(distance, duration).alias("xz"), F.covar_pop(distance, fare).alias("xy"), F.covar_pop(duration, fare).alias("zy"),
    )
    over = lambda value, by, enough: F.when(enough, value / by).otherwise(0.0)
    varies = F.col("xx") > 0
    # What is left of the duration once the distance has explained its share.
    rest = F.col("zz") - over(F.col("xz") * F.col("xz"), F.col("xx"), varies)
    per_minute = over(F.col("zy") - over(F.col("xz") * F.col("xy"), F.col("xx"), varies), rest, rest > DETERMINED * F.col("zz"))
    fits = moments.withColumn("per_minute", per_minute)
    fits = fits.withColumn("per_mile", over(F.col("xy") - F.col("per_minute") * F.col("xz"), F.col("xx"), varies))
    left = F.col("yy") - F.col("per_mile") * F.col("xy") - F.col("per_minute") * F.col("zy")
    base = F.col(f"mean_{fare}") - F.col("per_mile") * F.col(f"mean_{distance}") - F.col("per_minute") * F.col(f"mean_{duration}")
    fits = fits.select(
        "ratecode_label", "per_mile", "per_minute", base.alias("base"),
        F.greatest(deviations * F.sqrt(F.greatest(left, F.lit(0.0))), F.lit(dollars)).alias("limit"),
    )
    expected = F.col("base") + F.col("per_mile") * F.col(distance) + F.col("per_minute") * F.col(duration)
    judged = clean.join(F.broadcast(fits), "ratecode_label").withColumn("expected_fare", expected)
    return judged.where(F.abs(F.col(fare) - F.col("expected_fare")) > F.col("limit")).select(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "ratecode_label", distance, duration, fare, "expected_fare",
    )


def revenue_breakdown(clean: DataFrame) -> DataFrame:
    """Revenue per pickup date, split into fares, tips, tolls and fees, and what no part explains.

    ``mismatched_trips`` counts trips whose total is off the sum of its parts
    by more than half a cent; their differences may cancel in
    ``unexplained``.  A missing part counts as 0.  Sums are exact to a
    hundredth of a cent and given in whole cents.
    """
    exact = lambda c: F.coalesce(F.col(c).cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)"))
    added = lambda columns: sum((exact(c) for c in columns[1:]), exact(columns[0]))
    cents = lambda columns: F.round(F.sum(added(columns)), 2)
    sums = clean.groupBy("pickup_date").agg(
        cents(["total_amount"]).alias("revenue"), cents(["fare_amount"]).alias("fares"), cents(["tip_amount"]).alias("tips"),
        cents(["tolls_amount"]).alias("tolls"), cents(FEES).alias("fees"),
        F.count_if(F.abs(exact("total_amount") - added(PARTS)) > F.lit("0.005").cast("decimal(4,3)")).alias("mismatched_trips"),
    )
    parts = ["fares", "tips", "tolls", "fees"]
    unexplained = F.col("revenue") - sum((F.col(c) for c in parts[1:]), F.col(parts[0]))
    money = lambda c, name: c.cast("double").alias(name)
    return sums.select(
        "pickup_date", *[money(F.col(c), c) for c in ("revenue", *parts)], money(unexplained, "unexplained"), "mismatched_trips"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used to test the Spark plans
# ---------------------------------------------------------------------------

REJECTED_TRIPS_SQL = f"""WITH {CLEAN_TRIPS_CTES},
judged AS (
  SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60e6 AS minutes,
    coalesce(passenger_count, (SELECT median(passenger_count) FROM raw)) AS passengers
  FROM raw
),
named AS (
  SELECT * EXCLUDE (minutes, passengers), list_filter([
    CASE WHEN tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01' THEN NULL ELSE 'month' END,
    CASE WHEN minutes > 0 AND minutes <= 180 THEN NULL ELSE 'duration' END,
    CASE WHEN trip_distance > 0 AND trip_distance <= 100 THEN NULL ELSE 'distance' END,
    CASE WHEN fare_amount > 0 AND total_amount > 0 THEN NULL ELSE 'amounts' END,
    CASE WHEN passengers BETWEEN 1 AND 6 THEN NULL ELSE 'passengers' END
  ], lambda n: n IS NOT NULL) AS failed_rules
  FROM judged
)
SELECT * FROM named WHERE len(failed_rules) > 0"""

REVENUE_BREAKDOWN_SQL = f"""WITH {CLEAN_TRIPS_CTES},
cents AS (
  SELECT pickup_date, {", ".join(f"coalesce({c}, 0)::DECIMAL(18,4) AS {c}" for c in ("total_amount", *PARTS))} FROM clean
),
sums AS (
  SELECT pickup_date, round(sum(total_amount), 2) AS revenue, round(sum(fare_amount), 2) AS fares, round(sum(tip_amount), 2) AS tips,
    round(sum(tolls_amount), 2) AS tolls, round(sum({" + ".join(FEES)}), 2) AS fees,
    count(*) FILTER (abs(total_amount - ({" + ".join(PARTS)})) > 0.005) AS mismatched_trips
  FROM cents GROUP BY pickup_date
)
SELECT pickup_date, revenue::DOUBLE AS revenue, fares::DOUBLE AS fares, tips::DOUBLE AS tips, tolls::DOUBLE AS tolls, fees::DOUBLE AS fees,
  (revenue - fares - tips - tolls - fees)::DOUBLE AS unexplained, mismatched_trips
FROM sums"""
