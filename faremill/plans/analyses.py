"""Exploratory analyses of clean trips: demand, revenue, payments, efficiency, zones.

Every analysis is a grouped aggregate of clean trips, optionally followed
by a minimum group size, a top-k and zone naming.  Aggregation always
comes before naming, so the zone join sees a handful of rows.  Ties in
every ordering are broken by ascending group keys, so results are stable.
Floats are rounded (half to even after scaling) only where a report asks
for it, and only after ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faremill.config import WEEKDAY_NAMES
from faremill.functions.rounding import round_measures
from faremill.operators.cleaning import CLEAN_TRIPS_CTES
from faremill.operators.relational import (
    avg_revenue,
    join_zone_names,
    mean_of,
    non_null_keys,
    revenue,
    scorecard,
    top_k,
    trips,
)
from faremill.plans.marts import ZONE_NAMES_CTE


def day_index(name_column: str = "pickup_day_of_week"):
    """1 for Monday through 7 for Sunday, from an English weekday name (0 if unknown)."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.array_position(names, F.col(name_column)).cast(T.IntegerType())


def sort_by_weekday(df: DataFrame, column: str = "pickup_day_of_week") -> DataFrame:
    """Order rows Monday to Sunday by a weekday-name column."""
    return df.orderBy(day_index(column), F.col(column))


# ---------------------------------------------------------------------------
# Demand and revenue by time
# ---------------------------------------------------------------------------


def hourly_demand(clean: DataFrame) -> DataFrame:
    return clean.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trip_count"))


def hourly_analysis(clean: DataFrame) -> DataFrame:
    """Volume, revenue, mean charged amount, distance and duration per hour.

    ``avg_fare`` is the mean of ``total_amount``, the amount charged.
    """
    return clean.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trip_count"),
        revenue("total_revenue"),
        avg_revenue("avg_fare"),
        mean_of("trip_distance", "avg_trip_distance"),
        mean_of("trip_duration_min", "avg_duration"),
    )


def hourly_revenue_per_trip(clean: DataFrame) -> DataFrame:
    """The hour's total revenue divided by its trip count."""
    return (
        clean.groupBy("pickup_hour")
        .agg(F.count(F.lit(1)).alias("trip_count"), revenue("total_revenue"))
        .withColumn("revenue_per_trip", F.col("total_revenue") / F.col("trip_count"))
    )


def weekday_analysis(clean: DataFrame) -> DataFrame:
    """Totals per weekday, Monday first."""
    grouped = clean.groupBy("pickup_day_of_week", "is_weekend").agg(
        trips(),
        revenue("total_revenue"),
        avg_revenue("avg_revenue_per_trip"),
        mean_of("trip_distance", "avg_distance"),
        mean_of("trip_duration_min", "avg_duration"),
    )
    return grouped.select(
        "pickup_day_of_week",
        "is_weekend",
        day_index().alias("day_index"),
        "trips",
        "total_revenue",
        "avg_revenue_per_trip",
        "avg_distance",
        "avg_duration",
    ).orderBy("day_index", "pickup_day_of_week")


def daily_trip_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("pickup_date", "pickup_day_of_week").agg(F.count(F.lit(1)).alias("daily_trips"))


def weekday_daily_average(clean: DataFrame) -> DataFrame:
    """Mean and exact median of the daily trip counts of each weekday, Monday first.

    Dates without trips are absent, not zeros.  The second aggregate runs
    over one row per date, so the exact median is cheap.
    """
    daily = daily_trip_counts(clean)
    return (
        daily.groupBy("pickup_day_of_week")
        .agg(
            F.avg("daily_trips").alias("avg_daily_trips"),
            F.median(F.col("daily_trips").cast("double")).alias("median_daily_trips"),
        )
        .select(
            "pickup_day_of_week",
            day_index().alias("day_index"),
            "avg_daily_trips",
            "median_daily_trips",
        )
        .orderBy("day_index", "pickup_day_of_week")
    )


def weekday_hour_demand(clean: DataFrame) -> DataFrame:
    return clean.groupBy("pickup_day_of_week", "pickup_hour").agg(F.count(F.lit(1)).alias("trip_count"))


def weekday_hour_pivot(clean: DataFrame) -> DataFrame:
    """Weekday by hour matrix of trip counts: seven rows Monday first, columns h00 to h23.

    A weekday without trips still has its row; an empty cell is NULL.
    The pivot runs over the at most 168 weekday-hour counts, and the
    seven-row weekday spine is generated, not read.
    """
    counts = weekday_hour_demand(clean)
    hours = list(range(24))
    pivot = counts.groupBy("pickup_day_of_week").pivot("pickup_hour", hours).agg(F.sum("trip_count"))
    pivot = pivot.select(
        "pickup_day_of_week",
        *[F.col(str(h)).cast(T.LongType()).alias(f"h{h:02d}") for h in hours],
    )
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    spine = clean.sparkSession.range(1, len(WEEKDAY_NAMES) + 1).select(
        F.col("id").cast(T.IntegerType()).alias("day_index"),
        F.element_at(names, F.col("id").cast(T.IntegerType())).alias("pickup_day_of_week"),
    )
    joined = spine.join(F.broadcast(pivot), "pickup_day_of_week", "left")
    return joined.orderBy("day_index").select(
        "pickup_day_of_week", *[f"h{h:02d}" for h in hours]
    )


def hour_inefficiency(clean: DataFrame) -> DataFrame:
    """Mean minutes per mile per pickup hour, slowest hour first."""
    return (
        clean.groupBy("pickup_hour")
        .agg(mean_of("duration_per_mile"))
        .orderBy(F.desc_nulls_last("avg_duration_per_mile"), F.asc("pickup_hour"))
    )


# ---------------------------------------------------------------------------
# Payments
# ---------------------------------------------------------------------------


def payment_analysis(clean: DataFrame) -> DataFrame:
    """Fares and tips per payment label, busiest first; ``avg_fare`` is the mean ``fare_amount``."""
    return (
        clean.groupBy("payment_type_label")
        .agg(
            trips(),
            mean_of("fare_amount", "avg_fare"),
            mean_of("tip_amount", "avg_tip"),
            mean_of("tip_rate"),
            revenue("total_revenue"),
        )
        .orderBy(F.desc("trips"), F.asc("payment_type_label"))
    )


def payment_mix(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("payment_type_label")
        .agg(trips())
        .orderBy(F.desc("trips"), F.asc("payment_type_label"))
    )


def payment_share(clean: DataFrame) -> DataFrame:
    """Share of all clean trips per payment label, with tipping and revenue, to 2 places.

    The total is a window sum over the few aggregated label rows.
    """
    grouped = clean.groupBy("payment_type_label").agg(
        trips(),
        mean_of("tip_rate"),
        mean_of("tip_amount", "avg_tip"),
        revenue("total_revenue"),
    )
    everything = Window.partitionBy()
    shared = grouped.withColumn(
        "trip_share_pct",
        F.col("trips").cast("double") / F.sum("trips").over(everything).cast("double") * F.lit(100.0),
    )
    ordered = shared.orderBy(F.desc("trips"), F.asc("payment_type_label"))
    return round_measures(ordered, 2)


# ---------------------------------------------------------------------------
# Scorecards
# ---------------------------------------------------------------------------


def vendor_scorecard(clean: DataFrame, by_vendor: bool = False) -> DataFrame:
    """Trips and efficiency per meter vendor, to 3 places.

    Busiest vendor first, or in vendor id order with ``by_vendor``.
    """
    grouped = non_null_keys(clean, "VendorID").groupBy("VendorID").agg(*scorecard())
    order = [F.asc("VendorID")] if by_vendor else [F.desc("trips"), F.asc("VendorID")]
    return round_measures(grouped.orderBy(*order), 3)


def rate_scorecard(clean: DataFrame) -> DataFrame:
    grouped = clean.groupBy("ratecode_label").agg(*scorecard())
    return round_measures(grouped.orderBy(F.desc("trips"), F.asc("ratecode_label")), 3)


def hour_scorecard(clean: DataFrame) -> DataFrame:
    grouped = clean.groupBy("pickup_hour").agg(*scorecard())
    return round_measures(grouped.orderBy(F.desc("trips"), F.asc("pickup_hour")), 3)


# ---------------------------------------------------------------------------
# Zones
# ---------------------------------------------------------------------------


def _zone_volume(clean: DataFrame) -> DataFrame:
    return (
        non_null_keys(clean, "PULocationID")
        .groupBy("PULocationID")
        .agg(trips(), revenue(), avg_revenue())
    )


def _busiest() -> list:
    return [F.desc("trips"), F.asc("PULocationID")]


def top_pickup_zones(clean: DataFrame, k: int = 15) -> DataFrame:
    """The k busiest pickup zone ids by clean trips."""
    return top_k(_zone_volume(clean), _busiest(), k)


def top_pickup_labels(clean: DataFrame, k: int = 15) -> DataFrame:
    """The busiest zones with the id as a text label, least busy first."""
    top = top_pickup_zones(clean, k)
    return top.orderBy(F.asc("trips"), F.asc("PULocationID")).select(
        F.col("PULocationID").cast(T.StringType()).alias("PULocationID"),
        "trips",
        "revenue",
        "avg_revenue",
    )


def top_pickup_zones_named(clean: DataFrame, zones: DataFrame, k: int = 15) -> DataFrame:
    named = join_zone_names(top_pickup_zones(clean, k), zones)
    return named.orderBy(*_busiest()).select(
        "PULocationID", "Zone", "Borough", "trips", "revenue", "avg_revenue"
    )


def top_pickup_zones_revenue(clean: DataFrame, zones: DataFrame, k: int = 15) -> DataFrame:
    """The k busiest zones re-sorted by revenue, with revenue per trip."""
    named = join_zone_names(top_pickup_zones(clean, k), zones)
    return named.orderBy(F.desc("revenue"), F.asc("PULocationID")).select(
        "Zone",
        "Borough",
        "trips",
        "revenue",
        (F.col("revenue") / F.col("trips")).alias("revenue_per_trip"),
    )


def _slowest(clean: DataFrame, min_trips: int, k: int) -> DataFrame:
    grouped = (
        non_null_keys(clean, "PULocationID")
        .groupBy("PULocationID")
        .agg(trips(), mean_of("duration_per_mile"))
    )
    return top_k(
        grouped,
        [F.desc_nulls_last("avg_duration_per_mile"), F.asc("PULocationID")],
        k,
        min_trips,
    )


def slowest_zones(clean: DataFrame, min_trips: int = 1000, k: int = 15) -> DataFrame:
    """Zones with the most minutes per mile among zones with at least ``min_trips`` trips."""
    return _slowest(clean, min_trips, k)


def slowest_zones_min_distance(
    clean: DataFrame,
    zones: DataFrame,
    min_miles: float = 1.0,
    min_trips: int = 1000,
    k: int = 15,
) -> DataFrame:
    """Slowest zones counting only trips of at least ``min_miles``, with names."""
    longer = clean.filter(F.col("trip_distance") >= F.lit(float(min_miles)))
    named = join_zone_names(_slowest(longer, min_trips, k), zones)
    return named.orderBy(
        F.desc_nulls_last("avg_duration_per_mile"), F.asc("PULocationID")
    ).select("PULocationID", "Zone", "Borough", "trips", "avg_duration_per_mile")


def zone_scorecard(clean: DataFrame, zones: DataFrame, min_trips: int = 5000, k: int = 15) -> DataFrame:
    """Efficiency of the busiest zones with at least ``min_trips`` trips, with names."""
    grouped = non_null_keys(clean, "PULocationID").groupBy("PULocationID").agg(*scorecard())
    named = join_zone_names(top_k(grouped, _busiest(), k, min_trips), zones)
    return named.orderBy(*_busiest()).select(
        "Zone", "Borough", "trips", "avg_fare_per_mile", "avg_duration_per_mile", "avg_tip_rate"
    )


def dropoff_zone_flows(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration of every pair of pickup and drop-off zones, with both names."""
    ends = ["PULocationID", "DOLocationID"]
    flows = non_null_keys(clean, *ends).groupBy(*ends).agg(trips(), revenue(), mean_of("trip_duration_min", "avg_duration"))
    name = lambda end, zone: zones.select(F.col("LocationID").alias(end), F.col("Zone").alias(zone))
    named = flows.join(name("PULocationID", "pickup_zone"), "PULocationID", "left")
    named = named.join(name("DOLocationID", "dropoff_zone"), "DOLocationID", "left")
    return named.select(*ends, "pickup_zone", "dropoff_zone", "trips", "revenue", "avg_duration")


def zone_hour_heatmap(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup zone by hour matrix of trip counts, busiest zone first; a cell without trips is NULL."""
    hours = [F.nullif(F.count_if(F.col("pickup_hour") == h), F.lit(0)).alias(f"h{h:02d}") for h in range(24)]
    counts = non_null_keys(clean, "PULocationID").groupBy("PULocationID").agg(trips(), *hours)
    named = join_zone_names(counts, zones).orderBy(*_busiest())
    return named.select("PULocationID", "Zone", "Borough", "trips", *[f"h{h:02d}" for h in range(24)])


# ---------------------------------------------------------------------------
# Fleet planning
# ---------------------------------------------------------------------------


def profitable_patterns(clean: DataFrame, min_trips: int = 1000, k: int = 15) -> DataFrame:
    """Hour and rate label pairs with the highest mean revenue per trip, to 3 places."""
    grouped = clean.groupBy("pickup_hour", "ratecode_label").agg(
        trips(), mean_of("fare_per_mile"), mean_of("tip_rate"), avg_revenue()
    )
    ranked = top_k(
        grouped,
        [F.desc_nulls_last("avg_revenue"), F.asc("pickup_hour"), F.asc("ratecode_label")],
        k,
        min_trips,
    )
    return round_measures(ranked, 3)


def capacity_priority(clean: DataFrame, zones: DataFrame, min_trips: int = 1000, k: int = 20) -> DataFrame:
    """Hour and pickup zone pairs with the most trips, with names, to 3 places."""
    grouped = (
        non_null_keys(clean, "PULocationID")
        .groupBy("pickup_hour", "PULocationID")
        .agg(trips(), avg_revenue(), mean_of("duration_per_mile"))
    )
    order = [F.desc("trips"), F.asc("pickup_hour"), F.asc("PULocationID")]
    named = join_zone_names(top_k(grouped, order, k, min_trips), zones)
    ordered = named.orderBy(*order).select(
        "pickup_hour", "Zone", "Borough", "trips", "avg_revenue", "avg_duration_per_mile"
    )
    return round_measures(ordered, 3)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the analyses, used to test the Spark plans
# ---------------------------------------------------------------------------

_WITH_CLEAN = f"WITH {CLEAN_TRIPS_CTES}"
_WITH_CLEAN_ZONES = f"WITH {CLEAN_TRIPS_CTES},\n{ZONE_NAMES_CTE}"
_DAY_INDEX = "CAST(isodow(pickup_date) AS INTEGER)"

HOURLY_DEMAND_SQL = f"""{_WITH_CLEAN}
SELECT pickup_hour, count(*) AS trip_count FROM clean GROUP BY pickup_hour ORDER BY pickup_hour"""

HOURLY_ANALYSIS_SQL = f"""{_WITH_CLEAN}
SELECT pickup_hour, count(*) AS trip_count, sum(total_amount) AS total_revenue, avg(total_amount) AS avg_fare,
  avg(trip_distance) AS avg_trip_distance, avg(trip_duration_min) AS avg_duration
FROM clean GROUP BY pickup_hour ORDER BY pickup_hour"""

HOURLY_REVENUE_PER_TRIP_SQL = f"""{_WITH_CLEAN}
SELECT pickup_hour, count(*) AS trip_count, sum(total_amount) AS total_revenue,
  sum(total_amount) / count(*) AS revenue_per_trip
FROM clean GROUP BY pickup_hour ORDER BY pickup_hour"""

WEEKDAY_ANALYSIS_SQL = f"""{_WITH_CLEAN}
SELECT pickup_day_of_week, is_weekend, min({_DAY_INDEX}) AS day_index, count(*) AS trips,
  sum(total_amount) AS total_revenue, avg(total_amount) AS avg_revenue_per_trip,
  avg(trip_distance) AS avg_distance, avg(trip_duration_min) AS avg_duration
FROM clean GROUP BY pickup_day_of_week, is_weekend ORDER BY day_index"""

DAILY_TRIP_COUNTS_SQL = f"""{_WITH_CLEAN}
SELECT pickup_date, pickup_day_of_week, count(*) AS daily_trips
FROM clean GROUP BY pickup_date, pickup_day_of_week ORDER BY pickup_date"""

WEEKDAY_DAILY_AVERAGE_SQL = f"""{_WITH_CLEAN},
daily AS (
  SELECT pickup_date, pickup_day_of_week, count(*) AS daily_trips
  FROM clean GROUP BY pickup_date, pickup_day_of_week
)
SELECT pickup_day_of_week, min({_DAY_INDEX}) AS day_index, avg(daily_trips) AS avg_daily_trips,
  quantile_cont(CAST(daily_trips AS DOUBLE), 0.5) AS median_daily_trips
FROM daily GROUP BY pickup_day_of_week ORDER BY day_index"""

WEEKDAY_HOUR_DEMAND_SQL = f"""{_WITH_CLEAN}
SELECT pickup_day_of_week, pickup_hour, count(*) AS trip_count
FROM clean GROUP BY pickup_day_of_week, pickup_hour ORDER BY pickup_day_of_week, pickup_hour"""

WEEKDAY_HOUR_PIVOT_SQL = f"""{_WITH_CLEAN},
days AS (
  SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
    (6, 'Saturday'), (7, 'Sunday')) AS d(day_index, pickup_day_of_week)
)
SELECT d.pickup_day_of_week,
  {", ".join(f"CAST(NULLIF(count(*) FILTER (WHERE c.pickup_hour = {h}), 0) AS BIGINT) AS h{h:02d}" for h in range(24))}
FROM days d LEFT JOIN clean c ON c.pickup_day_of_week = d.pickup_day_of_week
GROUP BY d.day_index, d.pickup_day_of_week ORDER BY d.day_index"""

PAYMENT_ANALYSIS_SQL = f"""{_WITH_CLEAN}
SELECT payment_type_label, count(*) AS trips, avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
  avg(tip_rate) AS avg_tip_rate, sum(total_amount) AS total_revenue
FROM clean GROUP BY payment_type_label ORDER BY trips DESC, payment_type_label"""

PAYMENT_MIX_SQL = f"""{_WITH_CLEAN}
SELECT payment_type_label, count(*) AS trips
FROM clean GROUP BY payment_type_label ORDER BY trips DESC, payment_type_label"""

PAYMENT_SHARE_SQL = f"""{_WITH_CLEAN},
g AS (
  SELECT payment_type_label, count(*) AS trips, avg(tip_rate) AS avg_tip_rate, avg(tip_amount) AS avg_tip,
    sum(total_amount) AS total_revenue
  FROM clean GROUP BY payment_type_label
)
SELECT payment_type_label, trips,
  round_even(avg_tip_rate * 100, 0) / 100 AS avg_tip_rate,
  round_even(avg_tip * 100, 0) / 100 AS avg_tip,
  round_even(total_revenue * 100, 0) / 100 AS total_revenue,
  round_even(CAST(trips AS DOUBLE) / (SELECT count(*) FROM clean) * 100 * 100, 0) / 100 AS trip_share_pct
FROM g ORDER BY trips DESC, payment_type_label"""

HOUR_INEFFICIENCY_SQL = f"""{_WITH_CLEAN}
SELECT pickup_hour, avg(duration_per_mile) AS avg_duration_per_mile
FROM clean GROUP BY pickup_hour ORDER BY avg_duration_per_mile DESC NULLS LAST, pickup_hour"""


def _scorecard_sql(key: str, where: str = "") -> str:
    return f"""{_WITH_CLEAN},
g AS (
  SELECT {key}, count(*) AS trips, avg(fare_per_mile) AS f, avg(duration_per_mile) AS d, avg(tip_rate) AS t
  FROM clean {where} GROUP BY {key}
)
SELECT {key}, trips, round_even(f * 1000, 0) / 1000 AS avg_fare_per_mile,
  round_even(d * 1000, 0) / 1000 AS avg_duration_per_mile, round_even(t * 1000, 0) / 1000 AS avg_tip_rate
FROM g ORDER BY trips DESC, {key}"""


VENDOR_SCORECARD_SQL = _scorecard_sql("VendorID", "WHERE VendorID IS NOT NULL")
VENDOR_SCORECARD_BY_ID_SQL = VENDOR_SCORECARD_SQL.replace("ORDER BY trips DESC, VendorID", "ORDER BY VendorID")
RATE_SCORECARD_SQL = _scorecard_sql("ratecode_label")
HOUR_SCORECARD_SQL = _scorecard_sql("pickup_hour")

_TOP_ZONES_CTE = """top AS (
  SELECT PULocationID, count(*) AS trips, sum(total_amount) AS revenue, avg(total_amount) AS avg_revenue
  FROM clean WHERE PULocationID IS NOT NULL GROUP BY PULocationID
  ORDER BY trips DESC, PULocationID LIMIT 15
)"""

TOP_PICKUP_ZONES_SQL = f"""{_WITH_CLEAN},
{_TOP_ZONES_CTE}
SELECT * FROM top ORDER BY trips DESC, PULocationID"""

TOP_PICKUP_LABELS_SQL = f"""{_WITH_CLEAN},
{_TOP_ZONES_CTE}
SELECT CAST(PULocationID AS VARCHAR) AS PULocationID, trips, revenue, avg_revenue
FROM top ORDER BY trips, top.PULocationID"""

TOP_PICKUP_ZONES_NAMED_SQL = f"""{_WITH_CLEAN_ZONES},
{_TOP_ZONES_CTE}
SELECT t.PULocationID, z.Zone, z.Borough, t.trips, t.revenue, t.avg_revenue
FROM top t LEFT JOIN zones z ON z.LocationID = t.PULocationID ORDER BY t.trips DESC, t.PULocationID"""

TOP_PICKUP_ZONES_REVENUE_SQL = f"""{_WITH_CLEAN_ZONES},
{_TOP_ZONES_CTE}
SELECT z.Zone, z.Borough, t.trips, t.revenue, t.revenue / t.trips AS revenue_per_trip
FROM top t LEFT JOIN zones z ON z.LocationID = t.PULocationID ORDER BY t.revenue DESC, t.PULocationID"""

SLOWEST_ZONES_SQL = f"""{_WITH_CLEAN}
SELECT PULocationID, count(*) AS trips, avg(duration_per_mile) AS avg_duration_per_mile
FROM clean WHERE PULocationID IS NOT NULL GROUP BY PULocationID HAVING count(*) >= 1000
ORDER BY avg_duration_per_mile DESC NULLS LAST, PULocationID LIMIT 15"""

SLOWEST_ZONES_MIN_DISTANCE_SQL = f"""{_WITH_CLEAN_ZONES},
top AS (
  SELECT PULocationID, count(*) AS trips, avg(duration_per_mile) AS avg_duration_per_mile
  FROM clean WHERE PULocationID IS NOT NULL AND trip_distance >= 1 GROUP BY PULocationID
  HAVING count(*) >= 1000 ORDER BY avg_duration_per_mile DESC NULLS LAST, PULocationID LIMIT 15
)
SELECT t.PULocationID, z.Zone, z.Borough, t.trips, t.avg_duration_per_mile
FROM top t LEFT JOIN zones z ON z.LocationID = t.PULocationID
ORDER BY t.avg_duration_per_mile DESC NULLS LAST, t.PULocationID"""

ZONE_SCORECARD_SQL = f"""{_WITH_CLEAN_ZONES},
top AS (
  SELECT PULocationID, count(*) AS trips, avg(fare_per_mile) AS avg_fare_per_mile,
    avg(duration_per_mile) AS avg_duration_per_mile, avg(tip_rate) AS avg_tip_rate
  FROM clean WHERE PULocationID IS NOT NULL GROUP BY PULocationID HAVING count(*) >= 5000
  ORDER BY trips DESC, PULocationID LIMIT 15
)
SELECT z.Zone, z.Borough, t.trips, t.avg_fare_per_mile, t.avg_duration_per_mile, t.avg_tip_rate
FROM top t LEFT JOIN zones z ON z.LocationID = t.PULocationID ORDER BY t.trips DESC, t.PULocationID"""

PROFITABLE_PATTERNS_SQL = f"""{_WITH_CLEAN},
top AS (
  SELECT pickup_hour, ratecode_label, count(*) AS trips, avg(fare_per_mile) AS f, avg(tip_rate) AS t,
    avg(total_amount) AS r
  FROM clean GROUP BY pickup_hour, ratecode_label HAVING count(*) >= 1000
  ORDER BY r DESC NULLS LAST, pickup_hour, ratecode_label LIMIT 15
)
SELECT pickup_hour, ratecode_label, trips, round_even(f * 1000, 0) / 1000 AS avg_fare_per_mile,
  round_even(t * 1000, 0) / 1000 AS avg_tip_rate, round_even(r * 1000, 0) / 1000 AS avg_revenue
FROM top ORDER BY r DESC NULLS LAST, pickup_hour, ratecode_label"""

CAPACITY_PRIORITY_SQL = f"""{_WITH_CLEAN_ZONES},
top AS (
  SELECT pickup_hour, PULocationID, count(*) AS trips, avg(total_amount) AS r, avg(duration_per_mile) AS d
  FROM clean WHERE PULocationID IS NOT NULL GROUP BY pickup_hour, PULocationID HAVING count(*) >= 1000
  ORDER BY trips DESC, pickup_hour, PULocationID LIMIT 20
)
SELECT t.pickup_hour, z.Zone, z.Borough, t.trips, round_even(t.r * 1000, 0) / 1000 AS avg_revenue,
  round_even(t.d * 1000, 0) / 1000 AS avg_duration_per_mile
FROM top t LEFT JOIN zones z ON z.LocationID = t.PULocationID
ORDER BY t.trips DESC, t.pickup_hour, t.PULocationID"""
