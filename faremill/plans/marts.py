"""The five summary tables ("marts") of clean trips.

Each mart is one grouped aggregate of clean trips.  Groups are small
(24 hours, about 31 dates, a few hundred zones, a handful of labels), so
after the map-side partial aggregate only a few rows per task cross the
shuffle, whatever the size of the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.operators.cleaning import CLEAN_TRIPS_CTES
from faremill.operators.relational import (
    avg_revenue,
    join_zone_names,
    mean_of,
    non_null_keys,
    revenue,
    trips,
)
from faremill.sources.storage import ensure_checkpoint_dir


def _efficiency() -> list:
    return [
        mean_of("fare_per_mile"),
        mean_of("duration_per_mile"),
        mean_of("tip_rate"),
    ]


def hourly_mart(clean: DataFrame) -> DataFrame:
    """Trips, revenue and efficiency per pickup hour."""
    return clean.groupBy("pickup_hour").agg(trips(), revenue(), avg_revenue(), *_efficiency())


def daily_mart(clean: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date, with the date's weekday name."""
    return clean.groupBy("pickup_date", "pickup_day_of_week").agg(trips(), revenue(), avg_revenue())


def zone_measures(clean: DataFrame) -> DataFrame:
    """The hourly mart's measures per non-NULL pickup zone id, without names."""
    return (
        non_null_keys(clean, "PULocationID")
        .groupBy("PULocationID")
        .agg(trips(), revenue(), avg_revenue(), *_efficiency())
    )


def zone_mart(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """The hourly mart's measures per pickup zone id, with zone and borough names.

    Aggregates first and names afterwards, so the join sees one row per zone.
    """
    return join_zone_names(zone_measures(clean), zones)


def payment_mart(clean: DataFrame) -> DataFrame:
    """Revenue and tipping per payment method label."""
    return clean.groupBy("payment_type_label").agg(
        trips(), revenue(), avg_revenue(), mean_of("tip_amount", "avg_tip"), mean_of("tip_rate")
    )


def rate_mart(clean: DataFrame) -> DataFrame:
    """Revenue and efficiency per rate code label."""
    return clean.groupBy("ratecode_label").agg(
        trips(), revenue(), avg_revenue(), mean_of("fare_per_mile"), mean_of("duration_per_mile")
    )


def build_all_marts(clean: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """All five marts by name (hourly, daily, zone, payment, rate), as five separate plans."""
    return {
        "hourly": hourly_mart(clean),
        "daily": daily_mart(clean),
        "zone": zone_mart(clean, zones),
        "payment": payment_mart(clean),
        "rate": rate_mart(clean),
    }


# Group keys of each mart, in the order of the grouping sets below.
_MART_GROUPS = {
    "hourly": ["pickup_hour"],
    "daily": ["pickup_date", "pickup_day_of_week"],
    "zone": ["PULocationID"],
    "payment": ["payment_type_label"],
    "rate": ["ratecode_label"],
}
_ALL_KEYS = ["pickup_hour", "pickup_date", "pickup_day_of_week", "PULocationID", "payment_type_label", "ratecode_label"]
_MART_MEASURES = {
    "hourly": ["trips", "revenue", "avg_revenue", "avg_fare_per_mile", "avg_duration_per_mile", "avg_tip_rate"],
    "daily": ["trips", "revenue", "avg_revenue"],
    "zone": ["trips", "revenue", "avg_revenue", "avg_fare_per_mile", "avg_duration_per_mile", "avg_tip_rate"],
    "payment": ["trips", "revenue", "avg_revenue", "avg_tip", "avg_tip_rate"],
    "rate": ["trips", "revenue", "avg_revenue", "avg_fare_per_mile", "avg_duration_per_mile"],
}


def _grouping_id(keys: list[str]) -> int:
    """Spark's grouping id of a grouping set: one bit per key left out, first key highest."""
    gid = 0
    for key in _ALL_KEYS:
        gid = (gid << 1) | (0 if key in keys else 1)
    return gid


def marts_in_one_pass(clean: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """All five marts from one scan of the clean trips.

    One aggregate over five grouping sets: each row is expanded once per
    set before the map-side partial aggregate, so the clean table is read
    once and one small shuffle carries the partial results of every mart.
    The combined result (a few hundred rows) is checkpointed into the
    session's shared checkpoint folder and split into the marts, which are
    then cheap to write one by one.
    """
    combined = clean.groupingSets(list(_MART_GROUPS.values()), *_ALL_KEYS).agg(
        F.grouping_id().alias("__set"),
        trips(),
        revenue(),
        avg_revenue(),
        mean_of("fare_per_mile"),
        mean_of("duration_per_mile"),
        mean_of("tip_rate"),
        mean_of("tip_amount", "avg_tip"),
    )
    ensure_checkpoint_dir(clean.sparkSession)
    combined = combined.checkpoint(eager=True)
    out = {}
    for name, keys in _MART_GROUPS.items():
        part = combined.filter(F.col("__set") == F.lit(_grouping_id(keys)))
        if name == "zone":
            part = non_null_keys(part, "PULocationID")
        out[name] = part.select(*keys, *_MART_MEASURES[name])
    out["zone"] = join_zone_names(out["zone"], zones)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the marts, used to test the Spark plans
# ---------------------------------------------------------------------------

ZONE_NAMES_CTE = """zones AS (
  SELECT LocationID,
    CASE WHEN Borough IN ('N/A', '') THEN NULL ELSE Borough END AS Borough,
    CASE WHEN Zone IN ('N/A', '') THEN NULL ELSE Zone END AS Zone,
    CASE WHEN service_zone IN ('N/A', '') THEN NULL ELSE service_zone END AS service_zone
  FROM taxi_zones
)"""

MART_HOURLY_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT pickup_hour, count(*) AS trips, sum(total_amount) AS revenue, avg(total_amount) AS avg_revenue,
  avg(fare_per_mile) AS avg_fare_per_mile, avg(duration_per_mile) AS avg_duration_per_mile,
  avg(tip_rate) AS avg_tip_rate
FROM clean GROUP BY pickup_hour ORDER BY pickup_hour"""

MART_DAILY_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT pickup_date, pickup_day_of_week, count(*) AS trips, sum(total_amount) AS revenue,
  avg(total_amount) AS avg_revenue
FROM clean GROUP BY pickup_date, pickup_day_of_week ORDER BY pickup_date"""

ZONE_MEASURES_CTE = """zone_measures AS (
  SELECT PULocationID, count(*) AS trips, sum(total_amount) AS revenue, avg(total_amount) AS avg_revenue,
    avg(fare_per_mile) AS avg_fare_per_mile, avg(duration_per_mile) AS avg_duration_per_mile,
    avg(tip_rate) AS avg_tip_rate
  FROM clean WHERE PULocationID IS NOT NULL GROUP BY PULocationID
),
mart_zone AS (
  SELECT m.*, z.Zone, z.Borough FROM zone_measures m LEFT JOIN zones z ON z.LocationID = m.PULocationID
)"""

MART_ZONE_SQL = f"""WITH {CLEAN_TRIPS_CTES},
{ZONE_NAMES_CTE},
{ZONE_MEASURES_CTE}
SELECT * FROM mart_zone ORDER BY PULocationID"""

MART_PAYMENT_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT payment_type_label, count(*) AS trips, sum(total_amount) AS revenue, avg(total_amount) AS avg_revenue,
  avg(tip_amount) AS avg_tip, avg(tip_rate) AS avg_tip_rate
FROM clean GROUP BY payment_type_label ORDER BY payment_type_label"""

MART_RATE_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT ratecode_label, count(*) AS trips, sum(total_amount) AS revenue, avg(total_amount) AS avg_revenue,
  avg(fare_per_mile) AS avg_fare_per_mile, avg(duration_per_mile) AS avg_duration_per_mile
FROM clean GROUP BY ratecode_label ORDER BY ratecode_label"""

BUILD_MARTS_SQL = f"""WITH {CLEAN_TRIPS_CTES},
{ZONE_NAMES_CTE},
{ZONE_MEASURES_CTE}
SELECT 'hourly' AS mart, count(DISTINCT pickup_hour) AS row_count, count(*) AS trips,
  sum(total_amount) AS revenue FROM clean
UNION ALL SELECT 'daily', count(DISTINCT pickup_date), count(*), sum(total_amount) FROM clean
UNION ALL SELECT 'zone', count(*), sum(trips), sum(revenue) FROM mart_zone
UNION ALL SELECT 'payment', count(DISTINCT payment_type_label), count(*), sum(total_amount) FROM clean
UNION ALL SELECT 'rate', count(DISTINCT ratecode_label), count(*), sum(total_amount) FROM clean"""
