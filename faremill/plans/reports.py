"""Named reports over a data folder, each a function of (spark, data_dir).

A data folder holds the month's raw trips as ``trip_records.parquet``, an
optional corrected re-publication as ``trip_redeliveries.parquet`` and the
zone lookup as ``taxi_zones.parquet``.  Every report reads those tables and
returns a lazy DataFrame; reports over clean trips run the whole cleaning
chain (impute, validate, deduplicate, derive) as part of their plan, and
reports that are jobs write their outputs under a fresh folder in the
session's shared checkpoint directory.

The thresholds are the published month's: January 2025, at most 180
minutes, 100 miles and 6 passengers.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from faremill.config import DEFAULT_CONFIG
from faremill.operators import cleaning, profile
from faremill.operators.cleaning import CLEAN_TRIPS_CTES, clean_trips_ctes
from faremill.operators.relational import join_zone_names
from faremill.plans import analyses, comparisons, dashboard, durations, fleet, increments, inspection, jobs, marts
from faremill.plans.marts import ZONE_NAMES_CTE
from faremill.schema import CLEAN_TRIP_SCHEMA, RAW_TRIP_SCHEMA
from faremill.sources.storage import place_by_time, read_clean_table, shared_scratch_dir
from faremill.sources.tables import (
    NEXT_TRIP_TABLE,
    REDELIVERY_TABLE,
    TRIP_TABLE,
    ZONE_TABLE,
    nan_as_null,
    read_trips,
    read_zones,
    table_path,
)

#: Rows whose copies one task looks for, about.
ROWS_AT_ONCE = 400_000
LOG = logging.getLogger("faremill.reports")
NEXT_MONTH = replace(DEFAULT_CONFIG, month=2)


def raw_trips(spark: SparkSession, data_dir: str, table: str = TRIP_TABLE) -> DataFrame:
    """The folder's raw trip records (or its re-publication), conformed to the declared schema."""
    return read_trips(spark, table_path(data_dir, table))


def raw_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's raw trip records with the file's own columns, order and types; NaN is NULL."""
    return nan_as_null(spark.read.parquet(table_path(data_dir, TRIP_TABLE)))


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's zone lookup with missing-value markers as NULL."""
    return read_zones(spark, table_path(data_dir, ZONE_TABLE))


def clean_trips_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's clean trips as a lazy plan from the raw records (nothing is written)."""
    return cleaning.clean_trips(raw_trips(spark, data_dir), DEFAULT_CONFIG)


# ---------------------------------------------------------------------------
# Cleaning steps
# ---------------------------------------------------------------------------


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with missing passenger counts, rate codes, store flags and fees filled; every row kept."""
    return cleaning.impute_missing(raw_trips(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells of the raw table before and after filling (one row)."""
    return cleaning.null_audit(raw_trips(spark, data_dir))


def derive_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled raw trips with the thirteen derived fields, invalid rows included."""
    return cleaning.derive_trip_features(raw_trips(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each validity rule, each row charged to the first rule it fails."""
    derived = cleaning.derive_trip_features(raw_trips(spark, data_dir))
    return cleaning.cleaning_funnel(derived, DEFAULT_CONFIG)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with exact repeats removed (the clean rows)."""
    return clean_trips_plan(spark, data_dir)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows, repeats removed and distinct rows (one row).

    Rows are placed in ranges of bounded size first, so a task's memory does
    not grow with the table or with the parts in which its files are read.
    """
    raw = raw_trips(spark, data_dir)
    placed = place_by_time(raw, raw.count() // ROWS_AT_ONCE + 1)
    return cleaning.duplicate_report(cleaning.valid_records(placed, DEFAULT_CONFIG, cleaning.median_subquery(raw)))


def quality_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each quality rule among all derived trips, invalid ones included."""
    derived = cleaning.derive_trip_features(raw_trips(spark, data_dir))
    return cleaning.quality_check_report(derived, DEFAULT_CONFIG)


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with ``N/A`` and empty text as NULL."""
    return zone_lookup(spark, data_dir)


def zone_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with the pickup zone's name and borough (NULL when unknown)."""
    return join_zone_names(clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, types and non-NULL/NULL counts per column of the raw file as it is; logs its first five rows."""
    raw = raw_file(spark, data_dir)
    for row in raw.take(5):
        LOG.info("raw trip preview: %s", row)
    return profile.raw_profile(raw)


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw trip records in a defined order (all columns ascending, NULLs last)."""
    return profile.preview(raw_trips(spark, data_dir), 5)


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL values per column of the raw file, NaN counted as NULL, in file order."""
    return profile.null_counts(raw_file(spark, data_dir))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job into a scratch folder and return the written clean table."""
    out = shared_scratch_dir(spark)
    jobs.clean_month(spark, table_path(data_dir, TRIP_TABLE), f"{out}/clean_trips", DEFAULT_CONFIG)
    return read_clean_table(spark, f"{out}/clean_trips")


def clean_trips_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the month, apply the re-publication to the written table, return the table."""
    out = shared_scratch_dir(spark)
    clean_path = f"{out}/clean_trips"
    jobs.clean_month(spark, table_path(data_dir, TRIP_TABLE), clean_path, DEFAULT_CONFIG)
    jobs.apply_redelivery(spark, table_path(data_dir, REDELIVERY_TABLE), clean_path, DEFAULT_CONFIG)
    return read_clean_table(spark, clean_path)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the five marts; returns rows, trips and revenue per mart."""
    out = shared_scratch_dir(spark)
    return jobs.build_marts(spark, clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir), f"{out}/marts")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, then the seven dashboard sheets from their CSV folders, as one long table."""
    out = shared_scratch_dir(spark)
    jobs.build_marts(spark, clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir), f"{out}/marts").collect()
    return jobs.refresh_dashboard(spark, f"{out}/marts")


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, build marts and dashboard data in one run; returns the row accounting."""
    out = shared_scratch_dir(spark)
    return jobs.monthly_refresh(
        spark,
        table_path(data_dir, TRIP_TABLE),
        table_path(data_dir, ZONE_TABLE),
        out,
        DEFAULT_CONFIG,
    )


def multi_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load January and February into one clean table and build the marts; returns the accounting per month."""
    deliveries = [(table_path(data_dir, TRIP_TABLE), DEFAULT_CONFIG), (table_path(data_dir, NEXT_TRIP_TABLE), NEXT_MONTH)]
    return jobs.refresh_months(spark, deliveries, zone_lookup(spark, data_dir), shared_scratch_dir(spark))


def mart_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the month's stored marts up to date with the re-publication; returns every mart row before and after."""
    out, zones = shared_scratch_dir(spark), zone_lookup(spark, data_dir)
    clean_path = f"{out}/clean_trips"
    jobs.clean_month(spark, table_path(data_dir, TRIP_TABLE), clean_path, DEFAULT_CONFIG)
    increments.build_incremental_marts(read_clean_table(spark, clean_path), zones, out)
    return increments.redeliver_marts(spark, table_path(data_dir, REDELIVERY_TABLE), clean_path, zones, out, DEFAULT_CONFIG)


def zone_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical trip durations per pickup zone and hour, from summaries written per date."""
    path = f"{shared_scratch_dir(spark)}/duration_sketches"
    sketches = increments.duration_sketches(clean_trips_plan(spark, data_dir))
    increments.store_dates(sketches, path)
    return increments.zone_duration_quartiles(increments.stored_dates(spark, path, sketches), zone_lookup(spark, data_dir))


# ---------------------------------------------------------------------------
# Comparisons between deliveries
# ---------------------------------------------------------------------------


def both_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of January and February, each month cleaned by itself, as a lazy plan."""
    following = cleaning.clean_trips(raw_trips(spark, data_dir, NEXT_TRIP_TABLE), NEXT_MONTH)
    return clean_trips_plan(spark, data_dir).unionByName(following, allowMissingColumns=True)


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the corrected re-publication changed, per re-published date."""
    return comparisons.redelivery_audit(raw_trips(spark, data_dir), raw_trips(spark, data_dir, REDELIVERY_TABLE), DEFAULT_CONFIG)


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone in January and February, and the change of daily trips."""
    return comparisons.month_over_month(both_months(spark, data_dir), zone_lookup(spark, data_dir), DEFAULT_CONFIG, NEXT_MONTH)


def revenue_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup date without the trips that either month's delivery refunds."""
    delivered = [raw_trips(spark, data_dir, table) for table in (TRIP_TABLE, NEXT_TRIP_TABLE)]
    return comparisons.revenue_after_refunds(both_months(spark, data_dir), delivered)


# ---------------------------------------------------------------------------
# Records to look into
# ---------------------------------------------------------------------------


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records that cleaning rejects, with the rules they break, to a table of their own; returns it."""
    path = f"{shared_scratch_dir(spark)}/rejected_trips"
    return jobs.set_aside_rejected(spark, table_path(data_dir, TRIP_TABLE), path, DEFAULT_CONFIG)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare their distance, duration and rate code don't explain."""
    return inspection.fare_outliers(clean_trips_plan(spark, data_dir))


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's revenue split into fares, tips, tolls and fees, and what no part explains."""
    return inspection.revenue_breakdown(clean_trips_plan(spark, data_dir))


# ---------------------------------------------------------------------------
# Marts
# ---------------------------------------------------------------------------


def mart_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mart: trips, revenue and efficiency per pickup hour."""
    return marts.hourly_mart(clean_trips_plan(spark, data_dir))


def mart_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart: trips and revenue per pickup date."""
    return marts.daily_mart(clean_trips_plan(spark, data_dir))


def mart_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone mart: the hourly measures per pickup zone, with names."""
    return marts.zone_mart(clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir))


def mart_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment mart: revenue and tipping per payment label."""
    return marts.payment_mart(clean_trips_plan(spark, data_dir))


def mart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate mart: revenue and efficiency per rate code label."""
    return marts.rate_mart(clean_trips_plan(spark, data_dir))


# ---------------------------------------------------------------------------
# Dashboard sheets (from marts computed in the same plan)
# ---------------------------------------------------------------------------


def dash_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sheet: revenue per pickup hour."""
    return dashboard.hourly_revenue_sheet(mart_hourly(spark, data_dir))


def dash_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sheet: trips per pickup hour."""
    return dashboard.hourly_demand_sheet(mart_hourly(spark, data_dir))


def dash_hourly_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sheet: minutes per mile per pickup hour."""
    return dashboard.hourly_efficiency_sheet(mart_hourly(spark, data_dir))


def dash_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline figures: unweighted zone means and total trips."""
    return dashboard.kpi_summary(mart_zone(spark, data_dir))


def dash_payment_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sheet: trips per payment label, most first."""
    return dashboard.payment_trips_sheet(mart_payment(spark, data_dir))


def dash_top_zones_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sheet: the ten zone names with the highest mean revenue, shown ascending."""
    return dashboard.top_zones_revenue_sheet(mart_zone(spark, data_dir))


def dash_top_zones_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sheet: the fifteen zone names with the most trips."""
    return dashboard.top_zones_trips_sheet(mart_zone(spark, data_dir))


# ---------------------------------------------------------------------------
# Analyses
# ---------------------------------------------------------------------------


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour."""
    return analyses.hourly_demand(clean_trips_plan(spark, data_dir))


def hourly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, revenue, mean charged amount, distance and duration per pickup hour."""
    return analyses.hourly_analysis(clean_trips_plan(spark, data_dir))


def hourly_revenue_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per trip by pickup hour, as total revenue over trip count."""
    return analyses.hourly_revenue_per_trip(clean_trips_plan(spark, data_dir))


def weekday_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per weekday, Monday first."""
    return analyses.weekday_analysis(clean_trips_plan(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date with its weekday name."""
    return analyses.daily_trip_counts(clean_trips_plan(spark, data_dir))


def weekday_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median daily trips per weekday, Monday first."""
    return analyses.weekday_daily_average(clean_trips_plan(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday and pickup hour, long form."""
    return analyses.weekday_hour_demand(clean_trips_plan(spark, data_dir))


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday by hour trip matrix, seven rows, columns h00 to h23."""
    return analyses.weekday_hour_pivot(clean_trips_plan(spark, data_dir))


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares and tips per payment label, busiest first."""
    return analyses.payment_analysis(clean_trips_plan(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment label, most common first."""
    return analyses.payment_mix(clean_trips_plan(spark, data_dir))


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips, tipping and revenue per payment label, to two places."""
    return analyses.payment_share(clean_trips_plan(spark, data_dir))


def hour_inefficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes per mile per pickup hour, slowest first."""
    return analyses.hour_inefficiency(clean_trips_plan(spark, data_dir))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency scorecard per meter vendor, busiest first, to three places."""
    return analyses.vendor_scorecard(clean_trips_plan(spark, data_dir))


def vendor_scorecard_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor scorecard in vendor id order."""
    return analyses.vendor_scorecard(clean_trips_plan(spark, data_dir), by_vendor=True)


def rate_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency scorecard per rate code label, busiest first, to three places."""
    return analyses.rate_scorecard(clean_trips_plan(spark, data_dir))


def hour_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency scorecard per pickup hour, busiest first, to three places."""
    return analyses.hour_scorecard(clean_trips_plan(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen busiest pickup zone ids."""
    return analyses.top_pickup_zones(clean_trips_plan(spark, data_dir), k=15)


def top_pickup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen busiest zones with the id as text, least busy first."""
    return analyses.top_pickup_labels(clean_trips_plan(spark, data_dir), k=15)


def top_pickup_zones_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen busiest zones with names."""
    return analyses.top_pickup_zones_named(clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir), k=15)


def top_pickup_zones_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen busiest zones re-sorted by revenue, with revenue per trip."""
    return analyses.top_pickup_zones_revenue(clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir), k=15)


def slowest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones with the most minutes per mile among zones with at least 1,000 trips."""
    return analyses.slowest_zones(clean_trips_plan(spark, data_dir), min_trips=1000, k=15)


def slowest_zones_min_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowest zones counting only trips of at least one mile, with names."""
    return analyses.slowest_zones_min_distance(
        clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir), min_miles=1.0, min_trips=1000, k=15
    )


def zone_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency of the fifteen busiest zones with at least 5,000 trips, with names."""
    clean, zones = clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir)
    return analyses.zone_scorecard(clean, zones, min_trips=5000, k=15)


def profitable_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and rate label pairs with the highest mean revenue (at least 1,000 trips)."""
    return analyses.profitable_patterns(clean_trips_plan(spark, data_dir), min_trips=1000, k=15)


def capacity_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and zone pairs with the most trips (at least 1,000), with names."""
    clean, zones = clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir)
    return analyses.capacity_priority(clean, zones, min_trips=1000, k=20)


def dropoff_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per pair of pickup and drop-off zones, with both names."""
    return analyses.dropoff_zone_flows(clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir))


def zone_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zone by hour trip matrix, busiest zone first."""
    return analyses.zone_hour_heatmap(clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir))


# ---------------------------------------------------------------------------
# Fleet planning
# ---------------------------------------------------------------------------


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected pickups per zone and hour of the month's last seven days, beside those that came."""
    return fleet.zone_demand_forecast(clean_trips_plan(spark, data_dir), DEFAULT_CONFIG, days=7)


def zone_fleet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs against pickups per zone and hour of day, with names."""
    return fleet.zone_fleet_balance(clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied cabs per borough at each minute of the month."""
    return fleet.trips_under_way(clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir), DEFAULT_CONFIG)


def idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes from a drop-off to the zone's next pickup, per zone and hour, with names."""
    return fleet.idle_gaps(clean_trips_plan(spark, data_dir), zone_lookup(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones and dates with unusual demand, from the first date with four weeks of history to the end of February."""
    first, last = dt.date(2025, 1, 29), dt.date(2025, 2, 28)
    return fleet.demand_anomalies(both_months(spark, data_dir), zone_lookup(spark, data_dir), first, last)


def trip_duration_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each February trip takes, estimated from January's trips and what is known at its start."""
    following = cleaning.clean_trips(raw_trips(spark, data_dir, NEXT_TRIP_TABLE), NEXT_MONTH)
    return durations.trip_duration_estimate(clean_trips_plan(spark, data_dir), following)


# ---------------------------------------------------------------------------
# Profiles of the clean table
# ---------------------------------------------------------------------------


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the clean trips."""
    return profile.profile_shape(clean_trips_plan(spark, data_dir))


def profile_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-NULL count of each clean column."""
    return profile.profile_info(clean_trips_plan(spark, data_dir))


def profile_top_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen clean columns with most NULLs."""
    return profile.profile_top_nulls(clean_trips_plan(spark, data_dir), k=15)


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric clean column, exact quartiles."""
    return profile.profile_describe(clean_trips_plan(spark, data_dir))


def profile_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric clean column, approximate quartiles."""
    return profile.profile_describe(clean_trips_plan(spark, data_dir), approx=True)


def profile_trip_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, duration, fare, tip, total and tip rate statistics, one row per statistic."""
    return profile.trip_economics(clean_trips_plan(spark, data_dir))


def trip_economics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip economics statistics with approximate quartiles."""
    return profile.trip_economics(clean_trips_plan(spark, data_dir), approx=True)


def sample_distance_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable uniform sample of 100,000 clean trips' distance and fare."""
    return profile.sample_rows(clean_trips_plan(spark, data_dir), k=100_000, seed=42, columns=["trip_distance", "fare_amount"])


def zone_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 400 random trips of every pickup zone, so that quiet zones show, with weights that restore the true mix."""
    columns = ["PULocationID", "trip_distance", "fare_amount"]
    return profile.sample_groups(clean_trips_plan(spark, data_dir), ["PULocationID"], k=400, seed=42, columns=columns)


def columns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips projected on the columns whose name contains 'vendor'."""
    return profile.columns_matching(clean_trips_plan(spark, data_dir), "vendor")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports defined here, used to test them
# ---------------------------------------------------------------------------

_NUMERIC_SQL_TYPES = {"int", "bigint", "double"}
_CLEAN_FIELDS = [(f.name, f.dataType.simpleString()) for f in CLEAN_TRIP_SCHEMA.fields]
_RAW_FIELDS = [(f.name, f.dataType.simpleString()) for f in RAW_TRIP_SCHEMA.fields]
_MONTH = (
    "tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' "
    "AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'"
)

LOAD_ZONES_SQL = f"WITH {ZONE_NAMES_CTE}\nSELECT LocationID, Borough, Zone, service_zone FROM zones ORDER BY LocationID"

ZONE_NAME_JOIN_SQL = f"""WITH {CLEAN_TRIPS_CTES},
{ZONE_NAMES_CTE}
SELECT c.*, z.Zone, z.Borough FROM clean c LEFT JOIN zones z ON z.LocationID = c.PULocationID"""

RAW_PROFILE_SQL = f"WITH {CLEAN_TRIPS_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
    f"count({name}) AS non_null, count(*) - count({name}) AS null_count, count(*) AS n_rows FROM raw"
    for i, (name, kind) in enumerate(_RAW_FIELDS)
)

RAW_NULL_COUNTS_SQL = f"WITH {CLEAN_TRIPS_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count FROM raw" for name, _ in _RAW_FIELDS
)

RAW_PREVIEW_SQL = (
    f"WITH {CLEAN_TRIPS_CTES}\nSELECT * FROM raw ORDER BY "
    + ", ".join(f"{name} ASC NULLS LAST" for name, _ in _RAW_FIELDS)
    + " LIMIT 5"
)

PROFILE_SHAPE_SQL = f"WITH {CLEAN_TRIPS_CTES}\nSELECT count(*) AS n_rows, {len(_CLEAN_FIELDS)} AS n_columns FROM clean"

PROFILE_INFO_SQL = f"WITH {CLEAN_TRIPS_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
    f"count({name}) AS non_null FROM clean"
    for i, (name, kind) in enumerate(_CLEAN_FIELDS)
)

PROFILE_TOP_NULLS_SQL = (
    f"WITH {CLEAN_TRIPS_CTES},\nnulls AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count FROM clean"
        for name, _ in _CLEAN_FIELDS
    )
    + "\n)\nSELECT column_name, null_count FROM nulls ORDER BY null_count DESC, column_name LIMIT 15"
)


def _statistics_sql(name: str) -> str:
    x = f"CAST({name} AS DOUBLE)"
    return (
        f"count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, "
        f"quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
        f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max"
    )


PROFILE_DESCRIBE_SQL = f"WITH {CLEAN_TRIPS_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS column_name, {_statistics_sql(name)} FROM clean"
    for name, kind in _CLEAN_FIELDS
    if kind in _NUMERIC_SQL_TYPES
)

_ECONOMICS = ("trip_distance", "trip_duration_min", "fare_amount", "tip_amount", "total_amount", "tip_rate")
_STAT_SQL = (
    ("count", "CAST(count({c}) AS DOUBLE)"),
    ("mean", "avg({c})"),
    ("std", "stddev_samp({c})"),
    ("min", "min({c})"),
    ("25%", "quantile_cont({c}, 0.25)"),
    ("50%", "quantile_cont({c}, 0.5)"),
    ("75%", "quantile_cont({c}, 0.75)"),
    ("max", "max({c})"),
)

PROFILE_TRIP_ECONOMICS_SQL = f"WITH {CLEAN_TRIPS_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{stat}' AS statistic, "
    + ", ".join(f"{template.format(c=c)} AS {c}" for c in _ECONOMICS)
    + " FROM clean"
    for stat, template in _STAT_SQL
)

COLUMNS_MATCHING_SQL = f"WITH {CLEAN_TRIPS_CTES}\nSELECT VendorID FROM clean"

CLEAN_TRIPS_REDELIVERY_SQL = f"""WITH {CLEAN_TRIPS_CTES},
{clean_trips_ctes(REDELIVERY_TABLE, "r_")},
covered AS (
  SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM r_raw WHERE {_MONTH}
)
SELECT * FROM clean WHERE pickup_date NOT IN (SELECT pickup_date FROM covered)
UNION ALL
SELECT * FROM r_clean"""

MONTHLY_REFRESH_SQL = f"""WITH {CLEAN_TRIPS_CTES},
charged AS (
  SELECT CASE
    WHEN NOT coalesce({_MONTH}, false) THEN 1
    WHEN NOT coalesce(trip_duration_min > 0 AND trip_duration_min <= 180, false) THEN 2
    WHEN NOT coalesce(trip_distance > 0 AND trip_distance <= 100, false) THEN 3
    WHEN NOT coalesce(fare_amount > 0 AND total_amount > 0, false) THEN 4
    WHEN NOT coalesce(passenger_count BETWEEN 1 AND 6, false) THEN 5
    ELSE 0 END AS failed
  FROM derived
)
SELECT 'raw_rows' AS quantity, count(*) AS value FROM charged
UNION ALL SELECT 'removed_month', count(*) FILTER (WHERE failed = 1) FROM charged
UNION ALL SELECT 'removed_duration', count(*) FILTER (WHERE failed = 2) FROM charged
UNION ALL SELECT 'removed_distance', count(*) FILTER (WHERE failed = 3) FROM charged
UNION ALL SELECT 'removed_amounts', count(*) FILTER (WHERE failed = 4) FROM charged
UNION ALL SELECT 'removed_passengers', count(*) FILTER (WHERE failed = 5) FROM charged
UNION ALL SELECT 'removed_repeats', (SELECT count(*) FROM valid) - (SELECT count(*) FROM clean)
UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM clean)"""
