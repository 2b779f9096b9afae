"""Declared schemas of the raw, clean and summary tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip records as a trip-record publisher delivers them.  Other columns
# may follow; they pass through cleaning untouched.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)

# Columns that every raw trip file must carry: the ones cleaning and the
# summaries read.  The remaining declared columns are optional.
REQUIRED_TRIP_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
)

# The thirteen columns cleaning derives, in the order they are appended.
DERIVED_SCHEMA = T.StructType(
    [
        T.StructField("trip_duration_min", T.DoubleType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("pickup_day_of_week", T.StringType()),
        T.StructField("pickup_date", T.DateType()),
        T.StructField("pickup_month", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("time_period", T.StringType()),
        T.StructField("fare_per_mile", T.DoubleType()),
        T.StructField("fare_per_minute", T.DoubleType()),
        T.StructField("duration_per_mile", T.DoubleType()),
        T.StructField("tip_rate", T.DoubleType()),
        T.StructField("ratecode_label", T.StringType()),
        T.StructField("payment_type_label", T.StringType()),
    ]
)
DERIVED_COLUMNS = tuple(f.name for f in DERIVED_SCHEMA.fields)

CLEAN_TRIP_SCHEMA = T.StructType(RAW_TRIP_SCHEMA.fields + DERIVED_SCHEMA.fields)

# Pickup and drop-off zone lookup.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)
ZONE_TEXT_COLUMNS = ("Borough", "Zone", "service_zone")

# The five summary tables ("marts") as they are written to CSV.
MART_SCHEMAS = {
    "hourly": T.StructType(
        [
            T.StructField("pickup_hour", T.IntegerType()),
            T.StructField("trips", T.LongType()),
            T.StructField("revenue", T.DoubleType()),
            T.StructField("avg_revenue", T.DoubleType()),
            T.StructField("avg_fare_per_mile", T.DoubleType()),
            T.StructField("avg_duration_per_mile", T.DoubleType()),
            T.StructField("avg_tip_rate", T.DoubleType()),
        ]
    ),
    "daily": T.StructType(
        [
            T.StructField("pickup_date", T.DateType()),
            T.StructField("pickup_day_of_week", T.StringType()),
            T.StructField("trips", T.LongType()),
            T.StructField("revenue", T.DoubleType()),
            T.StructField("avg_revenue", T.DoubleType()),
        ]
    ),
    "zone": T.StructType(
        [
            T.StructField("PULocationID", T.IntegerType()),
            T.StructField("trips", T.LongType()),
            T.StructField("revenue", T.DoubleType()),
            T.StructField("avg_revenue", T.DoubleType()),
            T.StructField("avg_fare_per_mile", T.DoubleType()),
            T.StructField("avg_duration_per_mile", T.DoubleType()),
            T.StructField("avg_tip_rate", T.DoubleType()),
            T.StructField("Zone", T.StringType()),
            T.StructField("Borough", T.StringType()),
        ]
    ),
    "payment": T.StructType(
        [
            T.StructField("payment_type_label", T.StringType()),
            T.StructField("trips", T.LongType()),
            T.StructField("revenue", T.DoubleType()),
            T.StructField("avg_revenue", T.DoubleType()),
            T.StructField("avg_tip", T.DoubleType()),
            T.StructField("avg_tip_rate", T.DoubleType()),
        ]
    ),
    "rate": T.StructType(
        [
            T.StructField("ratecode_label", T.StringType()),
            T.StructField("trips", T.LongType()),
            T.StructField("revenue", T.DoubleType()),
            T.StructField("avg_revenue", T.DoubleType()),
            T.StructField("avg_fare_per_mile", T.DoubleType()),
            T.StructField("avg_duration_per_mile", T.DoubleType()),
        ]
    ),
}

# Key column of each mart, the order its rows are written in.
MART_KEYS = {
    "hourly": "pickup_hour",
    "daily": "pickup_date",
    "zone": "PULocationID",
    "payment": "payment_type_label",
    "rate": "ratecode_label",
}
