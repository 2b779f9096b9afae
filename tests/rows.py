"""Hand-built trip rows for edge-case tests.

The trips here are made up for the tests; they follow the raw trip schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from faremill.schema import RAW_TRIP_SCHEMA
from faremill.sources.tables import conform_trips

BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2025, 1, 6, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2025, 1, 6, 8, 15, 0),
    "passenger_count": 1.0,
    "trip_distance": 3.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 161,
    "DOLocationID": 236,
    "payment_type": 1,
    "fare_amount": 15.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 20.5,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
}


def trip(**changes) -> tuple:
    """The base trip with some fields changed, as a tuple in schema order."""
    row = dict(BASE)
    row.update(changes)
    return tuple(row[f.name] for f in RAW_TRIP_SCHEMA.fields)


def trips_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows as a raw trip table, conformed the way the reader conforms files (NaN to NULL)."""
    return conform_trips(spark.createDataFrame(rows, RAW_TRIP_SCHEMA))
