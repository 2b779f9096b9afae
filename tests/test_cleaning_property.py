"""Clean trips from Spark equal a brute-force Python cleaning of random small trip sets."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faremill.operators import cleaning
from faremill.schema import RAW_TRIP_SCHEMA
from tests.rows import trip, trips_df

RAW = [f.name for f in RAW_TRIP_SCHEMA.fields]

PICKUPS = [
    dt.datetime(2024, 12, 31, 23, 59, 59),
    dt.datetime(2025, 1, 1, 0, 0, 0),
    dt.datetime(2025, 1, 15, 12, 30, 0),
    dt.datetime(2025, 1, 31, 23, 59, 59),
    dt.datetime(2025, 2, 1, 0, 0, 0),
    None,
]
MINUTES = [None, -5.0, 0.0, 0.5, 12.0, 180.0, 180.5]


@st.composite
def trips(draw):
    pickup = draw(st.sampled_from(PICKUPS))
    minutes = draw(st.sampled_from(MINUTES))
    dropoff = None if pickup is None or minutes is None else pickup + dt.timedelta(minutes=minutes)
    return trip(
        VendorID=draw(st.sampled_from([None, 1, 2])),
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=dropoff,
        passenger_count=draw(st.sampled_from([None, 0.0, 1.0, 3.0, 6.0, 7.0])),
        trip_distance=draw(st.sampled_from([None, float("nan"), -1.0, 0.0, 0.01, 3.0, 100.0, 100.01])),
        RatecodeID=draw(st.sampled_from([None, 1.0, 99.0])),
        fare_amount=draw(st.sampled_from([-1.0, 0.0, 15.0])),
        total_amount=draw(st.sampled_from([0.0, 20.5, 900000.0])),
        Airport_fee=draw(st.sampled_from([None, 0.0, 1.75])),
        tip_amount=draw(st.sampled_from([None, 0.0, 3.0])),
    )


def brute_force_clean(rows):
    records = []
    for row in rows:
        rec = dict(zip(RAW, row))
        for key, value in rec.items():
            if isinstance(value, float) and math.isnan(value):
                rec[key] = None
        records.append(rec)
    present = [r["passenger_count"] for r in records if r["passenger_count"] is not None]
    median = statistics.median(present) if present else None
    kept = set()
    for r in records:
        if r["passenger_count"] is None:
            r["passenger_count"] = median
        if r["RatecodeID"] is None:
            r["RatecodeID"] = 99.0
        if r["store_and_fwd_flag"] is None:
            r["store_and_fwd_flag"] = "Unknown"
        for fee in ("congestion_surcharge", "Airport_fee"):
            if r[fee] is None:
                r[fee] = 0.0
        p, d = r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"]
        if p is None or d is None:
            continue
        minutes = ((d - p) // dt.timedelta(microseconds=1)) / 1e6 / 60
        rules = [
            dt.datetime(2025, 1, 1) <= p < dt.datetime(2025, 2, 1),
            0 < minutes <= 180,
            r["trip_distance"] is not None and 0 < r["trip_distance"] <= 100,
            r["fare_amount"] > 0 and r["total_amount"] > 0,
            r["passenger_count"] is not None and 1 <= r["passenger_count"] <= 6,
        ]
        if all(rules):
            kept.add(tuple(r[c] for c in RAW))
    return kept


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trips(), min_size=0, max_size=12))
def test_clean_trips_matches_brute_force(spark, rows):
    # Repeat some rows so that exact copies occur.
    rows = rows + rows[: len(rows) // 3]
    clean = cleaning.clean_trips(trips_df(spark, rows))
    got = [tuple(r[c] for c in RAW) for r in clean.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force_clean(rows)
