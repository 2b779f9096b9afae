"""Estimated trip durations against a simple estimate, and what they may depend on."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from faremill.plans import durations, reports

TRIPS = "tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double, trip_duration_min double, pickup_date date"


def made_up(spark, month, seed, n, slow_zone=None):
    """Made-up trips at 12 miles an hour, slower in the evening and twice as slow from one zone."""
    draw, rows = random.Random(seed), []
    for _ in range(n):
        at = dt.datetime(2025, month, draw.randint(1, 28), draw.randint(0, 23), draw.randint(0, 59))
        zone, miles = draw.randint(1, 5), draw.uniform(0.3, 9)
        minutes = 5 * miles * (1.5 if at.hour > 16 else 1) * (2 if zone == slow_zone else 1) * draw.uniform(0.9, 1.1)
        rows.append((at, zone, draw.randint(1, 5), round(miles, 2), minutes, at.date()))
    return spark.createDataFrame(rows, TRIPS)


def mean_error(rows, estimate):
    return statistics.fmean(abs(r["trip_duration_min"] - estimate(r)) for r in rows)


def simple_estimate(past):
    """The median duration of past trips of the same whole mile, or of all."""
    by_mile = {}
    for r in past:
        by_mile.setdefault(int(r["trip_distance"] + 0.5), []).append(r["trip_duration_min"])
    medians = {mile: statistics.median(minutes) for mile, minutes in by_mile.items()}
    overall = statistics.median(r["trip_duration_min"] for r in past)
    return lambda r: medians.get(int(r["trip_distance"] + 0.5), overall)


@pytest.mark.parametrize("data", ["month", "made up"])
def test_estimates_beat_the_simple_one(spark, small_dir, data):
    if data == "month":
        past, trips = reports.clean_trips_plan(spark, small_dir), None
        got = reports.trip_duration_estimate(spark, small_dir).collect()
    else:
        past, trips = made_up(spark, 1, 1, 4000, slow_zone=3), made_up(spark, 2, 2, 1000, slow_zone=3)
        got = durations.trip_duration_estimate(past, trips).collect()
        assert len(got) == 1000
    ours = mean_error(got, lambda r: r["estimated_min"])
    simple = mean_error(got, simple_estimate(past.select("trip_distance", "trip_duration_min").collect()))
    assert ours < simple * (1 if data == "month" else 0.5)


def test_estimates_depend_on_the_start_only(spark):
    """Unknown and missing zones, new distances, and trips that differ only in how long they took."""
    past, at = made_up(spark, 1, 5, 500), dt.datetime(2025, 2, 3, 9)
    rows = [(at, 1, 2, 3.0, 10.0, at.date()), (at, 1, 2, 3.0, 170.0, at.date()), (at, None, None, 3.0, 10.0, at.date()), (at, 99, 1, 88.0, 10.0, at.date())]
    trips = spark.createDataFrame(rows, TRIPS)
    got = {tuple(r)[1:5]: r["estimated_min"] for r in durations.trip_duration_estimate(past, trips).collect()}
    assert len(got) == 4 and min(got.values()) > 0
    assert got[1, 2, 3.0, 10.0] == got[1, 2, 3.0, 170.0]
    nothing = durations.trip_duration_estimate(past.limit(0), trips).collect()
    assert {r["estimated_min"] for r in nothing} == {durations.NOTHING_KNOWN}
