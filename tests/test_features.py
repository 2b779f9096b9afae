"""Derived trip fields on hand-built rows, including invalid and missing values."""

from __future__ import annotations

import datetime as dt

import pytest

from faremill.functions.rounding import round_half_even, round_measures
from faremill.operators.cleaning import derive_trip_features
from faremill.plans.analyses import sort_by_weekday
from tests.rows import trip, trips_df


def derive(spark, rows):
    return derive_trip_features(trips_df(spark, rows), median=2.0).collect()


def test_base_trip(spark):
    (r,) = derive(spark, [trip()])
    assert r.trip_duration_min == 15.0
    assert r.pickup_hour == 8
    assert r.pickup_day_of_week == "Monday"
    assert r.pickup_date == dt.date(2025, 1, 6)
    assert r.pickup_month == 1
    assert r.is_weekend is False
    assert r.time_period == "Morning"
    assert r.fare_per_mile == 5.0
    assert r.fare_per_minute == 1.0
    assert r.duration_per_mile == 5.0
    assert r.tip_rate == 0.2
    assert r.ratecode_label == "Standard rate"
    assert r.payment_type_label == "Credit card"


def test_fractional_and_negative_durations(spark):
    rows = [
        trip(tpep_dropoff_datetime=dt.datetime(2025, 1, 6, 8, 0, 30, 500000)),
        trip(tpep_dropoff_datetime=dt.datetime(2025, 1, 6, 7, 59, 0)),
        trip(tpep_dropoff_datetime=None),
    ]
    got = [r.trip_duration_min for r in derive(spark, rows)]
    assert got[0] == pytest.approx(30.5 / 60)
    assert got[1] == -1.0
    assert got[2] is None
    fpm = [r.fare_per_minute for r in derive(spark, rows)]
    assert fpm[1] is None and fpm[2] is None


@pytest.mark.parametrize(
    "hour, period",
    [(4, "Night"), (5, "Morning"), (11, "Morning"), (12, "Afternoon"), (16, "Afternoon"),
     (17, "Evening"), (20, "Evening"), (21, "Night"), (0, "Night"), (23, "Night")],
)
def test_time_periods(spark, hour, period):
    start = dt.datetime(2025, 1, 6, hour, 10)
    (r,) = derive(spark, [trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=5))])
    assert r.time_period == period


def test_missing_pickup(spark):
    (r,) = derive(spark, [trip(tpep_pickup_datetime=None)])
    assert r.time_period == "Night"
    assert r.is_weekend is False
    assert r.pickup_hour is None and r.pickup_day_of_week is None and r.trip_duration_min is None


def test_weekend(spark):
    sat = dt.datetime(2025, 1, 4, 10, 0)
    sun = dt.datetime(2025, 1, 5, 23, 59, 59)
    rows = [trip(tpep_pickup_datetime=t, tpep_dropoff_datetime=t + dt.timedelta(minutes=3)) for t in (sat, sun)]
    got = derive(spark, rows)
    assert [r.pickup_day_of_week for r in got] == ["Saturday", "Sunday"]
    assert all(r.is_weekend for r in got)


def test_ratio_guards(spark):
    rows = [
        trip(trip_distance=0.0),
        trip(trip_distance=-1.0),
        trip(trip_distance=float("nan")),
        trip(trip_distance=None),
        trip(fare_amount=0.0),
        trip(fare_amount=-5.0),
        trip(tip_amount=None),
    ]
    got = derive(spark, rows)
    for r in got[:4]:
        assert r.fare_per_mile is None and r.duration_per_mile is None
    assert got[2].trip_distance is None
    assert got[4].tip_rate is None and got[5].tip_rate is None
    assert got[6].tip_rate is None


def test_tip_rate_is_uncapped(spark):
    (r,) = derive(spark, [trip(fare_amount=2.0, tip_amount=10.0)])
    assert r.tip_rate == 5.0


@pytest.mark.parametrize(
    "code, label",
    [(1.0, "Standard rate"), (2.0, "JFK"), (3.0, "Newark"), (4.0, "Nassau or Westchester"),
     (5.0, "Negotiated fare"), (6.0, "Group ride"), (99.0, "Unknown/Null"), (7.0, "Unknown/Null"),
     (1.5, "Unknown/Null"), (None, "Unknown/Null")],
)
def test_ratecode_labels(spark, code, label):
    # A missing rate code is imputed as 99 first.
    (r,) = derive(spark, [trip(RatecodeID=code)])
    assert r.ratecode_label == label


@pytest.mark.parametrize(
    "code, label",
    [(0, "Flex Fare"), (1, "Credit card"), (2, "Cash"), (3, "No charge"), (4, "Dispute"),
     (5, "Unknown"), (6, "Voided trip"), (9, "Unknown"), (None, "Unknown")],
)
def test_payment_labels(spark, code, label):
    (r,) = derive(spark, [trip(payment_type=code)])
    assert r.payment_type_label == label


def test_session_time_zone_does_not_matter(spark):
    # A trip across the spring-forward hour of New York: wall-clock minutes.
    start = dt.datetime(2025, 3, 9, 1, 30)
    rows = [trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=dt.datetime(2025, 3, 9, 3, 30))]
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            (r,) = derive(spark, rows)
            results.append((r.trip_duration_min, r.pickup_hour, r.pickup_day_of_week, r.pickup_date, r.is_weekend))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == (120.0, 1, "Sunday", dt.date(2025, 3, 9), True)
    assert results[1] == results[0] and results[2] == results[0]


def test_round_half_even_after_scaling(spark):
    df = spark.createDataFrame([(1.015,), (2.345,), (0.125,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got[:4] == [1.01, 2.35, 0.12, -0.12]
    assert got[4] is None


def test_round_measures_rounds_only_doubles(spark):
    df = spark.createDataFrame([(1, 2.345, "x", 7)], "a int, b double, c string, d bigint")
    (r,) = round_measures(df, 2).collect()
    assert tuple(r) == (1, 2.35, "x", 7)
    assert round_measures(df, 2).dtypes == df.dtypes


def test_sort_by_weekday_is_monday_first(spark):
    names = ["Sunday", "Wednesday", "Monday", "Saturday", "Friday", "Tuesday", "Thursday"]
    df = spark.createDataFrame([(n,) for n in names], "pickup_day_of_week string")
    got = [r[0] for r in sort_by_weekday(df).collect()]
    assert got == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
