"""Fleet planning on rows made up for the tests, and the forecast against two simple ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from faremill.config import DEFAULT_CONFIG
from faremill.operators.cleaning import clean_trips
from faremill.plans import fleet, reports
from faremill.schema import ZONE_SCHEMA
from tests.rows import trip, trips_df


def ride(start: dt.datetime, minutes: float = 10, **changes) -> tuple:
    return trip(**{"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=minutes), **changes})


def at(day: int, hour: int = 8, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, minute, second)


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, "East", "Park", "Core Zone"), (2, "West", "Quay", "Core Zone"), (3, None, "Isle", "Core Zone")]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def test_balance_counts_each_end_in_its_own_hour(spark, zones):
    rides = [
        ride(at(31, 23, 55), PULocationID=1, DOLocationID=2),  # ends after the month
        ride(at(3, 8), PULocationID=1, DOLocationID=None), ride(at(4, 8), PULocationID=None, DOLocationID=1),
        ride(at(4, 9), PULocationID=9, DOLocationID=9),  # not in the lookup
    ]
    got = fleet.zone_fleet_balance(clean_trips(trips_df(spark, rides)), zones)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, 23, "Park", "East", 1, 0, -1), (2, 0, "Quay", "West", 0, 1, 1), (1, 8, "Park", "East", 1, 1, 0), (9, 9, None, None, 1, 1, 0),
    ], key=str)


def test_under_way_holds_at_full_minutes(spark, zones):
    rides = [
        ride(at(1, 0, 0), 2, PULocationID=1), ride(at(1, 0, 0, 1), 0.5, PULocationID=1),  # the second is between two minutes
        ride(at(1, 0, 1, 30), 1, PULocationID=1), ride(at(31, 23, 58, 30), 60, PULocationID=3), ride(at(31, 23, 59, 30), 60, PULocationID=None),
    ]
    got = fleet.trips_under_way(clean_trips(trips_df(spark, rides)), zones).collect()
    assert len(got) == 2 * 44_640
    assert {(r["Borough"], r["minute"]): r["trips_under_way"] for r in got if r["trips_under_way"]} == {
        ("East", at(1, 0, 0)): 1, ("East", at(1, 0, 1)): 1, ("East", at(1, 0, 2)): 1, (None, at(31, 23, 59)): 1,
    }


def test_gaps_reach_over_hours_and_days(spark, zones):
    end = {"PULocationID": 2, "DOLocationID": 1}
    rides = [
        ride(at(3, 8), 10, **end), ride(at(3, 8), 40, **end), ride(at(3, 8, 50), 5, PULocationID=1, DOLocationID=None),
        ride(at(5, 9), 15, **end), ride(at(7, 9, 15), 5, PULocationID=1, DOLocationID=None),
        ride(at(7, 9, 5), 10, **end),  # ends as the pickup starts
        ride(at(8, 10), 10, **end),  # nothing follows
    ]
    got = {r["hour"]: tuple(r)[4:] for r in fleet.idle_gaps(clean_trips(trips_df(spark, rides)), zones).collect()}
    assert got == {8: (2, 2, 25.0), 9: (2, 2, 1440.0), 10: (1, 0, None)}


def test_gaps_of_a_busy_zone_spread_over_tasks(spark, zones):
    rides = [ride(at(1 + i % 28, i % 24, i % 60), 5, PULocationID=1, DOLocationID=1) for i in range(3000)]
    plan = fleet.idle_gaps(clean_trips(trips_df(spark, rides)), zones)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(LocationID" in plan and ", date" in plan


def test_planted_closure_and_event_are_found(spark, zones):
    draw = random.Random(1)
    count = {dt.date(2025, 2, 12): 0, dt.date(2025, 2, 20): 90}
    days = [dt.date(2025, 1, 1) + dt.timedelta(i) for i in range(59)]
    rows = [(1, day) for day in days for _ in range(count.get(day, 30 + draw.randint(-3, 3)))]
    counted = spark.createDataFrame(rows, "PULocationID int, pickup_date date")
    got = fleet.demand_anomalies(counted, zones, dt.date(2025, 1, 29), days[-1]).collect()
    assert len(got) == 31
    assert {r["pickup_date"]: r["anomaly"] for r in got if r["anomaly"]} == {dt.date(2025, 2, 12): "low", dt.date(2025, 2, 20): "high"}


@pytest.mark.parametrize("pattern", ["data", "flat", "rhythm"])
def test_forecast_is_as_good_as_simple_ones(spark, small_dir, pattern):
    """The squared error stays within 5 % of the better of two simple forecasts, whichever that is."""
    if pattern == "data":
        clean = reports.clean_trips_plan(spark, small_dir)
    else:
        draw = random.Random(2)
        busy = lambda zone, day, hour: 3 if pattern == "flat" else 12 * ((hour + day.weekday() * (zone % 3)) % 6 == 0)
        days = [dt.date(2025, 1, 1) + dt.timedelta(i) for i in range(31)]
        rows = [(z, d, h) for z in range(1, 9) for d in days for h in range(24) for _ in range(draw.randint(0, 2 * busy(z, d, h)))]
        clean = spark.createDataFrame(rows, "PULocationID int, pickup_date date, pickup_hour int")
    got = fleet.zone_demand_forecast(clean, DEFAULT_CONFIG)
    assert got.columns == ["PULocationID", "pickup_date", "pickup_hour", "trips", "forecast"]
    got = got.collect()
    counts: dict = {}
    for r in clean.where("PULocationID is not null").groupBy("PULocationID", "pickup_date", "pickup_hour").count().collect():
        counts[tuple(r)[:3]] = r["count"]
    past = [dt.date(2025, 1, 1) + dt.timedelta(i) for i in range(24)]
    seen = {z for z, day, _ in counts if day in past}
    assert len(got) == len({tuple(r)[:3] for r in got}) == 168 * len(seen)
    mean = {z: sum(counts.get((z, d, h), 0) for d in past for h in range(24)) / 576 for z in seen}
    ours = flat = weekly = 0.0
    for zone, day, hour, trips, forecast in got:
        assert trips == counts.get((zone, day, hour), 0) and forecast >= 0
        alike = [counts.get((zone, d, hour), 0) for d in past if d.weekday() == day.weekday()]
        ours, flat, weekly = ours + (trips - forecast) ** 2, flat + (trips - mean[zone]) ** 2, weekly + (trips - sum(alike) / len(alike)) ** 2
    print(pattern, ours / flat, ours / weekly)
    assert ours <= 1.05 * min(flat, weekly)
