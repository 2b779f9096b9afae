"""Comparisons between deliveries, zone flows and the month loader, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from faremill.config import DEFAULT_CONFIG
from faremill.operators import cleaning
from faremill.plans import analyses
from faremill.schema import ZONE_SCHEMA
from faremill.sources.storage import read_clean_table
from tests.rows import trip, trips_df

FEBRUARY = replace(DEFAULT_CONFIG, month=2)


def ride(month, day, hour=8, minute=0, **changes):
    start = dt.datetime(2025, month, day, hour, minute)
    return trip(**{"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=10), **changes})


@pytest.fixture(scope="module")
def zones(spark):
    # Zones 1 and 3 share a name.
    rows = [(1, "East", "Park", "Core Zone"), (2, "West", "Quay", "Core Zone"), (3, "East", "Park", "Core Zone")]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_zone_flows_and_heatmap(spark, zones):
    rides = [ride(1, 6, 8, m, PULocationID=1, DOLocationID=2) for m in (0, 1)]
    rides += [ride(1, 6, 23, PULocationID=2, DOLocationID=1), ride(1, 6, 0, PULocationID=3, DOLocationID=3)]
    rides += [ride(1, 6, PULocationID=9, DOLocationID=None), ride(1, 6, PULocationID=None, DOLocationID=1)]
    clean = cleaning.clean_trips(trips_df(spark, rides))
    assert rows_of(analyses.dropoff_zone_flows(clean, zones), "PULocationID") == [
        (1, 2, "Park", "Quay", 2, 41.0, 10.0), (2, 1, "Quay", "Park", 1, 20.5, 10.0), (3, 3, "Park", "Park", 1, 20.5, 10.0),
    ]
    heat = analyses.zone_hour_heatmap(clean, zones)
    assert heat.columns[4:] == [f"h{h:02d}" for h in range(24)]
    got = [(r.PULocationID, r.Zone, r.trips, r.h00, r.h08, r.h23) for r in heat.collect()]
    assert got == [(1, "Park", 2, None, 2, None), (2, "Quay", 1, None, None, 1), (3, "Park", 1, 1, None, None), (9, None, 1, None, 1, None)]


def test_ranked_reports_apply_minimum_limit_and_ties(spark, zones):
    rides = [ride(1, 6, 8, m, PULocationID=z) for z, n in ((1, 3), (2, 3), (3, 2), (9, 4)) for m in range(n)]
    rides += [ride(1, 6, 8, m, PULocationID=None) for m in range(5)]
    clean = cleaning.clean_trips(trips_df(spark, rides))
    slow = analyses.slowest_zones(clean, min_trips=3, k=2).collect()
    assert [r.PULocationID for r in slow] == [1, 2]
    named = analyses.slowest_zones_min_distance(clean, zones, min_miles=1.0, min_trips=3, k=3).collect()
    assert [(r.PULocationID, r.Zone) for r in named] == [(1, "Park"), (2, "Quay"), (9, None)]
    assert analyses.slowest_zones_min_distance(clean, zones, min_miles=3.5, min_trips=1, k=3).count() == 0
    assert [(r.Zone, r.trips) for r in analyses.zone_scorecard(clean, zones, min_trips=3, k=2).collect()] == [(None, 4), ("Park", 3)]
    priority = analyses.capacity_priority(clean, zones, min_trips=3, k=5).collect()
    assert [(r.pickup_hour, r.Zone, r.trips) for r in priority] == [(8, None, 4), (8, "Park", 3), (8, "Quay", 3)]
    assert [r.trips for r in analyses.profitable_patterns(clean, min_trips=17, k=5).collect()] == [17]
    assert analyses.profitable_patterns(clean, min_trips=18, k=5).count() == 0
