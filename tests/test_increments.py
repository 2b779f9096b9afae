"""Marts and quartiles from stored summaries, against the same figures computed afresh."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from faremill.plans import increments, marts, reports
from faremill.sources.storage import read_clean_table


def test_quartiles_stay_within_their_error(spark, small_dir):
    durations = defaultdict(list)
    clean = reports.clean_trips_plan(spark, small_dir).where("PULocationID is not null")
    for zone, hour, minutes in clean.select("PULocationID", "pickup_hour", "trip_duration_min").collect():
        durations[zone, hour].append(minutes)
    got = reports.zone_duration_quartiles(spark, small_dir).collect()
    assert {(r["PULocationID"], r["pickup_hour"]): r["trips"] for r in got} == {k: len(v) for k, v in durations.items()}
    for r in got:
        own = sorted(durations[r["PULocationID"], r["pickup_hour"]])
        assert own[0] <= r["p25"] <= r["p50"] <= r["p75"] <= own[-1]
        for share, value in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            error = 1 + 0.01 * len(own)
            assert bisect.bisect_left(own, value) <= share * len(own) + error
            assert bisect.bisect_right(own, value) >= share * len(own) - error


def test_sketches_of_many_dates_merge_within_their_error(spark):
    """A million made-up durations over 60 dates in one zone and hour."""
    rows = spark.range(1_000_000).selectExpr(
        "date_add(date'2025-01-01', int(id % 60)) pickup_date", "7 PULocationID", "8 pickup_hour", "double(pmod(xxhash64(id), 1000003)) trip_duration_min"
    )
    zones = spark.createDataFrame([], "LocationID int, Zone string, Borough string")
    got = increments.zone_duration_quartiles(increments.duration_sketches(rows), zones).first()
    assert got["trips"] == 1_000_000
    for share, value in ((0.25, got["p25"]), (0.5, got["p50"]), (0.75, got["p75"])):
        assert abs(rows.where(rows["trip_duration_min"] < value).count() / 1e6 - share) <= 0.01
