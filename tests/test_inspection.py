"""Rejected records, fare outliers and drawn samples, on rows made up for the tests and the small month."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from faremill.operators import profile
from faremill.operators.cleaning import clean_trips
from faremill.plans import inspection, reports
from tests.rows import trip, trips_df

FARES = "ratecode_label string, trip_distance double, trip_duration_min double, fare_amount double, n int"


def unexplained(rows):
    """Numbers of the rows that a least-squares solver finds unexplained, with their expected fares."""
    found = {}
    for label in {r[0] for r in rows}:
        of = [r for r in rows if r[0] == label]
        x, y = np.array([(1.0, r[1], r[2]) for r in of]), np.array([r[3] for r in of])
        expected = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        off = np.abs(y - expected)
        found |= {r[4]: e for r, e, o in zip(of, expected, off) if o > max(3 * np.sqrt((off**2).mean()), 1.0)}
    return found


def test_outliers_are_those_of_a_least_squares_solver(spark):
    """Made-up fares: ordinary ones with planted faults, one fixed fare, durations set by the distance, single trips."""
    draw = random.Random(3)
    rows = []
    for i in range(600):
        miles, minutes = draw.uniform(0.5, 20), draw.uniform(3, 60)
        rows.append(("Standard rate", miles, minutes, 3 + 2.5 * miles + 0.5 * minutes + draw.gauss(0, 1) + 90 * (i % 200 == 7)))
        rows.append(("JFK", miles, minutes, 70.0))
        rows.append(("Newark", miles, 3 * miles, 20 + 4 * miles + draw.gauss(0, 1) - 60 * (i == 33)))
        rows.append(("Group ride", 2.0, minutes, 5 + minutes + 40 * (i == 44)))
    rows += [("Negotiated fare", 3.0, 10.0, 50.0), ("Unknown/Null", 3.0, 10.0, 50.0), ("Unknown/Null", 5.0, 12.0, 90.0)]
    rows = [(*r, i) for i, r in enumerate(rows)]
    want = unexplained(rows)
    assert len(want) >= 5
    times = [dt.datetime(2025, 1, 1) + dt.timedelta(seconds=r[4]) for r in rows]
    table = spark.createDataFrame([(*r, 1, t, t, 1, 1) for r, t in zip(rows, times)], FARES + ", VendorID int, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int")
    got = {times.index(r["tpep_pickup_datetime"]): r["expected_fare"] for r in inspection.fare_outliers(table).collect()}
    assert got == pytest.approx(want, abs=1e-6)


def test_breakdown_shows_mistyped_totals_that_cancel(spark):
    """Made-up trips: two totals off by a dollar either way, one right, and one with a missing part."""
    fine = {"total_amount": 22.0}  # 15 + 3 + 0.5 + 1 + 2.5
    at = lambda minute: {"tpep_pickup_datetime": dt.datetime(2025, 1, 6, 8, minute)}
    rows = [trip(**fine), trip(**at(1), total_amount=23.0), trip(**at(2), total_amount=21.0), trip(**at(3), total_amount=19.0, tip_amount=None)]
    got = inspection.revenue_breakdown(clean_trips(trips_df(spark, rows))).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 1, 6), 85.0, 60.0, 9.0, 0.0, 16.0, 0.0, 2)]


def test_group_samples_are_exact_fair_and_repeatable(spark):
    """A group with most rows, small ones, rows without a group, and a column named like the weight."""
    rows = [(1, i, "x") for i in range(6000)] + [(2, i, "x") for i in range(50)] + [(3, 0, "x"), (None, 1, "x")]
    table = spark.createDataFrame(rows, "zone int, n int, weight string")
    draw = lambda df, seed: sorted(map(tuple, profile.sample_groups(df, ["zone"], 50, seed, ["zone", "n"]).collect()))
    got = draw(table, 1)
    assert got == draw(table.orderBy("n").repartition(5), 1) != draw(table, 2)
    assert [(z, n, w) for z, n, w in got if z != 1] == [(2, i, 1.0) for i in range(50)] + [(3, 0, 1.0)]
    assert len({n for z, n, _ in got if z == 1}) == 50 and {w for z, _, w in got if z == 1} == {120.0}
    # Over many seeds, each half of the zone is drawn about as often.
    low = sum(n < 3000 for seed in range(3, 9) for z, n, _ in draw(table, seed) if z == 1)
    assert 110 < low < 190
    assert profile.sample_rows(table, 10).columns == table.columns
    assert draw(table.limit(0), 1) == []


def test_zone_weights_sum_to_the_zone(spark, small_dir):
    got, counts = {}, {}
    for r in reports.zone_sample(spark, small_dir).collect():
        got.setdefault(r["PULocationID"], []).append(r["weight"])
    for r in reports.clean_trips_plan(spark, small_dir).where("PULocationID is not null").groupBy("PULocationID").count().collect():
        counts[r[0]] = r[1]
    assert {z: len(w) for z, w in got.items()} == {z: min(n, 400) for z, n in counts.items()}
    assert {z: sum(w) for z, w in got.items()} == pytest.approx(counts)
