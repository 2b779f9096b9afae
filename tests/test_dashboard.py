"""Dashboard sheets on a small hand-built zone mart, and the marts' shared totals."""

from __future__ import annotations

import pytest

from faremill.plans import analyses, marts
from faremill.plans.reports import clean_trips_plan, zone_lookup
from faremill.schema import MART_SCHEMAS


@pytest.fixture()
def zone_mart(spark):
    # A made-up zone mart: ids 1 and 2 share the name "Twin", id 3 has no name.
    rows = [
        (1, 9, 90.0, 10.0, 2.0, 5.0, 0.1, "Twin", "North"),
        (2, 1, 50.0, 50.0, 10.0, 5.0, 0.3, "Twin", "North"),
        (3, 5, 100.0, 20.0, 6.0, 5.0, 0.2, None, None),
    ]
    return spark.createDataFrame(rows, MART_SCHEMAS["zone"])


def test_marts_share_totals(spark, small_dir):
    clean = clean_trips_plan(spark, small_dir)
    totals = clean.agg({"total_amount": "sum", "*": "count"}).first()
    n, revenue = totals["count(1)"], totals["sum(total_amount)"]
    built = marts.build_all_marts(clean, zone_lookup(spark, small_dir))
    null_zone = clean.filter("PULocationID IS NULL")
    for name, df in built.items():
        sums = df.agg({"trips": "sum", "revenue": "sum"}).first()
        if name == "zone":
            expect_n = n - null_zone.count()
        else:
            expect_n = n
        assert sums["sum(trips)"] == expect_n, name
        if name != "zone":
            assert sums["sum(revenue)"] == pytest.approx(revenue, rel=1e-12), name


def test_analysis_counts_sum_to_clean_rows(spark, small_dir):
    clean = clean_trips_plan(spark, small_dir).cache()
    n = clean.count()
    pivot = analyses.weekday_hour_pivot(clean).collect()
    assert [r.pickup_day_of_week for r in pivot] == [
        "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert sum(v for r in pivot for v in list(r)[1:] if v is not None) == n
    assert sum(r.trip_count for r in analyses.hourly_demand(clean).collect()) == n
    assert sum(r.trip_count for r in analyses.weekday_hour_demand(clean).collect()) == n
    assert sum(r.daily_trips for r in analyses.daily_trip_counts(clean).collect()) == n
    shares = analyses.payment_share(clean).collect()
    assert sum(r.trip_share_pct for r in shares) == pytest.approx(100.0, abs=0.01 * len(shares))
    clean.unpersist()
