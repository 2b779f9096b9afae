"""Imputation, validity rules, the rule audit, deduplication and quality checks on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faremill.operators import cleaning
from faremill.operators.cleaning import QualityCheckError
from tests.rows import trip, trips_df


def clean_rows(spark, rows, **kw):
    return cleaning.clean_trips(trips_df(spark, rows), **kw).collect()


def funnel(spark, rows):
    derived = cleaning.derive_trip_features(trips_df(spark, rows))
    return {r.rule: r for r in cleaning.cleaning_funnel(derived).collect()}


def at(*args):
    return dt.datetime(*args)


@pytest.mark.parametrize(
    "pickup, dropoff, kept",
    [
        (at(2024, 12, 31, 23, 59, 59), at(2025, 1, 1, 0, 10), False),
        (at(2025, 2, 1, 0, 0, 0), at(2025, 2, 1, 0, 10), False),
        (at(2025, 1, 1, 0, 0, 0), at(2025, 1, 1, 0, 10), True),
        (at(2025, 1, 31, 23, 59, 59), at(2025, 2, 1, 0, 20), True),
        (at(2008, 12, 31, 23, 10), at(2008, 12, 31, 23, 30), False),
    ],
)
def test_month_rule_tests_pickup_only(spark, pickup, dropoff, kept):
    rows = clean_rows(spark, [trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff)])
    assert (len(rows) == 1) == kept


@pytest.mark.parametrize(
    "minutes, kept",
    [(0, False), (-5, False), (180, True), (180 + 1 / 60, False), (0.5, True)],
)
def test_duration_rule(spark, minutes, kept):
    start = at(2025, 1, 10, 12, 0)
    rows = clean_rows(spark, [trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=minutes))])
    assert (len(rows) == 1) == kept


@pytest.mark.parametrize(
    "miles, kept",
    [(0.0, False), (-1.0, False), (float("nan"), False), (None, False), (100.0, True), (100.01, False), (0.01, True)],
)
def test_distance_rule(spark, miles, kept):
    assert (len(clean_rows(spark, [trip(trip_distance=miles)])) == 1) == kept


@pytest.mark.parametrize(
    "fare, total, kept",
    [(0.0, 20.5, False), (-15.0, 20.5, False), (15.0, 0.0, False), (15.0, 900000.0, True), (15.0, -1.0, False)],
)
def test_amount_rule(spark, fare, total, kept):
    assert (len(clean_rows(spark, [trip(fare_amount=fare, total_amount=total)])) == 1) == kept


@pytest.mark.parametrize("count, kept", [(0.0, False), (7.0, False), (6.0, True), (1.0, True), (9.0, False)])
def test_passenger_rule(spark, count, kept):
    assert (len(clean_rows(spark, [trip(passenger_count=count)])) == 1) == kept


def test_median_interpolates_and_sees_invalid_rows(spark):
    rows = [
        trip(passenger_count=1.0),
        trip(passenger_count=2.0, fare_amount=-1.0),
        trip(passenger_count=3.0, trip_distance=0.0),
        trip(passenger_count=4.0, VendorID=2),
        trip(passenger_count=None, VendorID=3),
    ]
    raw = trips_df(spark, rows)
    assert cleaning.passenger_median(raw) == 2.5
    filled = [r.passenger_count for r in cleaning.impute_missing(raw).collect()]
    assert filled == [1.0, 2.0, 3.0, 4.0, 2.5]
    kept = {r.VendorID: r.passenger_count for r in cleaning.clean_trips(raw).collect()}
    assert kept == {1: 1.0, 2: 4.0, 3: 2.5}


def test_median_of_zeros_drops_filled_rows(spark):
    rows = [trip(passenger_count=0.0), trip(passenger_count=0.0, VendorID=2),
            trip(passenger_count=1.0, VendorID=3), trip(passenger_count=None, VendorID=4)]
    kept = clean_rows(spark, rows)
    assert [r.VendorID for r in kept] == [3]


def test_all_missing_passengers_stay_missing(spark):
    raw = trips_df(spark, [trip(passenger_count=None), trip(passenger_count=None, VendorID=2)])
    assert cleaning.passenger_median(raw) is None
    assert [r.passenger_count for r in cleaning.impute_missing(raw).collect()] == [None, None]
    assert cleaning.clean_trips(raw).count() == 0


def test_fills_and_kept_text(spark):
    raw = trips_df(
        spark,
        [trip(RatecodeID=None, store_and_fwd_flag=None, congestion_surcharge=None, Airport_fee=None),
         trip(store_and_fwd_flag=" y ", total_amount=20.5)],
    )
    a, b = cleaning.impute_missing(raw).collect()
    assert (a.RatecodeID, a.store_and_fwd_flag, a.congestion_surcharge, a.Airport_fee) == (99.0, "Unknown", 0.0, 0.0)
    assert b.store_and_fwd_flag == " y "
    assert a.total_amount == 20.5


def test_fee_null_and_zero_copies_collapse(spark):
    rows = [trip(Airport_fee=None), trip(Airport_fee=0.0), trip(Airport_fee=0.0)]
    assert len(clean_rows(spark, rows)) == 1
    report = cleaning.duplicate_report(cleaning.valid_trips(trips_df(spark, rows))).first()
    assert (report.rows_in, report.rows_removed, report.rows_out) == (3, 2, 1)


def test_pass_through_column_keeps_rows_apart(spark):
    raw = trips_df(spark, [trip(), trip()])
    raw = raw.withColumn("batch_note", F.monotonically_increasing_id().cast("string"))
    clean = cleaning.clean_trips(raw)
    assert clean.count() == 2
    assert clean.columns.index("batch_note") == 20


def test_funnel_charges_first_failing_rule(spark):
    start = at(2025, 1, 10, 12, 0)
    rows = [
        trip(),
        trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start, trip_distance=0.0),
        trip(tpep_pickup_datetime=None),
        trip(fare_amount=0.0, passenger_count=9.0),
        trip(passenger_count=0.0),
        trip(),
    ]
    f = funnel(spark, rows)
    assert [f[r].rows_removed for r in ("month", "duration", "distance", "amounts", "passengers")] == [1, 1, 0, 1, 1]
    assert f["month"].rows_in == 6
    assert f["passengers"].rows_out == 2
    assert f["month"].pct_retained == 83.3
    assert f["passengers"].pct_retained == 33.3
    for a, b in zip(("month", "duration", "distance", "amounts"), ("duration", "distance", "amounts", "passengers")):
        assert f[a].rows_out == f[b].rows_in


def test_funnel_on_empty_input(spark):
    f = funnel(spark, [])
    assert all(r.rows_in == 0 and r.rows_removed == 0 and r.pct_retained is None for r in f.values())


def test_null_audit_law(spark):
    rows = [trip(passenger_count=None, RatecodeID=None, store_and_fwd_flag=None, congestion_surcharge=None,
                 Airport_fee=None, VendorID=None),
            trip(trip_distance=float("nan"))]
    (audit,) = cleaning.null_audit(trips_df(spark, rows)).collect()
    assert audit.nulls_before == 7
    assert audit.nulls_after == 2


def test_quality_report_and_failure(spark):
    rows = [trip(), trip(total_amount=None), trip(passenger_count=7.0), trip(trip_distance=0.0)]
    derived = cleaning.derive_trip_features(trips_df(spark, rows), median=1.0)
    report = {r.check_name: (r.violations, r.passed) for r in cleaning.quality_check_report(derived).collect()}
    assert report == {
        "duration_positive": (0, True),
        "distance_positive": (1, False),
        "total_positive": (1, False),
        "passengers_in_range": (1, False),
    }
    with pytest.raises(QualityCheckError):
        cleaning.assert_quality(derived)


def test_quality_passes_on_empty_and_clean(spark):
    derived = cleaning.derive_trip_features(trips_df(spark, []), median=1.0)
    assert all(r.passed for r in cleaning.quality_check_report(derived).collect())
    clean = cleaning.clean_trips(trips_df(spark, [trip(), trip(trip_distance=-3.0)]))
    cleaning.assert_quality(clean)


def test_pass_through_columns_with_odd_names(spark):
    raw = trips_df(spark, [trip(), trip(), trip(VendorID=2)])
    raw = raw.withColumn("note.v1", F.lit("a")).withColumn("batch id", F.lit(1))
    clean = cleaning.clean_trips(raw)
    assert clean.count() == 2
    assert "note.v1" in clean.columns and "batch id" in clean.columns
    report = cleaning.duplicate_report(cleaning.valid_trips(raw)).first()
    assert (report.rows_in, report.rows_removed) == (3, 1)
    (audit,) = cleaning.null_audit(raw).collect()
    assert audit.nulls_before == 0


def test_hot_group_of_copies_collapses(spark):
    # Made-up month: a third of 9,000 rows are copies of one record, spread over 12 partitions.
    distinct = [trip(tpep_pickup_datetime=dt.datetime(2025, 1, 1 + i % 28, i % 24, i % 60),
                     tpep_dropoff_datetime=dt.datetime(2025, 1, 1 + i % 28, i % 24, i % 60) + dt.timedelta(minutes=9),
                     fare_amount=10.0 + i % 97)
                for i in range(6000)]
    hot = [trip()] * 3000
    raw = trips_df(spark, distinct + hot).repartition(12)
    clean = cleaning.clean_trips(raw)
    expected = len({tuple(r) for r in distinct} | {trip()})
    assert clean.count() == expected
    report = cleaning.duplicate_report(cleaning.valid_trips(raw)).first()
    assert report.rows_out == expected and report.rows_in == 9000
