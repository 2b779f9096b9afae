"""Physical plans: pushed filters, broadcast zone naming, partial aggregation, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

import pytest

from faremill.operators import cleaning
from faremill.operators.profile import sample_rows
from faremill.operators.relational import join_zone_names
from faremill.plans import reports
from faremill.plans.inspection import fare_outliers
from faremill.plans.marts import zone_measures
from faremill.sources.storage import place_by_time, read_clean_table
from tests.rows import trip, trips_df


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_month_range_reaches_the_scan(spark, tiny_dir):
    text = plan_text(reports.mart_hourly(spark, tiny_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(tpep_pickup_datetime,2025-01-01T00:00)" in pushed[0]
    assert "LessThan(tpep_pickup_datetime,2025-02-01T00:00)" in pushed[0]


def test_dedup_aggregates_before_its_shuffle(spark, tiny_dir):
    text = plan_text(reports.mart_hourly(spark, tiny_dir))
    tree = text.split("\n\n")[0]
    lines = [line.strip(" +-:*") for line in tree.splitlines()]
    # Reading bottom-up: scan, filter, project, partial aggregate, exchange.
    order = [line.split(" ")[0] for line in lines if line]
    assert order[-4:] == ["Project", "Filter", "ColumnarToRow", "Scan"] or order[-3:] == ["Project", "Filter", "Scan"]
    assert "HashAggregate" in order[order.index("Exchange") + 1]


@pytest.mark.parametrize("name", ["mart_zone", "zone_name_join", "capacity_priority", "top_pickup_zones_named"])
def test_zone_lookup_is_broadcast(spark, tiny_dir, name):
    text = plan_text(getattr(reports, name)(spark, tiny_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


@pytest.mark.parametrize(
    "name",
    ["mart_hourly", "mart_zone", "cleaning_funnel", "profile_describe", "weekday_hour_pivot", "payment_share",
     "capacity_priority", "sample_distance_fare", "derive_trip_features"],
)
def test_no_python_in_plans(spark, tiny_dir, name):
    text = plan_text(getattr(reports, name)(spark, tiny_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    base = sorted(tuple(r) for r in reports.mart_daily(spark, small_dir).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(tuple(r) for r in reports.mart_daily(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert [r[:3] for r in base] == [r[:3] for r in other]
    for a, b in zip(base, other):
        assert a[3] == pytest.approx(b[3], rel=1e-12) and a[4] == pytest.approx(b[4], rel=1e-12)


def test_zone_join_falls_back_to_a_shuffle_join_when_the_lookup_is_large(spark, tiny_dir):
    clean = reports.clean_trips_plan(spark, tiny_dir)
    zones = reports.zone_lookup(spark, tiny_dir)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        shuffled = join_zone_names(zone_measures(clean), zones)
        text = plan_text(shuffled)
        assert "BroadcastHashJoin" not in text and "BroadcastExchange" not in text
        got = sorted(tuple(r) for r in shuffled.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    broadcast = sorted(tuple(r) for r in join_zone_names(zone_measures(clean), zones).collect())
    assert got == broadcast


def test_rows_meet_few_group_figures_without_a_shuffle(spark, tiny_dir):
    """One rate code or one whole table would otherwise gather in one task."""
    clean = reports.clean_trips_plan(spark, tiny_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (fare_outliers(clean), sample_rows(clean, 10)):
            text = plan_text(df)
            assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_one_shuffle_places_clean_rows_and_removes_repeats(spark):
    """Equal made-up records meet without a second shuffle, also when most share one pickup instant."""
    raw = trips_df(spark, [trip(), trip(), trip(DOLocationID=7), trip(passenger_count=None), trip(trip_distance=0.0)])
    clean = cleaning.clean_trips(place_by_time(raw, 3), median=2.0)
    assert clean.count() == 3
    assert plan_text(clean).split("\n\n")[0].count("Exchange") == 1


def test_duplicate_report_groups_ranges_of_bounded_size(spark, tiny_dir, monkeypatch):
    raw = reports.raw_trips(spark, tiny_dir)
    expected = cleaning.duplicate_report(cleaning.valid_records(raw)).collect()
    monkeypatch.setattr(reports, "ROWS_AT_ONCE", raw.count() // 5 + 1)
    report = reports.duplicate_report(spark, tiny_dir)
    assert report.collect() == expected
    assert "payment_type#" in (text := plan_text(report)) and ", 5), REPARTITION_BY_NUM" in text
