"""Readers: raw trips against the declared schema, and the zone lookup from Parquet or CSV."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faremill.operators.cleaning import clean_trips
from faremill.operators.relational import avg_revenue, revenue
from faremill.schema import CLEAN_TRIP_SCHEMA, DERIVED_COLUMNS
from faremill.sources import storage
from faremill.sources.tables import conform_trips, read_trips, read_zones, table_path
from tests.rows import trip, trips_df


def test_zone_csv_with_quotes_and_crlf(spark, tmp_path):
    # A made-up zone file in the lookup's layout: quoted fields, CRLF line ends.
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '1,"Harbor","Skyport, North","Airport"',
        '2,"Harbor","Twin Docks ","Core Zone"',
        '3,"Unknown","N/A","N/A"',
        '4,"N/A","Outside Service Area",""',
        '5,"Brückenfeld","Łąka","Outer Zone"',
    ]
    path = tmp_path / "zones.csv"
    path.write_bytes(("\r\n".join(lines) + "\r\n").encode("utf-8"))
    rows = [tuple(r) for r in read_zones(spark, str(path), fmt="csv").orderBy("LocationID").collect()]
    assert rows == [
        (1, "Harbor", "Skyport, North", "Airport"),
        (2, "Harbor", "Twin Docks ", "Core Zone"),
        (3, "Unknown", None, None),
        (4, None, "Outside Service Area", None),
        (5, "Brückenfeld", "Łąka", "Outer Zone"),
    ]


def test_zone_parquet_markers(spark, small_dir):
    zones = read_zones(spark, table_path(small_dir, "taxi_zones"))
    assert zones.count() == 265
    nulls = zones.filter(F.col("Zone").isNull() | F.col("Borough").isNull() | F.col("service_zone").isNull())
    assert nulls.filter(F.col("Borough") == "Unknown").count() == 1
    assert zones.filter(F.col("Zone") == "N/A").count() == 0


def test_conform_casts_adds_missing_and_keeps_extras(spark):
    raw = trips_df(spark, [trip()]).drop("cbd_congestion_fee").withColumn("note", F.lit("x"))
    raw = raw.withColumn("VendorID", F.col("VendorID").cast("bigint"))
    conformed = conform_trips(raw)
    assert conformed.columns[-2:] == ["cbd_congestion_fee", "note"]
    assert dict(conformed.dtypes)["VendorID"] == "int"
    assert conformed.first()["cbd_congestion_fee"] is None


def test_missing_required_column_is_an_error(spark):
    with pytest.raises(ValueError):
        conform_trips(trips_df(spark, [trip()]).drop("total_amount"))


def test_trip_file_round_trip(spark, tmp_path):
    path = str(tmp_path / "trips")
    rows = [trip(), trip(trip_distance=float("nan"), tpep_pickup_datetime=dt.datetime(2025, 1, 31, 23, 59, 59))]
    spark.createDataFrame(rows, trips_df(spark, rows).schema).write.parquet(path)
    back = read_trips(spark, path).orderBy("tpep_pickup_datetime").collect()
    assert back[0].trip_distance == 3.0 and back[1].trip_distance is None
    assert back[1].tpep_pickup_datetime == dt.datetime(2025, 1, 31, 23, 59, 59)


def test_clean_table_without_rows_reads_as_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "clean")
    storage.write_clean_table(spark.createDataFrame([], CLEAN_TRIP_SCHEMA), path)
    got = storage.read_clean_table(spark, path)
    assert got.count() == 0
    assert got.columns == CLEAN_TRIP_SCHEMA.fieldNames()


def test_equal_revenue_ties_whatever_the_order_of_amounts(spark):
    rows = [(7, 0.1), (7, 0.2), (7, 0.3), (3, 0.3), (3, 0.2), (3, 0.1), (5, 0.6)]
    totals = spark.createDataFrame(rows, "zone int, total_amount double").groupBy("zone").agg(revenue(), avg_revenue())
    assert {r["zone"]: r["revenue"] for r in totals.collect()} == {7: 0.6, 3: 0.6, 5: 0.6}


def test_clean_table_keeps_columns_of_later_deliveries(spark, tmp_path):
    """The rows and the extra column are made up for the test."""
    path = str(tmp_path / "clean")
    day = lambda d: {"tpep_pickup_datetime": dt.datetime(2025, 1, d, 8), "tpep_dropoff_datetime": dt.datetime(2025, 1, d, 9)}
    storage.write_clean_table(clean_trips(trips_df(spark, [trip(**day(3))])), path)
    later = clean_trips(trips_df(spark, [trip(**day(4))]).withColumn("airport_gate", F.lit("B2")))
    storage.write_clean_table(later, path, only_dates=True)
    got = storage.read_clean_table(spark, path)
    assert {(r["pickup_date"].day, r["airport_gate"]) for r in got.collect()} == {(3, None), (4, "B2")}
    storage.append_new_rows(later, path)
    assert storage.read_clean_table(spark, path).count() == 2


def test_clean_table_derives_its_fields_as_it_is_written(spark, tmp_path):
    path = str(tmp_path / "clean")
    clean = clean_trips(trips_df(spark, [trip()]))
    storage.write_clean_table(clean.drop(*DERIVED_COLUMNS), path)
    assert storage.read_clean_table(spark, path).collect() == clean.collect()
