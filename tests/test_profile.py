"""Profiles: approximate quartiles within their rank bound, exact-size repeatable samples, projection."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from faremill.operators import profile
from faremill.plans import reports


def _rank_ok(sorted_values, value, q, tol):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * n
    return lo - tol <= target <= hi + tol


def test_approx_describe_quartiles_within_bound(spark, small_dir):
    clean = reports.clean_trips_plan(spark, small_dir).cache()
    exact = {r.column_name: r for r in profile.profile_describe(clean).collect()}
    approx = {r.column_name: r for r in profile.profile_describe(clean, approx=True).collect()}
    assert list(exact) == list(approx)
    for name in ("trip_distance", "fare_per_mile", "tip_rate", "pickup_hour", "total_amount"):
        values = sorted(v[0] for v in clean.select(F.col(name).cast("double")).dropna().collect())
        a, e = approx[name], exact[name]
        assert (a["count"], a.min, a.max) == (e["count"], e.min, e.max)
        assert a.mean == pytest.approx(e.mean) and a.std == pytest.approx(e.std)
        assert a.p25 <= a.p50 <= a.p75
        for q, v in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
            assert _rank_ok(values, v, q, 0.01 * len(values)), (name, q, v)
    clean.unpersist()


def test_trip_economics_rows(spark, tiny_dir):
    got = profile.trip_economics(reports.clean_trips_plan(spark, tiny_dir)).collect()
    assert [r.statistic for r in got] == ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    assert got[0].trip_distance == got[0].fare_amount


def test_describe_small_counts(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 5.0), (4, None)], "a int, b double")
    rows = {r.column_name: r for r in profile.profile_describe(df).collect()}
    assert rows["a"].p50 == 2.5 and rows["a"].p25 == 1.75 and rows["a"].std == pytest.approx(1.2909944487)
    assert rows["b"]["count"] == 1 and rows["b"].std is None and rows["b"].p75 == 5.0
    empty = spark.createDataFrame([], "a int")
    (r,) = profile.profile_describe(empty).collect()
    assert r["count"] == 0 and r.mean is None and r.p50 is None


def test_sample_is_exact_repeatable_and_the_smallest_keys(spark, tiny_dir):
    clean = reports.clean_trips_plan(spark, tiny_dir).cache()
    n = clean.count()
    k = n // 3
    first = profile.sample_rows(clean, k, seed=42).collect()
    again = profile.sample_rows(clean, k, seed=42).collect()
    other = profile.sample_rows(clean, k, seed=7).collect()
    assert len(first) == k
    assert set(map(tuple, first)) == set(map(tuple, again))
    assert set(map(tuple, first)) != set(map(tuple, other))
    assert len(set(map(tuple, first))) == k
    # Brute force: the rows with the k smallest keys, by a full sort.
    key = F.shiftrightunsigned(F.xxhash64(F.lit(42), *[F.col(f"`{c}`") for c in clean.columns]), 1)
    brute = clean.withColumn("__k", key).orderBy("__k").limit(k).drop("__k").collect()
    assert set(map(tuple, first)) == set(map(tuple, brute))
    everything = profile.sample_rows(clean, n + 10, seed=42).count()
    assert everything == n
    clean.unpersist()


def test_columns_matching_ignores_case(spark, tiny_dir):
    clean = reports.clean_trips_plan(spark, tiny_dir)
    assert profile.columns_matching(clean, "vendor").columns == ["VendorID"]
    assert profile.columns_matching(clean, "HOUR").columns == ["pickup_hour"]
    assert profile.columns_matching(clean, "per_mi").columns == ["fare_per_mile", "fare_per_minute", "duration_per_mile"]


def test_top_nulls_and_preview(spark, tiny_dir):
    raw = reports.raw_trips(spark, tiny_dir)
    top = profile.profile_top_nulls(raw, k=3).collect()
    assert len(top) == 3 and top[0].null_count >= top[1].null_count >= top[2].null_count
    assert profile.preview(raw).count() == 5


def test_exact_quantiles_match_spark_percentile_with_a_hot_value(spark):
    from faremill.operators.quantiles import exact_quantiles

    # Made-up columns: "hot" holds one value in a third of its rows, "spread"
    # is continuous, "few" has two values, "empty" is all NULL.
    df = spark.range(0, 3001).select(
        F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise((F.col("id") * 37 % 1009).cast("double")).alias("hot"),
        (F.sin(F.col("id")) * 1000).alias("spread"),
        (F.col("id") % 2).cast("int").alias("few"),
        F.lit(None).cast("double").alias("empty"),
    )
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        got = {(r.column_name, r.q_index): r.value
               for r in exact_quantiles(df, ["hot", "spread", "few", "empty"], probs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for name in ("hot", "spread", "few"):
        (want,) = df.agg(F.percentile(F.col(name).cast("double"), probs)).first()
        for i, w in enumerate(want):
            assert got[(name, i)] == pytest.approx(w, rel=1e-12, abs=1e-12), (name, probs[i])
    assert all(got[("empty", i)] is None for i in range(len(probs)))


def test_raw_profile_describes_the_file_as_it_is(spark, tmp_path):
    # A made-up delivery with its own column order and types, and without most columns.
    rows = [(2.5, 1, "x"), (float("nan"), None, None), (None, 3, "y")]
    spark.createDataFrame(rows, "fare_amount float, VendorID long, note string").coalesce(1).write.parquet(f"{tmp_path}/trip_records.parquet")
    got = [tuple(r) for r in reports.raw_profile(spark, str(tmp_path)).collect()]
    assert got == [(1, "fare_amount", "float", 1, 2, 3), (2, "VendorID", "bigint", 2, 1, 3), (3, "note", "string", 2, 1, 3)]
    nulls = [tuple(r) for r in reports.raw_null_counts(spark, str(tmp_path)).collect()]
    assert nulls == [("fare_amount", 2), ("VendorID", 1), ("note", 1)]
