"""Marts and typical durations from summaries that are stored per pickup date.

A date's summary holds sums, counts and quantile sketches, which merge: the
marts of any set of dates come from a few hundred rows per date.  When some
dates are published again, only their trips are read and only their summaries
replaced, so repeating a run that was stopped counts nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.config import DEFAULT_CONFIG, CleaningConfig
from faremill.functions.trip_features import weekday_name
from faremill.operators.relational import join_zone_names, non_null_keys, trips
from faremill.plans.jobs import apply_redelivery
from faremill.schema import MART_KEYS, MART_SCHEMAS
from faremill.sources.storage import PARTITION_COLUMN, clear_date_partition, ensure_checkpoint_dir, read_clean_table, write_mart_csv

#: The marts' means and the trip columns they are of.
MEANS = {
    "avg_revenue": "total_amount", "avg_fare_per_mile": "fare_per_mile", "avg_duration_per_mile": "duration_per_mile",
    "avg_tip_rate": "tip_rate", "avg_tip": "tip_amount",
}
#: Values kept per sketch; the rank error of a quartile is about a third of a percent.
SKETCH_SIZE = 1000


def store_dates(summary: DataFrame, path: str, dates: list[str] = ()) -> None:
    """Write a summary by pickup date, in place of what is stored for its dates; those of ``dates`` it lacks become empty."""
    spark = summary.sparkSession
    ensure_checkpoint_dir(spark)
    summary = summary.checkpoint()
    written = {str(r[0]) for r in summary.select(PARTITION_COLUMN).distinct().collect()}
    writer = summary.repartition(PARTITION_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PARTITION_COLUMN).parquet(path)
    for date in set(dates) - written:
        clear_date_partition(spark, summary.schema, path, date)


def stored_dates(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A summary as it is stored, or no rows of ``like`` if no date has been stored yet."""
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)


def mart_sums(clean: DataFrame) -> DataFrame:
    """Per pickup date, mart and mart row: trips, exact revenue, and sum and count behind every mean."""
    row = lambda mart, key: F.struct(F.lit(mart).alias("mart"), F.col(key).cast("string").alias("mart_key"))
    counted = clean.select(
        PARTITION_COLUMN, *MEANS.values(), F.explode(F.array(*[row(mart, key) for mart, key in MART_KEYS.items()])).alias("row")
    )
    sums = [F.sum(c).alias(f"{name}_sum") for name, c in MEANS.items()] + [F.count(c).alias(f"{name}_count") for name, c in MEANS.items()]
    exact = F.sum(F.col("total_amount").cast("decimal(18,4)")).alias("revenue")
    return non_null_keys(counted.select(PARTITION_COLUMN, *MEANS.values(), "row.*"), "mart_key").groupBy(
        PARTITION_COLUMN, "mart", "mart_key"
    ).agg(trips(), exact, *sums)


def merged_marts(sums: DataFrame) -> DataFrame:
    """All rows of all marts over the given dates, in long form; a mean that a mart doesn't have is NULL."""
    has = lambda name: F.col("mart").isin([mart for mart, schema in MART_SCHEMAS.items() if name in schema.names])
    mean = lambda name: F.sum(f"{name}_sum") / F.nullif(F.sum(f"{name}_count"), F.lit(0))
    return sums.groupBy("mart", "mart_key").agg(
        F.sum("trips").alias("trips"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        *[F.when(has(name), mean(name)).alias(name) for name in MEANS],
    )


def publish_marts(merged: DataFrame, zones: DataFrame, out_dir: str) -> None:
    """Write the five marts as CSV in place of the old ones."""
    for mart, key in MART_KEYS.items():
        schema = MART_SCHEMAS[mart]
        rows = merged.where(F.col("mart") == mart).withColumn(key, F.col("mart_key").cast(schema[key].dataType))
        if mart == "daily":
            rows = rows.withColumn("pickup_day_of_week", weekday_name(key))
        if mart == "zone":
            rows = join_zone_names(rows, zones)
        write_mart_csv(mart, rows.select(*schema.names), out_dir)


def build_incremental_marts(clean: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """Store the summaries of all dates under ``root`` and write the marts from them; returns the marts in long form.

    Dates stored before that the clean trips lack become empty.
    """
    sums, path = mart_sums(clean), f"{root}/mart_sums"
    known = stored_dates(clean.sparkSession, path, sums).select(PARTITION_COLUMN).distinct().collect()
    store_dates(sums, path, [str(r[0]) for r in known])
    merged = merged_marts(stored_dates(clean.sparkSession, path, sums)).checkpoint()
    publish_marts(merged, zones, f"{root}/marts")
    return merged


def redeliver_marts(
    spark: SparkSession, redelivery_path: str, clean_path: str, zones: DataFrame, root: str, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Apply a corrected re-publication to the clean table and bring the marts up to date.

    Of the clean table only the re-published dates are read.  Returns every
    mart row before and after, with the means of the marts after; a row that
    one state lacks has 0 trips and revenue there.
    """
    path = f"{root}/mart_sums"
    like = mart_sums(read_clean_table(spark, clean_path))
    before = merged_marts(stored_dates(spark, path, like)).select("mart", "mart_key", F.col("trips").alias("trips_before"), F.col("revenue").alias("revenue_before"))
    ensure_checkpoint_dir(spark)
    before = before.checkpoint()
    dates = apply_redelivery(spark, redelivery_path, clean_path, config)
    changed = read_clean_table(spark, clean_path).where(F.col(PARTITION_COLUMN).isin([F.lit(d).cast("date") for d in dates]))
    store_dates(mart_sums(changed), path, dates)
    after = merged_marts(stored_dates(spark, path, like)).checkpoint()
    publish_marts(after, zones, f"{root}/marts")
    counts = {"trips_before": 0, "revenue_before": 0.0, "trips": 0, "revenue": 0.0}
    return before.join(after, ["mart", "mart_key"], "full").fillna(counts).select("mart", "mart_key", *counts, *MEANS)


def duration_sketches(clean: DataFrame) -> DataFrame:
    """Per pickup date, zone and hour: trips and a quantile sketch of their durations."""
    sketch = F.kll_sketch_agg_double("trip_duration_min", F.lit(SKETCH_SIZE)).alias("durations")
    return non_null_keys(clean, "PULocationID").groupBy(PARTITION_COLUMN, "PULocationID", "pickup_hour").agg(trips(), sketch)


def zone_duration_quartiles(sketches: DataFrame, zones: DataFrame) -> DataFrame:
    """Approximate quartiles of trip duration per pickup zone and hour, from the summaries of any dates."""
    merged = sketches.groupBy("PULocationID", "pickup_hour").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("durations", F.lit(SKETCH_SIZE)).alias("durations")
    )
    quartile = lambda share: F.kll_sketch_get_quantile_double("durations", F.lit(share))
    return join_zone_names(merged, zones).select(
        "PULocationID", "pickup_hour", "Zone", "Borough", "trips",
        quartile(0.25).alias("p25"), quartile(0.5).alias("p50"), quartile(0.75).alias("p75"),
    )
