"""Writing and reading the stored clean table and the mart CSV folders.

The clean trip table is Parquet partitioned by ``pickup_date``, so reports
over a few days read only those folders and a corrected re-publication of
some days replaces exactly their partitions.  Marts are small and are
written as one headed CSV file per mart folder, in ascending key order.
"""

from __future__ import annotations

import contextlib
import os
import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faremill.functions.trip_features import derived_columns
from faremill.schema import CLEAN_TRIP_SCHEMA, DERIVED_COLUMNS, MART_KEYS, MART_SCHEMAS, RAW_TRIP_SCHEMA

PARTITION_COLUMN = "pickup_date"
#: Range key of stored trips.  No floating-point column, as equal ones may differ in their bits.
PLACE_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "VendorID", "payment_type")

# CSV settings of the marts and dashboard data: a header line, UTF-8, NULL
# as an empty field, and text kept byte for byte (Spark trims leading and
# trailing spaces by default, which would merge names that differ only by
# a trailing space).
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def shared_scratch_dir(spark: SparkSession) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Every executor must see intermediate tables, so they never go to a
    machine-local temporary folder; the location comes from the session's
    ``spark.checkpoint.dir`` setting.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; faremill needs a shared folder for intermediate tables")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"faremill-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("spark.checkpoint.dir is not set")
        spark.sparkContext.setCheckpointDir(base)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that the caller wrote to its own scratch folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextlib.contextmanager
def files_read_apart(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside read each file in a task of its own, and a very large one in several.

    Spark else packs small files together by their size on disk, where trips
    take a small part of the memory that sorting them needs.
    """
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        yield
    finally:
        spark.conf.set(cost, before)


def clean_column_order(columns: list[str]) -> list[str]:
    """Declared raw columns, then pass-through columns, then derived columns."""
    declared = [f.name for f in RAW_TRIP_SCHEMA.fields]
    derived = list(DERIVED_COLUMNS)
    extra = [c for c in columns if c not in declared and c not in derived]
    return declared + extra + derived


def _raw_columns(clean: DataFrame) -> list[Column]:
    """The columns of clean trips without the derived fields."""
    return [F.col(f"`{c}`") for c in clean.columns if c not in DERIVED_COLUMNS]


def place_by_time(trips: DataFrame, ranges: int | None = None) -> DataFrame:
    """Trips in ranges of pickup time, one per task, with equal records in the same range.

    The further columns of the range key spread records that share one pickup
    instant over tasks.  As equal records agree in them, a grouping on all
    columns needs no other shuffle.  Without a number of ranges the session decides.
    """
    return trips.repartitionByRange(*([] if ranges is None else [ranges]), *PLACE_COLUMNS)


def write_clean_table(clean: DataFrame, path: str, only_dates: bool = False, append: bool = False, placed: bool = False) -> None:
    """Write clean trips as Parquet partitioned by pickup date.

    Rows are range-partitioned by pickup time first, so each write task
    holds a contiguous stretch of time and writes one or two date folders
    instead of a file for every date; ``placed`` rows are so already.  Rows
    are sorted by pickup time within each task, so every Parquet row group
    covers a narrow time range and time filters skip row groups.  By default
    the whole table is replaced; with ``only_dates`` only the date folders
    present in ``clean`` are replaced and all others are left untouched;
    with ``append`` the rows are added to what is there.  The derived fields,
    functions of the raw ones, are left out of the shuffle and computed after it.
    """
    raw = clean.select(*_raw_columns(clean))
    rows = (raw if placed else place_by_time(raw)).select("*", *derived_columns())
    laid_out = rows.select(*[F.col(f"`{c}`") for c in clean_column_order(rows.columns)]).sortWithinPartitions(
        PARTITION_COLUMN, "tpep_pickup_datetime"
    )
    writer = laid_out.write.mode("append" if append else "overwrite").partitionBy(PARTITION_COLUMN)
    if only_dates:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def clear_date_partition(spark: SparkSession, schema: T.StructType, path: str, date: str) -> None:
    """Replace one date folder of the clean table with an empty one."""
    fields = [f for f in schema.fields if f.name != PARTITION_COLUMN]
    empty = spark.createDataFrame([], T.StructType(fields))
    empty.write.mode("overwrite").parquet(os.path.join(path, f"{PARTITION_COLUMN}={date}"))


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored clean table back in its column order.

    The stored rows are already conformed (declared types, no NaN), so the
    columns are read as they are: filters on any of them reach the Parquet
    scan, and filters on ``pickup_date`` prune date folders.  A column that
    only some deliveries have is NULL in the others.  A table written
    from no rows has no files; it reads as an empty table.
    """
    try:
        df = spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        df = spark.createDataFrame([], CLEAN_TRIP_SCHEMA)
    declared = [f.name for f in RAW_TRIP_SCHEMA.fields]
    missing = [c for c in declared + list(DERIVED_COLUMNS) if c not in df.columns]
    if missing:
        raise ValueError(f"clean table lacks columns: {missing}")
    df = df.withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast(T.DateType()))
    return df.select(*[F.col(f"`{c}`") for c in clean_column_order(df.columns)])


def clean_table_so_far(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean table, or an empty one if nothing has been written to ``path`` yet."""
    try:
        return read_clean_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CLEAN_TRIP_SCHEMA)


def append_new_rows(clean: DataFrame, path: str) -> None:
    """Add those records to the clean table that it does not hold yet, each once.

    A clean table holds every record once, so a repeated call adds nothing,
    also after a write that was stopped half way.  Only the dates that occur
    in ``clean`` are read.  Stored and new records meet in the shuffle that
    places the new ones for the write.
    """
    dates = [r[0] for r in clean.select(PARTITION_COLUMN).distinct().collect()]
    if dates:
        stored = clean_table_so_far(clean.sparkSession, path).where(F.col(PARTITION_COLUMN).isin(dates))
        # Records equal in their raw columns are equal in the derived ones too.
        raw = clean.select(*_raw_columns(clean))
        known = [F.col(f"`{f.name}`") if f.name in stored.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in raw.schema]
        both = raw.withColumn("_stored", F.lit(False)).union(stored.select(*known, F.lit(True)))
        records = place_by_time(both).groupBy(*_raw_columns(raw)).agg(F.max("_stored").alias("_stored"))
        write_clean_table(records.where(~F.col("_stored")).drop("_stored"), path, append=True, placed=True)


def mart_folder(root: str, mart: str) -> str:
    return os.path.join(root, f"{mart}_performance")


def write_mart_csv(mart: str, df: DataFrame, root: str) -> str:
    """Write one mart as a single headed CSV file in its folder, ascending by key.

    NULL is written as an empty field.  A mart has at most a few hundred
    rows, so one file from one task is safe.
    """
    path = mart_folder(root, mart)
    (
        df.coalesce(1)
        .sortWithinPartitions(MART_KEYS[mart])
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(path)
    )
    return path


def read_mart_csv(spark: SparkSession, mart: str, root: str) -> DataFrame:
    """Read a mart back from its CSV folder with its declared types."""
    return spark.read.options(**CSV_OPTIONS).csv(
        mart_folder(root, mart),
        schema=MART_SCHEMAS[mart],
        enforceSchema=False,
    )
