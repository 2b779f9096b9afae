"""Readers for raw trip records and the zone lookup.

Raw files are read from their Parquet footers and then conformed to the
declared schema: declared columns are cast to their types, NaN in double
columns becomes NULL (a NaN compares as larger than every number in Spark,
which would let it through range rules), declared columns a file lacks are
added as NULL, and any other column passes through after the declared ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faremill.schema import RAW_TRIP_SCHEMA, REQUIRED_TRIP_COLUMNS, ZONE_SCHEMA, ZONE_TEXT_COLUMNS

TRIP_TABLE = "trip_records"
NEXT_TRIP_TABLE = "trip_records_february"
REDELIVERY_TABLE = "trip_redeliveries"
ZONE_TABLE = "taxi_zones"


def table_path(data_dir: str, table: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def _nan_to_null(column: Column) -> Column:
    return F.nanvl(column, F.lit(None).cast(T.DoubleType()))


def nan_as_null(df: DataFrame) -> DataFrame:
    """A table with its own columns, order and types, in which NaN is NULL."""
    floating = (T.DoubleType, T.FloatType)
    quoted = {f.name: F.col(f"`{f.name}`") for f in df.schema}
    return df.select(*[
        F.nullif(quoted[f.name], F.lit(float("nan")).cast(f.dataType)).alias(f.name) if isinstance(f.dataType, floating) else quoted[f.name]
        for f in df.schema
    ])


def conform_trips(df: DataFrame) -> DataFrame:
    """Cast raw trip columns to the declared schema, NaN to NULL.

    Raises ``ValueError`` when a required column is missing.  Column names
    are matched exactly; unknown columns keep their place after the
    declared ones.
    """
    present = set(df.columns)
    missing = [c for c in REQUIRED_TRIP_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"trip records lack required columns: {missing}")
    declared = []
    for field in RAW_TRIP_SCHEMA.fields:
        if field.name in present:
            column = F.col(field.name).cast(field.dataType)
        else:
            column = F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            column = _nan_to_null(column)
        declared.append(column.alias(field.name))
    declared_names = {f.name for f in RAW_TRIP_SCHEMA.fields}
    extra = [F.col(f"`{c}`") for c in df.columns if c not in declared_names]
    return df.select(*declared, *extra)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read raw (or clean) trip records from Parquet, conformed to the declared schema."""
    return conform_trips(spark.read.parquet(path))


def conform_zones(df: DataFrame) -> DataFrame:
    """Turn the missing-value markers of the zone lookup into NULL.

    In the text columns the exact text ``N/A`` and the empty string are
    missing; everything else, ``Unknown`` included, is kept byte for byte.
    """
    columns = [F.col("LocationID").cast(T.IntegerType()).alias("LocationID")]
    for name in ZONE_TEXT_COLUMNS:
        text = F.col(name).cast(T.StringType())
        columns.append(F.when(~text.isin("N/A", ""), text).alias(name))
    return df.select(*columns)


def read_zones(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the zone lookup with a declared schema, from Parquet or a headed CSV file."""
    if fmt == "csv":
        raw = spark.read.csv(path, schema=ZONE_SCHEMA, header=True, encoding="UTF-8")
    elif fmt == "parquet":
        raw = spark.read.schema(ZONE_SCHEMA).parquet(path)
    else:
        raise ValueError(f"unsupported zone format: {fmt}")
    return conform_zones(raw)
