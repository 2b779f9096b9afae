"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def number_rows(df: DataFrame, group: str, row_id: str, out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each value of ``group`` (not null).

    ``row_id`` identifies a row and decides, with its hash, the order.  A
    group is dealt into buckets by that hash; each bucket is numbered on its
    own and starts where the buckets before it end, so no task holds a whole
    group.  ``df`` is read twice and must be a stored table.
    """
    buckets = df.count() // ROWS_PER_BUCKET + 1
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(row_id), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy(row_id)
    return (
        dealt.join(starts, [group, "_bucket"])
        .withColumn(out, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_bucket", "_start")
    )
