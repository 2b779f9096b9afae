"""Exact, linearly interpolated quantiles of many columns without one big task.

Spark's exact ``percentile`` aggregate keeps a counter for every distinct
value of a column and merges them all in one final task: fine for a column
with a few distinct values, impossible for a continuous measure of a large
table.  This operator computes the same figures with ordinary distributed
steps:

1. Count each distinct value of each column (``groupBy`` with map-side
   partial aggregation; a value repeated a billion times is one row).
2. Range-partition the (column, value, count) rows so every partition holds
   a contiguous stretch of one column's sorted values, and checkpoint them
   so the partition of each row is fixed.
3. Per partition, total the counts (a tiny table) and turn the totals into
   each partition's starting rank with a window over that tiny table.
4. Within each partition, a running sum of counts gives every distinct
   value its range of ranks [first, last].
5. For quantile q of a column with n values, the position is q * (n - 1);
   the values at its floor and ceiling ranks are picked out by a broadcast
   join against the few target ranks, and interpolated as Spark's exact
   percentile does.

No step holds more than one range partition of distinct values.  The
same value counts also give each column's count, mean, standard
deviation, minimum and maximum, so a full column summary reads the source
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faremill.sources.storage import ensure_checkpoint_dir


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, cnt``: occurrences of each non-NULL value of each column, as doubles."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(T.DoubleType()).alias("value"))
            for c in columns
        ]
    )
    long = df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _holds(rank: str):
    """The distinct value's rank range contains the target rank ``t.<rank>``."""
    return F.col(f"t.{rank}").between(F.col("r.first_rank"), F.col("r.last_rank"))


def ranked_value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Value counts range-partitioned by (column, value), with their partition fixed by a checkpoint.

    Columns: ``column_name, value, cnt, part``.  Every later step reads this
    table instead of the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return (
        value_counts(df, columns)
        .repartitionByRange("column_name", "value")
        .withColumn("part", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def moments_from_counts(ranged: DataFrame) -> DataFrame:
    """``column_name, count, mean, std, min, max`` of each column from its value counts.

    The sample standard deviation uses the two-pass form (squared distances
    from the mean), which stays accurate where the one-pass sum of squares
    cancels.  Columns without values are absent.
    """
    first = ranged.groupBy("column_name").agg(
        F.sum("cnt").alias("count"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    spread = (
        ranged.join(F.broadcast(first.select("column_name", "count", "mean")), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(F.col("cnt") * (F.col("value") - F.col("mean")) * (F.col("value") - F.col("mean"))).alias("ss"),
        )
    )
    return first.join(spread, "column_name").select(
        "column_name",
        F.col("count").cast(T.LongType()).alias("count"),
        "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("ss") / (F.col("count") - F.lit(1)))).alias("std"),
        "min",
        "max",
    )


def quantiles_from_counts(ranged: DataFrame, probabilities: list[float]) -> DataFrame:
    """``column_name, q_index, value`` from ``ranked_value_counts``; columns without values are absent."""
    part_totals = ranged.groupBy("column_name", "part").agg(F.sum("cnt").alias("part_cnt"))
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column_name")
    part_offsets = part_totals.select(
        "column_name",
        "part",
        F.coalesce(F.sum("part_cnt").over(before), F.lit(0)).alias("part_start"),
        F.sum("part_cnt").over(whole).alias("n"),
    )

    within = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = ranged.withColumn("running", F.sum("cnt").over(within))
    ranked = ranked.join(F.broadcast(part_offsets), ["column_name", "part"]).select(
        "column_name",
        "value",
        (F.col("part_start") + F.col("running") - F.col("cnt")).alias("first_rank"),
        (F.col("part_start") + F.col("running") - F.lit(1)).alias("last_rank"),
    )

    sizes = part_offsets.select("column_name", "n").distinct()
    probs = F.array(
        *[F.struct(F.lit(i).alias("q_index"), F.lit(float(p)).alias("q")) for i, p in enumerate(probabilities)]
    )
    targets = sizes.select("column_name", "n", F.inline(probs)).select(
        "column_name",
        "q_index",
        (F.col("q") * (F.col("n") - F.lit(1)).cast(T.DoubleType())).alias("position"),
    )
    targets = targets.select(
        "*",
        F.floor("position").cast(T.LongType()).alias("lower"),
        F.ceil("position").cast(T.LongType()).alias("upper"),
    )

    t = F.broadcast(targets).alias("t")
    r = ranked.alias("r")
    hits = r.join(
        t,
        (F.col("r.column_name") == F.col("t.column_name")) & (_holds("lower") | _holds("upper")),
    )
    picked = hits.groupBy(F.col("t.column_name").alias("column_name"), F.col("t.q_index").alias("q_index")).agg(
        F.first("t.position").alias("position"),
        F.first("t.lower").alias("lower"),
        F.first("t.upper").alias("upper"),
        F.max(F.when(_holds("lower"), F.col("r.value"))).alias("low_value"),
        F.max(F.when(_holds("upper"), F.col("r.value"))).alias("high_value"),
    )
    value = F.when(F.col("lower") == F.col("upper"), F.col("low_value")).otherwise(
        (F.col("upper").cast(T.DoubleType()) - F.col("position")) * F.col("low_value")
        + (F.col("position") - F.col("lower").cast(T.DoubleType())) * F.col("high_value")
    )
    return picked.select("column_name", "q_index", value.alias("value"))


def column_grid(spark, columns: list[str], width: int) -> DataFrame:
    """``column_name, position, q_index`` for every column (in order) and every index below ``width``."""
    return spark.createDataFrame(
        [(c, p, i) for p, c in enumerate(columns) for i in range(width)],
        T.StructType(
            [
                T.StructField("column_name", T.StringType()),
                T.StructField("position", T.IntegerType()),
                T.StructField("q_index", T.IntegerType()),
            ]
        ),
    )


def exact_quantiles(df: DataFrame, columns: list[str], probabilities: list[float]) -> DataFrame:
    """``column_name, q_index, value`` for every column and probability.

    ``value`` is the linearly interpolated quantile of the column's
    non-NULL values (NULL when it has none), equal to Spark's exact
    ``percentile``.  ``q_index`` is the position in ``probabilities``.
    """
    found = quantiles_from_counts(ranked_value_counts(df, columns), probabilities)
    grid = column_grid(df.sparkSession, columns, len(probabilities)).drop("position")
    return grid.join(found, ["column_name", "q_index"], "left")
