"""Table profiles: shape, column types, NULL counts, summary statistics, sampling.

Profiles are computed on the cluster and returned as small DataFrames; no
trip row reaches the Spark driver.  Shape, types, NULL counts and the
approximate statistics are one aggregate pass whose per-column figures are
gathered into an array of structs and exploded with ``inline``.  Exact
statistics come from distributed per-column value counts
(``faremill.operators.quantiles``), and samples count their random keys
before they rank any.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faremill.operators.quantiles import (
    column_grid,
    moments_from_counts,
    quantiles_from_counts,
    ranked_value_counts,
)
from faremill.sources.storage import ensure_checkpoint_dir

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.ShortType, T.ByteType, T.FloatType)

# Accuracy of the approximate quartiles: the rank error is at most n / accuracy,
# here 0.1 % of the rows, ten times inside a 1 % rank tolerance.
APPROX_ACCURACY = 1_000


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def profile_shape(df: DataFrame) -> DataFrame:
    """``n_rows, n_columns`` of a table."""
    return df.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n_rows"),
        F.lit(len(df.columns)).cast(T.IntegerType()).alias("n_columns"),
    )


def _column_counts(df: DataFrame) -> tuple[DataFrame, list[T.StructField]]:
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_quoted(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    return counts, fields


def raw_profile(df: DataFrame) -> DataFrame:
    """One row per column, in table order: type, non-NULL and NULL counts, and the row count."""
    counts, fields = _column_counts(df)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").cast(T.LongType()).alias("non_null"),
            (F.col("__rows") - F.col(f"__nn{i}")).cast(T.LongType()).alias("null_count"),
            F.col("__rows").cast(T.LongType()).alias("n_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*structs)))


def profile_info(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, non_null`` per column, in table order."""
    return raw_profile(df).select("position", "column_name", "data_type", "non_null")


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, null_count`` per column, in table order."""
    return raw_profile(df).select("column_name", "null_count")


def profile_top_nulls(df: DataFrame, k: int = 15) -> DataFrame:
    """The k columns with most NULLs, ties by name; columns without NULLs qualify with 0."""
    return null_counts(df).orderBy(F.desc("null_count"), F.asc("column_name")).limit(k)


def preview(df: DataFrame, k: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first k rows in a defined order (by default all columns ascending)."""
    keys = order if order is not None else df.columns
    return df.orderBy(*[F.asc_nulls_last(_quoted(c)) for c in keys]).limit(k)


# ---------------------------------------------------------------------------
# Summary statistics
# ---------------------------------------------------------------------------

STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")
DESCRIBE_COLUMNS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def profile_describe(df: DataFrame, approx: bool = False) -> DataFrame:
    """Summary statistics of every numeric column, one row per column in table order.

    ``count, mean, std`` (sample), ``min, p25, p50, p75, max`` of the
    non-NULL values.  Exact quartiles interpolate linearly between the
    neighbouring ranks and come, with the other figures, from the
    distributed value counts of ``faremill.operators.quantiles`` (one read
    of the table, no task holding a whole column).  With ``approx`` the
    quartiles are values of the column whose rank is within n / 1000 of
    the target, and everything comes from one aggregate pass.
    """
    return describe_columns(df, numeric_columns(df), approx)


def describe_columns(df: DataFrame, names: list[str], approx: bool = False) -> DataFrame:
    """``column_name, count, mean, std, min, p25, p50, p75, max`` for the given columns, in order."""
    spark = df.sparkSession
    grid = column_grid(spark, names, 1).drop("q_index")
    quartile_names = [f"p{int(p * 100)}" for p in QUARTILES]
    if approx:
        aggs = []
        for i, name in enumerate(names):
            x = _quoted(name).cast(T.DoubleType())
            aggs += [
                F.count(x).alias(f"c{i}_count"),
                F.avg(x).alias(f"c{i}_mean"),
                F.stddev_samp(x).alias(f"c{i}_std"),
                F.min(x).alias(f"c{i}_min"),
                F.max(x).alias(f"c{i}_max"),
                F.percentile_approx(x, list(QUARTILES), APPROX_ACCURACY).alias(f"c{i}_q"),
            ]
        structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                *[F.col(f"c{i}_{stat}").alias(stat) for stat in ("count", "mean", "std", "min", "max")],
                *[F.col(f"c{i}_q").getItem(j).alias(n) for j, n in enumerate(quartile_names)],
            )
            for i, name in enumerate(names)
        ]
        stats = df.agg(*aggs).select(F.inline(F.array(*structs)))
    else:
        ranged = ranked_value_counts(df, names)
        moments = moments_from_counts(ranged)
        found = quantiles_from_counts(ranged, list(QUARTILES))
        wide = found.groupBy("column_name").agg(
            *[F.max(F.when(F.col("q_index") == F.lit(j), F.col("value"))).alias(n) for j, n in enumerate(quartile_names)]
        )
        stats = moments.join(wide, "column_name", "left")
    described = grid.join(F.broadcast(stats), "column_name", "left")
    return described.orderBy("position").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast(T.LongType()).alias("count"),
        *[F.col(c).cast(T.DoubleType()).alias(c) for c in DESCRIBE_COLUMNS[1:]],
    )


TRIP_ECONOMICS_COLUMNS = (
    "trip_distance",
    "trip_duration_min",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "tip_rate",
)


def trip_economics(clean: DataFrame, approx: bool = False) -> DataFrame:
    """The eight statistics of distance, duration, fare, tip, total and tip rate, one row per statistic.

    The per-column statistics (six rows) are turned into one row per
    statistic with one small aggregate.
    """
    names = list(TRIP_ECONOMICS_COLUMNS)
    described = describe_columns(clean, names, approx)
    cells = described.agg(
        *[
            F.max(F.when(F.col("column_name") == F.lit(n), F.col(stat).cast(T.DoubleType()))).alias(f"{n}__{stat}")
            for n in names
            for stat in DESCRIBE_COLUMNS
        ]
    )
    structs = [
        F.struct(
            F.lit(label).alias("statistic"),
            *[F.col(f"{n}__{stat}").alias(n) for n in names],
        )
        for label, stat in zip(STATISTICS, DESCRIBE_COLUMNS)
    ]
    return cells.select(F.inline(F.array(*structs)))


# ---------------------------------------------------------------------------
# Sampling and projection
# ---------------------------------------------------------------------------


def sample_rows(df: DataFrame, k: int, seed: int = 42, columns: list[str] | None = None) -> DataFrame:
    """Exactly min(k, rows) distinct rows, chosen uniformly without replacement, repeatably.

    Only ``columns`` of them are given, by default all.
    """
    return _drawn(df, [], k, seed, columns or df.columns).select("row.*")


def sample_groups(df: DataFrame, groups: list[str], k: int, seed: int = 42, columns: list[str] | None = None) -> DataFrame:
    """Min(k, rows) distinct rows of every group, with ``weight``, the number of the group's rows that each stands for.

    Rows that lack a group key are left out.  A group's weights sum to its
    rows, so weighted figures show the true mix.
    """
    present = reduce(lambda rows, c: rows.where(_quoted(c).isNotNull()), groups, df)
    return _drawn(present, groups, k, seed, columns or df.columns).select("row.*", (F.col("n") / F.least("n", F.lit(k))).alias("weight"))


def _drawn(df: DataFrame, groups: list[str], k: int, seed: int, columns: list[str]) -> DataFrame:
    """The drawn rows as (row, n), where n is the size of the row's group.

    Each row gets a pseudo-random key, a 63-bit hash of the seed and the
    whole row; a group's sample is its k rows with the smallest keys, in
    whatever order rows come.  So that no task sorts a whole group, its keys
    are first counted by their length in bits: the shortest length that k
    keys stay within is its threshold, and only the rows below that, about
    2k, are ranked.  Keys and ``columns`` are stored once, then counted and
    selected from there.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[_quoted(c) for c in df.columns]), 1)
    row, group = (F.struct(*[_quoted(c) for c in names]) if names else F.struct(F.lit(0)) for names in (columns, groups))
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.select(row.alias("row"), group.alias("group"), key.alias("key"))
    keyed = keyed.withColumn("bits", F.length(F.bin("key"))).checkpoint()
    so_far = Window.partitionBy("group").orderBy("bits")
    counts = keyed.groupBy("group", "bits").agg(F.count("*").alias("rows")).withColumn("within", F.sum("rows").over(so_far))
    limits = counts.groupBy("group").agg(F.sum("rows").alias("n"), F.min(F.when(F.col("within") >= k, F.col("bits"))).alias("most"))
    # A row per group; sent to every task, so that no task gathers a group's rows.
    below = keyed.join(F.broadcast(limits), "group").where(F.col("bits") <= F.coalesce("most", F.lit(63)))
    ranked = below.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy("key", "row")))
    return ranked.where(F.col("rank") <= k).select("row", "n")


def columns_matching(df: DataFrame, word: str) -> DataFrame:
    """Project a table onto the columns whose name contains ``word``, ignoring case."""
    needle = word.casefold()
    return df.select(*[_quoted(c) for c in df.columns if needle in c.casefold()])
