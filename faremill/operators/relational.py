"""Shared measures, top-k with a minimum group size, and zone naming.

Measures mean the same in every summary:

- ``trips``: rows of the group (NULL fields included);
- ``revenue``: sum of ``total_amount``; ``avg_revenue``: its mean;
- ``avg_fare_per_mile``, ``avg_duration_per_mile``, ``avg_tip_rate``,
  ``avg_tip``: means of the non-NULL per-trip values.  Ratio measures are
  means of per-trip ratios, never ratios of sums.

All of them are algebraic aggregates, so Spark computes partial
aggregates before the shuffle and a key holding a third of all rows costs
no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


def _charged() -> Column:
    """Summed charges, exact to a hundredth of a cent: equal amounts tie in any row order."""
    return F.sum(F.col("total_amount").cast("decimal(18,4)")).cast("double")


def revenue(name: str = "revenue") -> Column:
    return _charged().alias(name)


def avg_revenue(name: str = "avg_revenue") -> Column:
    return (_charged() / F.nullif(F.count("total_amount"), F.lit(0))).alias(name)


def mean_of(column: str, name: str | None = None) -> Column:
    return F.avg(column).alias(name or f"avg_{column}")


def scorecard() -> list[Column]:
    """Volume and efficiency: trips, fare per mile, minutes per mile, tip rate."""
    return [
        trips(),
        mean_of("fare_per_mile"),
        mean_of("duration_per_mile"),
        mean_of("tip_rate"),
    ]


def non_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Rows whose group keys are all present (NULL keys form no group)."""
    cond = None
    for key in keys:
        c = F.col(key).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def top_k(
    grouped: DataFrame,
    order: list[Column],
    k: int,
    min_trips: int | None = None,
) -> DataFrame:
    """Keep groups with at least ``min_trips`` trips, then the first ``k`` by ``order``.

    ``order`` must end with the group keys so that ties have one defined
    order.  Spark plans ``orderBy().limit()`` as a per-partition top-k
    followed by a merge of k rows per partition, never a full sort.
    """
    if min_trips is not None:
        grouped = grouped.filter(F.col("trips") >= F.lit(min_trips))
    return grouped.orderBy(*order).limit(k)


def join_zone_names(
    df: DataFrame,
    zones: DataFrame,
    key: str = "PULocationID",
) -> DataFrame:
    """Append ``Zone`` and ``Borough`` of the zone whose LocationID equals ``key``.

    A left join: rows whose id has no zone, or is NULL, keep NULL names.
    Zone ids are unique in the lookup, so no row is repeated.  Spark broadcasts
    the lookup while it is under the session's broadcast threshold.
    """
    lookup = zones.select(
        F.col("LocationID").alias("__zone_id"),
        F.col("Zone"),
        F.col("Borough"),
    )
    joined = df.join(lookup, df[key] == lookup["__zone_id"], "left")
    return joined.select(*[df[f"`{c}`"] for c in df.columns], lookup["Zone"], lookup["Borough"])
