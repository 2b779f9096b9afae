"""How long trips take, learned from one month and applied to the trips of another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.trip_features import PICKUP, is_weekend
from faremill.sources.storage import ensure_checkpoint_dir

#: What an estimate may look at: all of it is known when a trip starts.
KNOWN_AT_START = (PICKUP, "PULocationID", "DOLocationID", "trip_distance")
#: Trips of a group that count as much as the assumption that the group is like all others.
PRIOR_TRIPS = 20.0
#: Estimate in minutes where no trip at all has been seen.
NOTHING_KNOWN = 10.0

#: What makes trips of one length take longer or shorter, in the order it is learned.
INFLUENCES = (("tenth",), ("weekend", "hour"), ("PULocationID",), ("DOLocationID",), ("PULocationID", "DOLocationID"))


def described(trips: DataFrame) -> DataFrame:
    return trips.withColumns({"mile": F.round("trip_distance"), "tenth": F.round("trip_distance", 1), "weekend": is_weekend(), "hour": F.hour(PICKUP)})


def with_estimates(known: DataFrame, asked: DataFrame, influences: tuple[tuple[str, ...], ...] = INFLUENCES) -> DataFrame:
    """Add ``estimates`` to the described trips ``asked``: first by distance alone, then with one influence more each.

    The first is the median duration of the known trips of the same whole
    mile.  Each influence multiplies it by the median of what known trips of
    its group took relative to the estimate so far, drawn towards 1 where
    the group has few trips.  Groups are tenths of miles, hours, zones and
    pairs of zones, so what is learned stays small however many trips there
    are.
    """
    overall = known.agg(F.median("trip_duration_min")).scalar()
    miles = known.groupBy("mile").agg(F.median("trip_duration_min").alias("typical"))
    first = lambda trips: trips.join(miles, "mile", "left").withColumn(
        "estimates", F.array(F.coalesce("typical", overall, F.lit(NOTHING_KNOWN)))
    ).drop("typical")
    known, asked = first(known), first(asked)
    for group in influences:
        latest = F.element_at("estimates", -1)
        ratio = F.percentile_approx(F.col("trip_duration_min") / latest, 0.5, 1000)
        trust = F.count("*") / (F.count("*") + PRIOR_TRIPS)
        factors = known.groupBy(*group).agg(F.pow(ratio, trust).alias("factor"))
        factors = factors.select(*[F.col(c).alias(f"_{c}") for c in group], "factor")

        def adjusted(trips: DataFrame, factors: DataFrame = factors, group: tuple[str, ...] = group, latest: Column = latest) -> DataFrame:
            same = [trips[c].eqNullSafe(factors[f"_{c}"]) for c in group]
            longer = F.array_append("estimates", latest * F.coalesce("factor", F.lit(1.0)))
            return trips.join(factors, same, "left").withColumn("estimates", longer).select(*trips.columns)

        known, asked = adjusted(known), adjusted(asked)
    return asked


def trip_duration_estimate(past: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``estimated_min`` to the clean ``trips``, learned from the clean trips of ``past`` only.

    An estimate depends on the pickup time, the two zones and the distance;
    missing zones count as a zone of their own.  How many influences to use
    is decided by estimating the last quarter of the past days from the ones
    before.
    """
    ensure_checkpoint_dir(past.sparkSession)
    columns = [*KNOWN_AT_START, "trip_duration_min"]
    past = described(past.select(*columns, "pickup_date")).checkpoint()
    span = past.agg(F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last"))
    split = span.select(F.date_sub("last", F.floor(F.datediff("last", "first") / 4).cast("int"))).first()[0]
    rehearsed = with_estimates(past.where(F.col("pickup_date") < F.lit(split)), past.where(F.col("pickup_date") >= F.lit(split)))
    off = [F.sum(F.abs(F.col("trip_duration_min") - F.col("estimates")[i])) for i in range(len(INFLUENCES) + 1)]
    errors = rehearsed.agg(*off).first()
    best = min(range(len(errors)), key=lambda i: errors[i] or 0.0)
    estimated = with_estimates(past, described(trips.select(*columns)), INFLUENCES[:best])
    return estimated.select(*columns, F.element_at("estimates", -1).alias("estimated_min"))
