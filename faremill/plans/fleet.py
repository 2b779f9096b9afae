"""Planning the fleet: where cabs gather, how many are busy, how long they wait, and what demand to expect.

Trips are counted before anything else happens to them: per zone and hour,
per borough and minute, or per zone and instant.  What follows then works on
tables whose size depends on the map and the calendar, however many trips
there are and however many of them share a zone.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.config import DEFAULT_CONFIG, CleaningConfig
from faremill.functions.trip_features import DROPOFF, PICKUP, duration_minutes, weekday_index
from faremill.operators.cleaning import CLEAN_TRIPS_CTES, clean_trips_ctes, month_bounds
from faremill.operators.relational import join_zone_names, non_null_keys, trips
from faremill.plans.marts import ZONE_NAMES_CTE
from faremill.sources.storage import ensure_checkpoint_dir

#: Days of prior evidence that a zone's own weekday and hour is weighed against; the month decides between them.
PRIOR_DAYS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 64.0)


def each_date(first: dt.date, last: dt.date) -> Column:
    """One row per date, both ends included."""
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def trip_ends(clean: DataFrame, **columns: tuple[str, Column]) -> DataFrame:
    """Two rows per trip, (LocationID, pickups, dropoffs, ...), one for each end with a zone; read in one pass.

    Each further column is given for the pickup and for the drop-off.
    """
    end = lambda zone, i: F.struct(
        F.col(zone).alias("LocationID"), F.lit(1 - i).alias("pickups"), F.lit(i).alias("dropoffs"),
        *[F.col(ends[i]).alias(name) if isinstance(ends[i], str) else ends[i].alias(name) for name, ends in columns.items()],
    )
    both = clean.select(F.explode(F.array(end("PULocationID", 0), end("DOLocationID", 1))).alias("end")).select("end.*")
    return non_null_keys(both, "LocationID")


def zone_fleet_balance(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Drop-offs against pickups per zone and hour of day; a negative surplus is where cabs run short.

    A drop-off counts in its own hour, also after the month's end.  An end
    without a zone is left out, the trip's other end is not.
    """
    ends = trip_ends(clean, hour=(F.hour(PICKUP), F.hour(DROPOFF)))
    counted = ends.groupBy("LocationID", "hour").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    return join_zone_names(counted, zones, "LocationID").select(
        "LocationID", "hour", "Zone", "Borough", "pickups", "dropoffs", (F.col("dropoffs") - F.col("pickups")).alias("surplus")
    )


def trips_under_way(clean: DataFrame, zones: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Occupied cabs per pickup borough at each minute of the month, quiet minutes included.

    A trip adds one at the first full minute from its pickup on and takes it
    back at the first from its drop-off on; running sums of these changes
    give the trips under way, so no trip is spread over its minutes.  Trips
    without a borough form one group, whose Borough is NULL.
    """
    start, _ = month_bounds(config)
    minutes = calendar.monthrange(config.year, config.month)[1] * 1440
    minute = lambda at: F.ceil(duration_minutes(start, F.col(at)))
    change = lambda at, by: F.struct(minute(at).alias("minute"), F.lit(by).alias("change"))
    named = join_zone_names(clean.select("PULocationID", PICKUP, DROPOFF), zones)
    changes = named.select("Borough", F.explode(F.array(change(PICKUP, 1), change(DROPOFF, -1))).alias("c")).select("Borough", "c.*")
    changes = changes.groupBy("Borough", "minute").agg(F.sum("change").alias("change"))
    ensure_checkpoint_dir(clean.sparkSession)
    changes = changes.checkpoint()
    quiet = changes.select("Borough").distinct().select(
        "Borough", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(minutes - 1).cast("long"))).alias("minute"), F.lit(0).cast("long").alias("change")
    )
    so_far = Window.partitionBy("Borough").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = changes.where(F.col("minute") < minutes).unionAll(quiet).groupBy("Borough", "minute").agg(F.sum("change").alias("change"))
    return every.select(
        "Borough", (start + F.make_dt_interval(mins=F.col("minute").cast("int"))).alias("minute"), F.sum("change").over(so_far).alias("trips_under_way")
    )


def idle_gaps(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean minutes from a drop-off to the zone's next pickup, per zone and hour of the drop-off.

    A pickup at the same instant is a gap of 0; several drop-offs may wait for
    the same pickup; drop-offs that no pickup follows have no gap.

    Ends are counted per zone and instant, then looked through backwards hour
    by hour, so a busy zone spreads over as many tasks as it has hours; what
    an hour does not hold comes from the first pickup of the hours after it.
    """
    ends = trip_ends(clean, at=(PICKUP, DROPOFF))
    instants = ends.groupBy("LocationID", "at").agg(F.max(F.when(F.col("pickups") > 0, F.col("at"))).alias("pickup"), F.sum("dropoffs").alias("dropoffs"))
    ensure_checkpoint_dir(clean.sparkSession)
    instants = instants.withColumns({"date": F.to_date("at"), "hour": F.hour("at")}).checkpoint()
    hour = ["LocationID", "date", "hour"]
    later = Window.partitionBy("LocationID").orderBy(F.desc("date"), F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    carried = instants.groupBy(*hour).agg(F.min("pickup").alias("first")).select(*hour, F.min("first").over(later).alias("after"))
    backwards = Window.partitionBy(*hour).orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    followed = instants.withColumn("within", F.min("pickup").over(backwards)).join(carried, hour)
    gap = duration_minutes(F.col("at"), F.coalesce("within", "after"))
    waits = followed.where("dropoffs > 0").groupBy("LocationID", "hour").agg(
        F.sum("dropoffs").alias("dropoffs"),
        F.coalesce(F.sum(F.when(gap.isNotNull(), F.col("dropoffs"))), F.lit(0)).alias("followed"),
        F.sum(gap * F.col("dropoffs")).alias("waited"),
    )
    return join_zone_names(waits, zones, "LocationID").select(
        "LocationID", "hour", "Zone", "Borough", "dropoffs", "followed", (F.col("waited") / F.nullif(F.col("followed"), F.lit(0))).alias("avg_gap_min")
    )


def expected_demand(counts: DataFrame, first: dt.date, last: dt.date, wanted: DataFrame, prior_days: tuple[float, ...]) -> DataFrame:
    """Add ``expected``, trips per prior weight, to the wanted (PULocationID, pickup_date, pickup_hour).

    Learned from ``counts`` between two dates.  The prior of a zone's weekday
    and hour is the zone's mean hour times what the whole city does at that
    weekday and hour; the zone's own trips then move it as far as their days
    outweigh the prior's.
    """
    known = counts.where(F.col("pickup_date").between(F.lit(first), F.lit(last))).withColumn("weekday", weekday_index("pickup_date"))
    length = (last - first).days + 1
    seen = F.array(*[F.lit(sum((first + dt.timedelta(i)).isoweekday() == w for i in range(length))) for w in range(1, 8)])
    slot = ["weekday", "pickup_hour"]
    city = known.groupBy(*slot).agg(F.sum("trips").alias("city_trips"))
    everything = known.agg(F.sum("trips")).scalar()
    zone = known.groupBy("PULocationID").agg((F.sum("trips") / F.lit(24.0 * length)).alias("mean"))
    own = known.groupBy("PULocationID", *slot).agg(F.sum("trips").alias("own_trips"))
    asked = wanted.withColumn("weekday", weekday_index("pickup_date")).withColumn("days", F.element_at(seen, F.col("weekday")))
    joined = asked.join(zone, "PULocationID", "left").join(city, slot, "left").join(own, ["PULocationID", *slot], "left")
    rhythm = F.coalesce("city_trips", F.lit(0)) * 24.0 * length / (F.nullif(F.col("days"), F.lit(0)) * everything)
    prior = F.coalesce("mean", F.lit(0.0)) * F.coalesce(rhythm, F.lit(1.0))
    expected = [(F.coalesce("own_trips", F.lit(0)) + prior * k) / (F.col("days") + k) for k in prior_days]
    return joined.select(*wanted.columns, F.array(*expected).alias("expected"))


def zone_demand_forecast(clean: DataFrame, config: CleaningConfig = DEFAULT_CONFIG, days: int = 7) -> DataFrame:
    """Expected pickups per zone and hour of the month's last days, beside those that came.

    Learned from the days before only, for the zones seen there.  How much a
    zone's own weekday and hour counts against the city's rhythm is chosen by
    forecasting the last of these days from the ones before them.
    """
    end = dt.date(config.year, config.month, calendar.monthrange(config.year, config.month)[1])
    split = end - dt.timedelta(days)
    start, middle = end.replace(day=1), split - dt.timedelta(days)
    ensure_checkpoint_dir(clean.sparkSession)
    counts = non_null_keys(clean, "PULocationID").groupBy("PULocationID", "pickup_date", "pickup_hour").agg(trips()).checkpoint()

    def grid(until: dt.date) -> DataFrame:
        """Every hour of the days after a date, with its trips, for all zones seen up to it."""
        seen = counts.where(F.col("pickup_date") <= F.lit(until)).select("PULocationID").distinct()
        dates = seen.select("PULocationID", each_date(until + dt.timedelta(1), until + dt.timedelta(days)).alias("pickup_date"))
        hours = dates.select("PULocationID", "pickup_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))
        return hours.join(counts, hours.columns, "left").fillna(0, ["trips"])

    rehearsal = expected_demand(counts, start, middle, grid(middle), PRIOR_DAYS)
    errors = rehearsal.agg(*[F.sum((F.col("trips") - F.col("expected")[i]) ** 2) for i in range(len(PRIOR_DAYS))]).first()
    best = min(range(len(PRIOR_DAYS)), key=lambda i: errors[i] or 0.0)
    forecast = expected_demand(counts, start, split, grid(split), (PRIOR_DAYS[best],))
    return forecast.withColumn("forecast", F.col("expected")[0]).drop("expected")


def demand_anomalies(clean: DataFrame, zones: DataFrame, first: dt.date, last: dt.date, weeks: int = 4, factor: float = 4.0) -> DataFrame:
    """Zones and dates with far more or fewer pickups than on the same weekday of the weeks before.

    ``usual`` is the median of those weeks and ``spread`` the median distance
    from it.  A date is 'high' or 'low' when it is off by more than ``factor``
    times the greatest of the spread, the square root of ``usual`` and 1.
    """
    counts = non_null_keys(clean, "PULocationID").groupBy("PULocationID", "pickup_date").agg(trips())
    ensure_checkpoint_dir(clean.sparkSession)
    counts = counts.checkpoint()
    dates = counts.select("PULocationID").distinct().select("PULocationID", each_date(first - dt.timedelta(7 * weeks), last).alias("pickup_date"))
    filled = dates.join(counts, ["PULocationID", "pickup_date"], "left").fillna(0, ["trips"])
    by_date = Window.partitionBy("PULocationID").orderBy("pickup_date")
    history = F.array(*[F.lag("trips", 7 * week).over(by_date) for week in range(1, weeks + 1)])

    def median(values: Column) -> Column:
        ordered = F.array_sort(values)
        return (ordered[(weeks - 1) // 2] + ordered[weeks // 2]) / 2.0

    rows = filled.withColumn("history", history).where(F.col("pickup_date") >= F.lit(first)).withColumn("usual", median(F.col("history")))
    rows = rows.withColumn("spread", median(F.transform("history", lambda n: F.abs(n - F.col("usual")))))
    limit = factor * F.greatest(F.col("spread"), F.sqrt("usual"), F.lit(1.0))
    off = F.col("trips") - F.col("usual")
    return join_zone_names(rows.withColumn("anomaly", F.when(off > limit, "high").when(-off > limit, "low")), zones).select(
        "PULocationID", "pickup_date", "Zone", "Borough", "trips", "usual", "spread", "anomaly"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used to test the Spark plans
# ---------------------------------------------------------------------------

ZONE_FLEET_BALANCE_SQL = f"""WITH {CLEAN_TRIPS_CTES},
{ZONE_NAMES_CTE},
ends AS (
  SELECT PULocationID AS LocationID, hour(tpep_pickup_datetime) AS hour, 1 AS p, 0 AS d FROM clean
  UNION ALL SELECT DOLocationID, hour(tpep_dropoff_datetime), 0, 1 FROM clean
)
SELECT e.LocationID, e.hour, any_value(z.Zone) AS Zone, any_value(z.Borough) AS Borough,
  sum(p) AS pickups, sum(d) AS dropoffs, sum(d) - sum(p) AS surplus
FROM ends e LEFT JOIN zones z USING (LocationID) WHERE e.LocationID IS NOT NULL GROUP BY ALL"""

TRIPS_UNDER_WAY_SQL = f"""WITH {CLEAN_TRIPS_CTES},
{ZONE_NAMES_CTE},
named AS (
  SELECT z.Borough, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d
  FROM clean c LEFT JOIN zones z ON z.LocationID = c.PULocationID
),
busy AS (
  SELECT Borough, unnest(generate_series(date_trunc('minute', p), d, INTERVAL 1 MINUTE)) AS minute, p, d FROM named
),
counted AS (SELECT Borough, minute, count(*) AS n FROM busy WHERE minute >= p AND minute < d GROUP BY ALL),
minutes AS (
  SELECT Borough, unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-31 23:59:00', INTERVAL 1 MINUTE)) AS minute
  FROM (SELECT DISTINCT Borough FROM named)
)
SELECT m.Borough, m.minute, coalesce(n, 0) AS trips_under_way
FROM minutes m LEFT JOIN counted c ON m.minute = c.minute AND m.Borough IS NOT DISTINCT FROM c.Borough"""

IDLE_GAPS_SQL = f"""WITH {CLEAN_TRIPS_CTES},
{ZONE_NAMES_CTE},
drops AS (SELECT DOLocationID AS LocationID, tpep_dropoff_datetime AS t FROM clean WHERE DOLocationID IS NOT NULL),
picks AS (SELECT DISTINCT PULocationID AS LocationID, tpep_pickup_datetime AS t FROM clean),
gaps AS (
  SELECT d.LocationID, hour(d.t) AS hour, (epoch_us(p.t) - epoch_us(d.t)) / 60e6 AS gap
  FROM drops d ASOF LEFT JOIN picks p ON p.LocationID = d.LocationID AND p.t >= d.t
)
SELECT g.LocationID, g.hour, any_value(z.Zone) AS Zone, any_value(z.Borough) AS Borough,
  count(*) AS dropoffs, count(gap) AS followed, avg(gap) AS avg_gap_min
FROM gaps g LEFT JOIN zones z USING (LocationID) GROUP BY ALL"""

_FEBRUARY_CTES = clean_trips_ctes("trip_records_february", "f_").replace("2025-02-01", "2025-03-01").replace("2025-01-01", "2025-02-01")

DEMAND_ANOMALIES_SQL = f"""WITH {CLEAN_TRIPS_CTES},
{_FEBRUARY_CTES},
{ZONE_NAMES_CTE},
both_months AS (SELECT PULocationID, pickup_date FROM clean UNION ALL SELECT PULocationID, pickup_date FROM f_clean),
counts AS (SELECT PULocationID, pickup_date, count(*) AS n FROM both_months WHERE PULocationID IS NOT NULL GROUP BY ALL),
days AS (
  SELECT PULocationID, unnest(generate_series(DATE '2025-01-01', DATE '2025-02-28', INTERVAL 1 DAY))::DATE AS pickup_date
  FROM (SELECT DISTINCT PULocationID FROM counts)
),
filled AS (SELECT d.*, coalesce(n, 0) AS trips FROM days d LEFT JOIN counts USING (PULocationID, pickup_date)),
past AS (
  SELECT a.PULocationID, a.pickup_date, a.trips, list(b.trips) AS history, median(b.trips) AS usual
  FROM filled a JOIN filled b ON a.PULocationID = b.PULocationID AND a.pickup_date - b.pickup_date IN (7, 14, 21, 28)
  WHERE a.pickup_date >= DATE '2025-01-29' GROUP BY ALL
),
spreads AS (SELECT *, list_median(list_transform(history, lambda n: abs(n - usual))) AS spread FROM past)
SELECT s.PULocationID, pickup_date, z.Zone, z.Borough, trips, usual, spread,
  CASE WHEN trips - usual > 4 * greatest(spread, sqrt(usual), 1) THEN 'high'
    WHEN usual - trips > 4 * greatest(spread, sqrt(usual), 1) THEN 'low' END AS anomaly
FROM spreads s LEFT JOIN zones z ON z.LocationID = s.PULocationID"""
