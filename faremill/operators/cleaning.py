"""Cleaning of raw trip records: impute, derive, validate, deduplicate, check.

The steps are plain DataFrame transformations that run in this order:

1. ``impute_missing``: fill missing passenger counts with the median of the
   whole unfiltered input, missing rate codes with 99, missing store flags
   with ``Unknown`` and missing fees with 0.  The median deliberately sees
   invalid and repeated rows, so this step always comes first.
2. ``derive_features``: append the thirteen derived fields.
3. ``filter_valid``: keep rows that pass all five validity rules; a NULL
   operand fails a rule.
4. ``dedup_exact``: keep one row of each set of rows equal in every column,
   NULL equal to NULL.
5. ``quality_check_report`` / ``assert_quality``: the clean table must
   satisfy the four quality rules, or the job stops before writing.

``clean_trips`` chains steps 1 to 4.  It deduplicates on the raw columns
before deriving: the derived fields are functions of the raw ones, so rows
equal in their raw columns are equal in all columns, and the shuffle moves
twenty columns instead of thirty-three.  The rule audit
(``cleaning_funnel``), null audit and duplicate report are single-pass
aggregates over the same expressions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faremill.config import (
    DEFAULT_CONFIG,
    FEE_COLUMNS,
    MISSING_RATECODE,
    MISSING_STORE_FLAG,
    CleaningConfig,
)
from faremill.functions.rounding import round_half_even
from faremill.functions.trip_features import PICKUP, derived_columns, duration_minutes
from faremill.schema import DERIVED_COLUMNS


class QualityCheckError(RuntimeError):
    """Raised when clean trip rows violate a quality rule."""


# ---------------------------------------------------------------------------
# Missing values
# ---------------------------------------------------------------------------


def passenger_median(raw: DataFrame) -> float | None:
    """Exact median of the non-NULL passenger counts of the whole input.

    An even count takes the mean of the two middle values.  Spark's exact
    percentile keeps one counter per distinct value, and passenger counts
    have few distinct values, so the partial aggregates stay tiny at any
    row count.  Returns None when no passenger count is present.
    """
    return raw.agg(F.median("passenger_count").alias("m")).first()["m"]


def median_subquery(raw: DataFrame) -> Column:
    """The passenger median of ``raw`` as a scalar subquery, computed when the plan runs."""
    return raw.agg(F.median("passenger_count")).scalar()


def imputed_columns(columns: list[str], median: float | Column | None) -> list[Column]:
    """Expressions that fill the missing values of the raw trip columns.

    ``median`` is the passenger count to fill in: a number, a scalar
    column (such as ``median_subquery``), or None to leave missing counts
    missing.
    """
    fills: dict[str, Column] = {
        "RatecodeID": F.coalesce(F.col("RatecodeID"), F.lit(MISSING_RATECODE)),
        "store_and_fwd_flag": F.coalesce(F.col("store_and_fwd_flag"), F.lit(MISSING_STORE_FLAG)),
    }
    if isinstance(median, Column):
        fills["passenger_count"] = F.coalesce(F.col("passenger_count"), median.cast(T.DoubleType()))
    elif median is not None:
        fills["passenger_count"] = F.coalesce(
            F.col("passenger_count"), F.lit(float(median)).cast(T.DoubleType())
        )
    for fee in FEE_COLUMNS:
        fills[fee] = F.coalesce(F.col(fee), F.lit(0.0))
    return [fills[c].alias(c) if c in fills else F.col(f"`{c}`") for c in columns]


def impute_missing(raw: DataFrame, median: float | Column | None = None) -> DataFrame:
    """Fill missing passenger counts, rate codes, store flags and fees.

    ``median`` defaults to the passenger median of ``raw`` itself, as a
    scalar subquery of the same plan.  Every other value, invalid ones
    included, is left as it is, and ``total_amount`` is not recomputed.
    """
    if median is None:
        median = median_subquery(raw)
    return raw.select(*imputed_columns(raw.columns, median))


def null_audit(raw: DataFrame, median: float | Column | None = None) -> DataFrame:
    """NULL cells of the whole table before and after ``impute_missing``.

    One aggregate pass counts both, over every column and every row.
    """
    if median is None:
        median = median_subquery(raw)
    after = imputed_columns(raw.columns, median)
    before_terms = [F.count_if(F.col(f"`{c}`").isNull()) for c in raw.columns]
    after_terms = [F.count_if(e.isNull()) for e in after]
    return raw.agg(
        sum(before_terms[1:], before_terms[0]).cast(T.LongType()).alias("nulls_before"),
        sum(after_terms[1:], after_terms[0]).cast(T.LongType()).alias("nulls_after"),
    )


# ---------------------------------------------------------------------------
# Derived fields
# ---------------------------------------------------------------------------


def derive_features(trips: DataFrame) -> DataFrame:
    """Append the thirteen derived trip fields to imputed raw trips."""
    return trips.select("*", *derived_columns())


# ---------------------------------------------------------------------------
# Validity rules
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Rule:
    step: int
    name: str
    condition: Column


def month_bounds(config: CleaningConfig) -> tuple[Column, Column]:
    """First instant of the configured month and of the next one, as zoneless literals."""
    start = dt.datetime(config.year, config.month, 1)
    nxt = dt.datetime(config.year + (config.month == 12), config.month % 12 + 1, 1)
    return _ntz_literal(start), _ntz_literal(nxt)


def _ntz_literal(moment: dt.datetime) -> Column:
    return F.to_timestamp_ntz(F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")))


def validity_rules(
    config: CleaningConfig = DEFAULT_CONFIG, duration: Column | None = None
) -> list[Rule]:
    """The five validity rules in the order they are applied and audited.

    ``duration`` is the trip duration in minutes; it defaults to the derived
    ``trip_duration_min`` column.  Each condition is NULL when an operand is
    NULL, which a filter treats as failing.
    """
    start, nxt = month_bounds(config)
    pickup = F.col(PICKUP)
    d = F.col("trip_duration_min") if duration is None else duration
    distance = F.col("trip_distance")
    return [
        Rule(1, "month", (pickup >= start) & (pickup < nxt)),
        Rule(2, "duration", (d > F.lit(0)) & (d <= F.lit(float(config.max_duration_min)))),
        Rule(3, "distance", (distance > F.lit(0)) & (distance <= F.lit(float(config.max_distance_miles)))),
        Rule(4, "amounts", (F.col("fare_amount") > F.lit(0)) & (F.col("total_amount") > F.lit(0))),
        Rule(5, "passengers", F.col("passenger_count").between(1, config.max_passengers)),
    ]


def passes_all(rules: list[Rule]) -> Column:
    """Conjunction of the rules, for a filter.

    Left as a plain AND (a filter drops NULL as it drops false), so that
    Catalyst can split it and push the pickup-time range into the scan.
    """
    cond = rules[0].condition
    for rule in rules[1:]:
        cond = cond & rule.condition
    return cond


def filter_valid(derived: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of derived trips that pass all five validity rules."""
    return derived.filter(passes_all(validity_rules(config)))


def first_failed_step(rules: list[Rule]) -> Column:
    """Step of the first rule a row fails, or 0 when it passes them all."""
    expr = None
    for rule in rules:
        failed = ~F.coalesce(rule.condition, F.lit(False))
        expr = F.when(failed, F.lit(rule.step)) if expr is None else expr.when(failed, F.lit(rule.step))
    return expr.otherwise(F.lit(0))


def funnel_counts(config: CleaningConfig = DEFAULT_CONFIG) -> list[Column]:
    """Aggregate columns ``n`` and ``removed_1`` .. ``removed_5`` over derived trips."""
    rules = validity_rules(config)
    failed = first_failed_step(rules)
    return [
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(failed == F.lit(r.step)).alias(f"removed_{r.step}") for r in rules],
    ]


def funnel_from_counts(counts: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """The five funnel rows from a one-row frame holding ``funnel_counts``."""
    structs = []
    rows_in = F.col("n")
    for rule in validity_rules(config):
        removed = F.col(f"removed_{rule.step}")
        rows_out = rows_in - removed
        pct = F.when(
            F.col("n") > 0,
            round_half_even(rows_out.cast("double") * F.lit(100.0) / F.col("n").cast("double"), 1),
        )
        structs.append(
            F.struct(
                F.lit(rule.step).alias("step"),
                F.lit(rule.name).alias("rule"),
                rows_in.cast(T.LongType()).alias("rows_in"),
                removed.cast(T.LongType()).alias("rows_removed"),
                rows_out.cast(T.LongType()).alias("rows_out"),
                pct.cast(T.DoubleType()).alias("pct_retained"),
            )
        )
        rows_in = rows_out
    return counts.select(F.inline(F.array(*structs)))


def cleaning_funnel(derived: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows each validity rule removes, each row charged to the first rule it fails.

    Output: ``step, rule, rows_in, rows_removed, rows_out, pct_retained``,
    one row per rule, where ``pct_retained`` is the share of all input rows
    still present after the step, to one decimal (NULL for empty input).
    Computed in one aggregate pass; repeated rows count each time.
    """
    return funnel_from_counts(derived.agg(*funnel_counts(config)), config)


def cleaning_audit(
    raw: DataFrame, median: float | Column | None, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row with the null audit and the funnel counts, from a single pass over raw trips.

    Columns: ``nulls_before, nulls_after, n, removed_1`` .. ``removed_5``.
    The raw values are carried next to their filled versions so that both
    NULL counts and the rules (which see filled values) come from one scan.
    """
    originals = [F.col(f"`{c}`").alias(f"__raw_{i}") for i, c in enumerate(raw.columns)]
    wide = derive_features(raw.select(*imputed_columns(raw.columns, median), *originals))
    before = [F.count_if(F.col(f"__raw_{i}").isNull()) for i in range(len(raw.columns))]
    after = [F.count_if(F.col(f"`{c}`").isNull()) for c in raw.columns]
    return wide.agg(
        sum(before[1:], before[0]).cast(T.LongType()).alias("nulls_before"),
        sum(after[1:], after[0]).cast(T.LongType()).alias("nulls_after"),
        *funnel_counts(config),
    )


# ---------------------------------------------------------------------------
# Deduplication
# ---------------------------------------------------------------------------


def dedup_exact(trips: DataFrame) -> DataFrame:
    """One row of each set of rows equal in every column, NULL equal to NULL.

    A grouping on all columns: map-side partial aggregation collapses the
    copies within each input partition before the shuffle, so a single row
    repeated a huge number of times costs one shuffled row per map task.
    """
    return trips.dropDuplicates()


def duplicate_report(valid: DataFrame) -> DataFrame:
    """``rows_in, rows_removed, rows_out`` of exact deduplication of ``valid``."""
    groups = valid.groupBy(*[F.col(f"`{c}`") for c in valid.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast(T.LongType()).alias("rows_in"),
        F.count(F.lit(1)).cast(T.LongType()).alias("distinct_rows"),
    ).select(
        "rows_in",
        (F.col("rows_in") - F.col("distinct_rows")).alias("rows_removed"),
        F.col("distinct_rows").alias("rows_out"),
    )


# ---------------------------------------------------------------------------
# Quality checks
# ---------------------------------------------------------------------------


def quality_rules(config: CleaningConfig = DEFAULT_CONFIG) -> list[tuple[str, Column]]:
    """The four rules every clean trip row must satisfy."""
    return [
        ("duration_positive", F.col("trip_duration_min") > F.lit(0)),
        ("distance_positive", F.col("trip_distance") > F.lit(0)),
        ("total_positive", F.col("total_amount") > F.lit(0)),
        ("passengers_in_range", F.col("passenger_count").between(1, config.max_passengers)),
    ]


def quality_counts(trips: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: ``rows`` and the violations ``v0`` .. ``v3`` of the quality rules, in one pass."""
    checks = quality_rules(config)
    return trips.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~F.coalesce(cond, F.lit(False))).alias(f"v{i}") for i, (_, cond) in enumerate(checks)],
    )


def _quality_rows(counts: DataFrame, config: CleaningConfig) -> DataFrame:
    structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(f"v{i}").cast(T.LongType()).alias("violations"),
            (F.col(f"v{i}") == F.lit(0)).alias("passed"),
        )
        for i, (name, _) in enumerate(quality_rules(config))
    ]
    return counts.select(F.inline(F.array(*structs)))


def quality_check_report(trips: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """``check_name, violations, passed`` for each quality rule, in one pass.

    A NULL operand counts as a violation; an empty input passes.
    """
    return _quality_rows(quality_counts(trips, config), config)


def assert_quality(trips: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> tuple[list, int]:
    """Run the quality checks and raise ``QualityCheckError`` if any fails.

    Returns the four report rows and the number of rows checked, both from
    the same aggregate pass.
    """
    counts = quality_counts(trips, config).first()
    checks = quality_rules(config)
    rows = [(name, counts[f"v{i}"], counts[f"v{i}"] == 0) for i, (name, _) in enumerate(checks)]
    failed = [(name, violations) for name, violations, passed in rows if not passed]
    if failed:
        raise QualityCheckError(f"quality checks failed: {failed}")
    return rows, counts["rows"]


# ---------------------------------------------------------------------------
# The whole chain
# ---------------------------------------------------------------------------


def derive_trip_features(raw: DataFrame, median: float | Column | None = None) -> DataFrame:
    """Imputed raw trips with the derived fields, invalid rows included."""
    return derive_features(impute_missing(raw, median))


def valid_records(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG, median: float | Column | None = None) -> DataFrame:
    """Imputed raw trips that pass every validity rule, repeats kept, without derived fields."""
    return impute_missing(raw, median).filter(passes_all(validity_rules(config, duration=duration_minutes())))


def clean_trips(
    raw: DataFrame,
    config: CleaningConfig = DEFAULT_CONFIG,
    median: float | Column | None = None,
) -> DataFrame:
    """Clean trips: impute, validate, deduplicate, then derive.

    The output holds the raw columns then the derived ones, one row per
    distinct valid row.  ``median`` is the passenger median to impute with;
    by default that of ``raw``.
    """
    return derive_features(dedup_exact(valid_records(raw, config, median)))


def valid_trips(
    raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG, median: float | Column | None = None
) -> DataFrame:
    """Derived trips that pass every validity rule, repeats kept."""
    return filter_valid(derive_trip_features(raw, median), config)


__all__ = [
    "DERIVED_COLUMNS",
    "QualityCheckError",
    "Rule",
    "assert_quality",
    "clean_trips",
    "cleaning_audit",
    "cleaning_funnel",
    "dedup_exact",
    "derive_features",
    "derive_trip_features",
    "duplicate_report",
    "filter_valid",
    "impute_missing",
    "median_subquery",
    "null_audit",
    "passenger_median",
    "quality_check_report",
    "validity_rules",
    "valid_records",
    "valid_trips",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaning chain, used to test the Spark plans
# ---------------------------------------------------------------------------

_RAW_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
)
_DOUBLE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
)


def clean_trips_ctes(table: str = "trip_records", prefix: str = "") -> str:
    """DuckDB common table expressions from a raw trip table to its clean rows.

    Defines ``{prefix}raw`` (NaN as NULL, tested on the text form because
    DuckDB's statistics propagation folds ``isnan`` on Parquet columns to
    false), ``{prefix}imputed``,
    ``{prefix}derived`` (all 33 columns), ``{prefix}valid`` and
    ``{prefix}clean``, for January 2025 and the default limits.
    """
    p = prefix
    raw_cols = ",\n    ".join(
        f"CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END AS {c}"
        if c in _DOUBLE_COLUMNS
        else c
        for c in _RAW_COLUMNS
    )
    fills = {
        "passenger_count": f"coalesce(passenger_count, (SELECT median(passenger_count) FROM {p}raw))",
        "RatecodeID": "coalesce(RatecodeID, CAST(99 AS DOUBLE))",
        "store_and_fwd_flag": "coalesce(store_and_fwd_flag, 'Unknown')",
        "congestion_surcharge": "coalesce(congestion_surcharge, CAST(0 AS DOUBLE))",
        "Airport_fee": "coalesce(Airport_fee, CAST(0 AS DOUBLE))",
    }
    imputed_cols = ",\n    ".join(f"{fills[c]} AS {c}" if c in fills else c for c in _RAW_COLUMNS)
    plain = ", ".join(_RAW_COLUMNS)
    return f"""
{p}raw AS (
  SELECT
    {raw_cols}
  FROM {table}
),
{p}imputed AS (
  SELECT
    {imputed_cols}
  FROM {p}raw
),
{p}timed AS (
  SELECT *,
    CAST(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE)
      / CAST(1000000 AS DOUBLE) / CAST(60 AS DOUBLE) AS trip_duration_min,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
  FROM {p}imputed
),
{p}derived AS (
  SELECT {plain},
    trip_duration_min,
    pickup_hour,
    dayname(tpep_pickup_datetime) AS pickup_day_of_week,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
    coalesce(isodow(tpep_pickup_datetime) >= 6, false) AS is_weekend,
    CASE WHEN pickup_hour BETWEEN 5 AND 11 THEN 'Morning'
         WHEN pickup_hour BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN pickup_hour BETWEEN 17 AND 20 THEN 'Evening'
         ELSE 'Night' END AS time_period,
    CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile,
    CASE WHEN trip_duration_min > 0 THEN fare_amount / trip_duration_min END AS fare_per_minute,
    CASE WHEN trip_distance > 0 THEN trip_duration_min / trip_distance END AS duration_per_mile,
    CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END AS tip_rate,
    CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
         WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
         ELSE 'Unknown/Null' END AS ratecode_label,
    CASE payment_type WHEN 0 THEN 'Flex Fare' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
         WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided trip'
         ELSE 'Unknown' END AS payment_type_label
  FROM {p}timed
),
{p}valid AS (
  SELECT * FROM {p}derived
  WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
    AND trip_duration_min > 0 AND trip_duration_min <= 180
    AND trip_distance > 0 AND trip_distance <= 100
    AND fare_amount > 0 AND total_amount > 0
    AND passenger_count BETWEEN 1 AND 6
),
{p}clean AS (
  SELECT DISTINCT * FROM {p}valid
)"""


CLEAN_TRIPS_CTES = clean_trips_ctes()

IMPUTE_MISSING_SQL = f"WITH {CLEAN_TRIPS_CTES}\nSELECT * FROM imputed"

NULL_AUDIT_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT
  (SELECT {' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in _RAW_COLUMNS)} FROM raw) AS nulls_before,
  (SELECT {' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in _RAW_COLUMNS)} FROM imputed) AS nulls_after"""

DERIVE_TRIP_FEATURES_SQL = f"WITH {CLEAN_TRIPS_CTES}\nSELECT * FROM derived"

CLEANING_FUNNEL_SQL = f"""WITH {CLEAN_TRIPS_CTES},
charged AS (
  SELECT CASE
    WHEN NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
                      AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00', false) THEN 1
    WHEN NOT coalesce(trip_duration_min > 0 AND trip_duration_min <= 180, false) THEN 2
    WHEN NOT coalesce(trip_distance > 0 AND trip_distance <= 100, false) THEN 3
    WHEN NOT coalesce(fare_amount > 0 AND total_amount > 0, false) THEN 4
    WHEN NOT coalesce(passenger_count BETWEEN 1 AND 6, false) THEN 5
    ELSE 0 END AS failed
  FROM derived
),
steps AS (
  SELECT * FROM (VALUES (1, 'month'), (2, 'duration'), (3, 'distance'), (4, 'amounts'), (5, 'passengers'))
    AS s(step, rule)
),
tally AS (
  SELECT s.step, s.rule,
    (SELECT count(*) FROM charged c WHERE c.failed = 0 OR c.failed >= s.step) AS rows_in,
    (SELECT count(*) FROM charged c WHERE c.failed = s.step) AS rows_removed,
    (SELECT count(*) FROM charged) AS n
  FROM steps s
)
SELECT step, rule, rows_in, rows_removed, rows_in - rows_removed AS rows_out,
  CASE WHEN n > 0 THEN round_even(CAST(rows_in - rows_removed AS DOUBLE) * 100 / n * 10, 0) / 10 END
    AS pct_retained
FROM tally ORDER BY step"""

DEDUP_EXACT_SQL = f"WITH {CLEAN_TRIPS_CTES}\nSELECT * FROM clean"

DUPLICATE_REPORT_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT (SELECT count(*) FROM valid) AS rows_in,
  (SELECT count(*) FROM valid) - (SELECT count(*) FROM clean) AS rows_removed,
  (SELECT count(*) FROM clean) AS rows_out"""

QUALITY_CHECK_REPORT_SQL = f"""WITH {CLEAN_TRIPS_CTES},
v AS (
  SELECT
    count(*) FILTER (WHERE NOT coalesce(trip_duration_min > 0, false)) AS v1,
    count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)) AS v2,
    count(*) FILTER (WHERE NOT coalesce(total_amount > 0, false)) AS v3,
    count(*) FILTER (WHERE NOT coalesce(passenger_count BETWEEN 1 AND 6, false)) AS v4
  FROM derived
)
SELECT 'duration_positive' AS check_name, v1 AS violations, v1 = 0 AS passed FROM v
UNION ALL SELECT 'distance_positive', v2, v2 = 0 FROM v
UNION ALL SELECT 'total_positive', v3, v3 = 0 FROM v
UNION ALL SELECT 'passengers_in_range', v4, v4 = 0 FROM v"""

CLEAN_TRIPS_SQL = DEDUP_EXACT_SQL
