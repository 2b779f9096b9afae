"""Rounding of report figures.

Reports round a double x to d places by scaling first and then rounding
half to even: rint(x * 10^d) / 10^d.  This differs from ``F.round`` (half
up on the decimal value) and ``F.bround`` (half even on the decimal value)
for values such as 1.015 and 2.345, whose scaled doubles sit just below or
above the tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_even(column: str | Column, digits: int) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_measures(df: DataFrame, digits: int) -> DataFrame:
    """Round every double column of a table; other columns are unchanged."""
    return df.select(
        *[
            round_half_even(f.name, digits).alias(f.name)
            if isinstance(f.dataType, T.DoubleType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
