"""Whitening embeddings by shifted Cholesky QR."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.staging import Staging

#: Larger entries, in steps of the grid, count as not finite, so that sums stay exact.
LARGEST_STEP = 1 << 31
#: Standard deviations below this share of the largest are rounding, not variance.
LEAST_SHARE = 1e-11
MOST_PASSES = 12


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not empty and holds finite numbers only."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def add_up(blocks: DataFrame) -> np.ndarray:
    """The sum of the matrices whose rows are given as (row, values), in as many tasks as there are rows."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for f in frames:
            for row, values in zip(f["row"], f["values"], strict=True):
                sums[row] = sums[row] + values if row in sums else values
        if sums:
            yield pd.DataFrame({"row": list(sums), "values": list(sums.values())})

    rows = blocks.repartition("row").mapInPandas(add, blocks.schema).collect()
    return np.array([r["values"] for r in sorted(rows)])


def gram(fit: DataFrame, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of all transformed vectors, in one pass over ``fit``."""

    def multiply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for f in frames:
            if len(f):
                rows = transform(np.stack(f["x"]))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pd.DataFrame({"row": range(len(total)), "values": list(total)})

    return add_up(fit.mapInPandas(multiply, "row int, values array<double>"))


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """rows @ inverse(upper), by substitution."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def shifted_cholesky(square: np.ndarray, shift: float) -> np.ndarray:
    """An upper factor of ``square``, whose diagonal is raised by ``shift`` and by more while there is none."""
    least = 100 * len(square) * np.finfo(float).eps * np.trace(square)
    while True:
        try:
            return np.linalg.cholesky(square + shift * np.eye(len(square))).T
        except np.linalg.LinAlgError:
            shift = max(least, 10 * shift)


def triangular_factor(fit: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """R of a QR decomposition of the centred vectors.

    Each pass multiplies the rows orthogonalised so far with themselves and
    factors the result.  The first pass is shifted, so that rounding can't
    stop it; the passes after it repair what the shift left.  Directions
    without variance shrink with every pass and never become orthonormal, so
    the passes end when the product is a projection, not only the identity.
    """
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = centred(x)
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows

    whole = np.eye(0)
    for _ in range(MOST_PASSES):
        square = gram(fit, orthogonal)
        if not factors and not np.trace(square) > 0:
            return np.zeros_like(square)
        shift = 0.0 if factors else 100 * len(square) * np.finfo(float).eps * np.trace(square)
        factor = shifted_cholesky(square, shift)
        whole = factor @ whole if factors else factor
        factors.append(factor)
        if len(factors) > 2 and np.abs(square @ square - square).max() < 1e-12 * len(square):
            break
    return whole


def whiten_vectors(
    embeddings: DataFrame, components: int = 16, steps: int = 64, offset: int = 1_000_000, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return (key, component, n, deviation, whitened, explained, identity_error) for every usable vector and component.

    Entries are put on a grid of ``steps`` per unit, from ``offset``.  The
    components are fitted on the distinct vectors, ``n`` in number, and
    numbered from 1 by falling variance.  ``deviation`` is the sum of squares
    of n times the vector's distance from the mean, exact, null where it
    exceeds a long; ``explained`` the component's share of all variance;
    ``whitened`` the vector along the component in standard deviations.
    ``identity_error`` is the largest difference of the whitened vectors'
    covariance from the identity.

    Left out are vectors that are null or empty, hold null, infinite or huge
    entries, or differ in length from most (of equally frequent lengths, the
    longer counts), and components without variance: vectors that are all
    equal give no rows.  Keys may be null or repeated.

    Passes over the distinct vectors give only sums and matrices as wide as a
    vector; these are all that the driver holds.
    """
    spark = embeddings.sparkSession
    staging = Staging(spark)
    stepped = F.transform(vector, lambda c: F.floor(c.cast("double") * steps))
    fits = lambda c: F.abs(c.cast("double") * steps) < LARGEST_STEP
    kept = embeddings.where(usable(F.col(vector))).where(F.forall(vector, fits))
    kept = kept.select(F.col(key).alias("key"), F.transform(stepped, lambda c: c.cast("long") + offset).alias("x"))
    lengths = kept.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    width = lengths["size"] if lengths else 0
    kept = kept.where(F.size("x") == width)
    fit = staging.write(kept.select("x").distinct(), "distinct-vectors")

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(width + 1, dtype="int64")
        for f in frames:
            if len(f):
                sums += np.append(np.stack(f["x"]).sum(axis=0), len(f))
        yield pd.DataFrame({"place": range(width + 1), "sum": sums})

    sums = fit.mapInPandas(add, "place int, sum long").groupBy("place").agg(F.sum("sum")).collect()
    *totals, n = [total for _, total in sorted(sums)] or [0]
    totals = np.array(totals, dtype="int64")
    centred = lambda x: (n * x - totals) / n

    directions, shares, error = np.zeros((width, 0)), np.zeros(0), 0.0
    if n:
        _, spread, turned = np.linalg.svd(triangular_factor(fit, centred))
        found = min(components, int((spread > LEAST_SHARE * spread[0]).sum()))
        directions = turned[:found].T / (spread[:found] / np.sqrt(n))
        shares = spread[:found] ** 2 / (spread**2).sum() if found else shares
    if len(shares):
        # A column of ones beside the whitened ones gives their sums.
        products = gram(fit, lambda x: np.column_stack([centred(x) @ directions, np.ones(len(x))])) / n
        means = products[-1, :-1]
        error = float(np.abs(products[:-1, :-1] - np.outer(means, means) - np.eye(len(means))).max())

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        rows = np.stack(x) if len(x) else np.zeros((0, width), dtype="int64")
        far = n * rows - totals
        rough = (far.astype("float64") ** 2).sum(axis=1)
        exact = pd.array((far * far).sum(axis=1), dtype="Int64")
        exact[rough >= 2.0**63 * (1 - 1e-12)] = pd.NA
        return pd.DataFrame({"deviation": exact, "whitened": list(centred(rows) @ directions)})

    parts = kept.select("key", project("x").alias("found")).select("key", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
    explained = F.element_at(F.lit(shares.tolist() or [0.0]), F.col("at") + 1)
    return parts.select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"),
    )
