"""Whitening, against a decomposition of all vectors in memory."""

import numpy as np
import pytest

from faremill.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def collect(spark, rows, **options):
    return whitening.whiten_vectors(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(3), **options).collect()


def check(got, vectors: dict, components: int):
    """Compare with the plain rules for the given usable vectors."""
    x = {k: np.floor(np.array(v, dtype="float32").astype("float64") * 64).astype("int64") + 1_000_000 for k, v in vectors.items()}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    _, spread, directions = np.linalg.svd(centred, full_matrices=False)
    variances, directions = spread**2 / n, directions.T
    by_component = {c: {r["vec_id"]: r for r in got if r["component"] == c} for c in range(1, components + 1)}
    assert len(got) == components * len(x)
    for c, rows in by_component.items():
        expected = np.array([(n * x[k] - sums) / n @ directions[:, c - 1] for k in x]) / np.sqrt(variances[c - 1])
        found = np.array([rows[k]["whitened"] for k in x])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-6
        for k, row in rows.items():
            exact = sum(int(d) ** 2 for d in n * x[k] - sums)
            assert row["n"] == n and row["deviation"] == (exact if exact < 2**63 else None)
            assert row["explained"] == pytest.approx(variances[c - 1] / variances.sum(), rel=1e-6)
            assert row["identity_error"] < 1e-6


def test_equals_the_plain_version_and_leaves_out_odd_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(size=(300, 6)) @ np.diag([30, 9, 3, 1, 0.3, 0.1]))}
    vectors |= {1000 + i: vectors[0] for i in range(100)}
    odd = [(2000, None), (2001, []), (2002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6), (2005, [1.0]), (2006, [1e38] * 6)]
    check(collect(spark, [*vectors.items(), *odd], components=4), vectors, 4)


def test_badly_scaled_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(size=(400, 5)) * [1e6, 1e4, 100, 1, 0.1])}
    check(collect(spark, vectors.items()), vectors, 5)


def test_directions_without_variance_are_left_out(spark):
    draw = np.random.default_rng(3)
    flat = draw.integers(-9, 9, size=(200, 2)) @ np.array([[1, 0, 1, 2], [0, 1, 1, -1]])
    got = collect(spark, [(i, [float(c) for c in v]) for i, v in enumerate(flat)])
    assert {r["component"] for r in got} == {1, 2} and got[0]["identity_error"] < 1e-6
    assert collect(spark, [(i, [1.0, 2.0]) for i in range(5)]) == []
    assert collect(spark, []) == []


def test_null_and_repeated_keys_keep_their_rows(spark):
    got = collect(spark, [(None, [1.0, 2.0]), (None, [3.0, 1.0]), (2**60 + 1, [0.0, 0.0]), (2**60 + 1, [5.0, 5.0])])
    assert len(got) == 8 and {r["vec_id"] for r in got} == {None, 2**60 + 1}
