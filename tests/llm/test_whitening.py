"""Whitened vectors against exact sums and a plain eigendecomposition."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from scriptscope.llm import whitening

SCHEMA = "vec_id bigint, x array<bigint>, label int, size int, copies string"


def _vectors(seed: int, n: int, size: int) -> list[list[int]]:
    r = np.random.default_rng(seed)
    mixed = r.normal(0, 20, (n, size)) @ r.normal(0, 1, (size, size))
    return (np.floor(mixed) + 1_000_000).astype(int).tolist()


def _expected(vectors: list[list[int]], weights: list[int]):
    """``n``, the exact deviations and the share of variance of every component."""
    n = sum(weights)
    sums = [sum(w * v[k] for w, v in zip(weights, vectors, strict=True)) for k in range(len(vectors[0]))]
    deviations = [sum((n * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for v in vectors]
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(v, sums, strict=True)] for v in vectors])
    covariance = (centred * np.array(weights)[:, None]).T @ centred / n
    variances, axes = np.linalg.eigh(covariance)
    return n, deviations, variances[::-1], centred @ axes[:, ::-1] / np.sqrt(variances[::-1])


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitened_rows_equal_a_plain_computation(spark, count_copies):
    different = _vectors(1, 300, 20)
    copies = [120 if i == 7 else 1 + i % 3 for i in range(300)]
    rows = [v for v, c in zip(different, copies, strict=True) for _ in range(c)]
    table = spark.createDataFrame([(i, v, 1, 2, "") for i, v in enumerate(rows)], SCHEMA)
    got = whitening.whiten(table, count_copies=count_copies).collect()
    n, deviations, variances, values = _expected(different, copies if count_copies else [1] * 300)
    place = {tuple(v): i for i, v in enumerate(different)}
    assert len(got) == 16 * len(rows)
    signs = {}
    for r in got:
        i, k = place[tuple(rows[r.vec_id])], r.component - 1
        signs.setdefault(k, np.sign(r.whitened * values[i, k]))
        assert (r.n, r.deviation) == (n, deviations[i])
        assert r.whitened * signs[k] == pytest.approx(values[i, k], rel=1e-6, abs=1e-8)
        assert r.explained == pytest.approx(variances[k] / variances.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_vectors(spark):
    small = _vectors(2, 40, 3)
    rows = [(i, v) for i, v in enumerate(small)]
    rows += [(100, None), (101, [1, None, 3]), (102, []), (None, small[0]), (0, small[0]), (103, [5, 5]), (104, [5, 5])]
    table = spark.createDataFrame([(i, v, None, None, None) for i, v in rows], SCHEMA)
    got = whitening.whiten(table).collect()
    # Vectors of length 3 have three components; the equal ones of length 2 have no variance.
    assert len(got) == 3 * 42 and {r.n for r in got} == {40}
    assert sum(r.vec_id is None for r in got) == 3
    assert whitening.whiten(table.where("false")).count() == 0


def test_huge_entries_have_no_exact_deviation(spark):
    table = spark.createDataFrame([(1, [2**62, 0], 1, 1, ""), (2, [0, 1], 1, 1, "")], SCHEMA)
    got = whitening.whiten(table).collect()
    assert {r.vec_id: r.deviation for r in got} == {1: None, 2: None}
    assert all(abs(abs(r.whitened) - 1) < 1e-9 for r in got)
