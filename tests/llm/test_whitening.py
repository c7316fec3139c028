"""Whitened vectors against numpy on small tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import whitening


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, place int, vector string")
    return df.select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("vector"), F.lit(1).alias("place"))


def test_whitening_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_NUMBERS", 300)  # many blocks
    rng = np.random.default_rng(1)
    values = (rng.normal(size=(500, 40)) @ rng.normal(size=(40, 40)) * 3).astype(np.float32)
    values[400:450] = values[7]
    rows = [(k, v.tolist(), 1, "x") for k, v in enumerate(values)]
    bad = [None, [], [None] * 40, [math.nan] + [0.0] * 39, [0.0] * 39 + [-math.inf], [1.0] * 3]
    rows += [(1000 + k, v, 1, "x") for k, v in enumerate(bad)]
    got = whitening.whitened_vectors(table(spark, rows).repartition(6)).collect()
    x = np.floor(values.astype(float) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    variance, directions = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    expected = ((x - sums / n) @ directions / np.sqrt(variance))[:, ::-1]
    deviation = ((x * n - sums) ** 2).sum(1)
    parts = defaultdict(dict)
    for r in got:
        parts[r.component][r.vec_id] = r.whitened
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error < 1e-9
        assert math.isclose(r.explained, variance[-r.component] / variance.sum(), rel_tol=1e-9)
    assert sorted(parts) == list(range(1, 33))
    for c, found in parts.items():
        column = np.array([found[k] for k in range(n)])
        assert len(found) == n and min(abs(column - expected[:, c - 1]).max(), abs(column + expected[:, c - 1]).max()) < 1e-6


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(k if k else None, [float(k), float(k * k % 7)], 1, "x") for k in [0, 1, 1, 2, 3, 4, 0]]
    got = whitening.whitened_vectors(table(spark, rows)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == sorted((k, c) for k in [0, 1, 1, 2, 3, 4, 0] for c in (1, 2))


def test_no_vectors_and_no_variance_give_no_rows(spark):
    assert whitening.whitened_vectors(table(spark, [])).collect() == []
    assert whitening.whitened_vectors(table(spark, [(1, None, 1, "x")])).collect() == []
    assert whitening.whitened_vectors(table(spark, [(k, [1.0, 2.0], 1, "x") for k in range(5)])).collect() == []


def test_dimensions_without_variance_make_no_components(spark):
    rows = [(k, [float(k), 5.0, float(-k)], 1, "x") for k in range(9)]
    assert {r.component for r in whitening.whitened_vectors(table(spark, rows)).collect()} == {1}
