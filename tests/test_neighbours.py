"""Nearest neighbours, draws from one generator and the factors made from both, against NumPy."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from clusterflow.operators import symnmf as nmf
from clusterflow.plans import datasets as ds

DAY = datetime.datetime(2026, 1, 1)


def brute_neighbours(ids, x, count):
    sq = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    return {(int(i), int(ids[o])): sq[a, o] for a, i in enumerate(ids) for o in sorted((o for o in range(len(x)) if o != a), key=lambda o: (sq[a, o], ids[o]))[:count]}


def test_dataset_factors(spark, tmp_path):
    rng = np.random.default_rng(12)
    x = np.vstack([rng.normal(size=(30, 2)), rng.normal(loc=4, size=(25, 2)), [[500.0, 500.0]]])
    data = {1: x, 2: rng.normal(size=(3, 2)), 3: np.array([[0.0, 0.0], [900.0, 0.0], [0.0, 900.0], [900.0, 900.0]])}
    rows = [(d * 1000 + 7 * i, d, p.tolist(), None, "api", DAY, DAY) for d, points in data.items() for i, p in enumerate(points)]
    schema = "point_id long, dataset_id long, features array<double>, tag int, source string, recorded_at timestamp, ingested_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, "feature_rows.parquet"))
    schema = "dataset_id long, name string, dims int, target_k int, created_at timestamp, notes string"
    spark.createDataFrame([(d, "n", 2, None, DAY, None) for d in data], schema).write.parquet(os.path.join(tmp_path, "datasets.parquet"))

    a = np.zeros((len(x), len(x)))
    for (i, j), sq in brute_neighbours(np.arange(len(x)), x, 10).items():
        a[i, j] = a[j, i] = np.exp(-sq / 2)
    held = np.flatnonzero(a.sum(axis=1))
    assert len(held) == 55
    a = a[np.ix_(held, held)]
    degree = a.sum(axis=1)
    w = a / np.sqrt(degree[:, None] * degree[None, :])
    h = 2 * np.sqrt(w.mean() / 3) * np.random.RandomState(1234).random_sample((55, 3))
    for _ in range(nmf.MAX_UPDATES):
        new = h * (0.5 + 0.5 * (w @ h) / (h @ (h.T @ h)))
        change, h = ((new - h) ** 2).sum(), new
        if change < nmf.TOL:
            break
    got = sorted(ds.dataset_factors(spark, str(tmp_path)).collect(), key=lambda r: r.point_id)
    assert [(r.point_id, r.dataset_id) for r in got] == [(1000 + 7 * i, 1) for i in held]
    assert np.allclose([r.h for r in got], h, atol=1e-9)
    assert [r.cluster for r in got] == h.argmax(axis=1).tolist()
