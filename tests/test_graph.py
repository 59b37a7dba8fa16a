"""Tiled all-pairs operators against dense NumPy on small groups.

Blocks are made tiny so that every group spans several blocks and tiles.
"""

from __future__ import annotations

import os

import numpy as np
import pytest

from clusterflow.operators import graph, tiles
from clusterflow.operators import symnmf as nmf


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 4)


def make_groups(rng):
    groups = {
        7: rng.normal(size=(11, 3)),
        9: np.vstack([rng.normal(size=(6, 2)), [[0.0, 0.0], [0.0, 0.0]]]),  # two equal points
        12: rng.normal(size=(1, 4)),  # a single point
    }
    return groups


def as_df(spark, groups):
    rows = [(int(g), int(i), [float(v) for v in x[i]]) for g, x in groups.items() for i in range(len(x))]
    return spark.createDataFrame(rows, "g long, id long, features array<double>")


def dense(x):
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    a = np.exp(-d2 / 2)
    np.fill_diagonal(a, 0.0)
    return d2, a


@pytest.fixture(scope="module")
def groups():
    return make_groups(np.random.default_rng(5))


def cells(df):
    return {(r.g, r.i, r.j): r.value for r in df.collect()}


def test_pairwise_and_similarity(spark, groups):
    pts = as_df(spark, groups)
    pairs = cells(graph.pairwise_sq(pts))
    sym = cells(graph.similarity_cells(pts))
    for g, x in groups.items():
        d2, a = dense(x)
        n = len(x)
        assert sum(1 for k in pairs if k[0] == g) == n * (n - 1) // 2
        for i in range(n):
            for j in range(n):
                if i < j:
                    assert pairs[(g, i, j)] == pytest.approx(d2[i, j], abs=1e-12)
                if i != j:
                    assert sym[(g, i, j)] == pytest.approx(a[i, j], abs=1e-12)


def test_degrees_normalization_and_totals(spark, groups):
    pts = as_df(spark, groups)
    stats = {(r.g, r.id): r for r in graph.point_stats(pts).collect()}
    scale = graph.inverse_sqrt_degrees(graph.degrees(pts))
    w_cells = cells(graph.normalized_cells(pts, scale))
    totals = {r.g: r for r in graph.norm_totals(pts, scale).collect()}
    for g, x in groups.items():
        d2, a = dense(x)
        deg = a.sum(axis=1)
        for i in range(len(x)):
            assert stats[(g, i)].degree == pytest.approx(deg[i], abs=1e-12)
            others = np.delete(d2[i], i)
            if len(others):
                assert stats[(g, i)].nearest_sq == pytest.approx(others.min(), abs=1e-12)
            else:
                assert stats[(g, i)].nearest_sq is None
        if (deg == 0).any():
            assert g not in totals
            continue
        r = deg ** -0.5
        w = a * r[:, None] * r[None, :]
        for (gg, i, j), v in w_cells.items():
            if gg == g:
                assert v == pytest.approx(w[i, j], abs=1e-12)
        assert totals[g].sum_w / len(x) ** 2 == pytest.approx(w.mean(), abs=1e-12)
        assert totals[g].sum_sq_diff == pytest.approx(((a - w) ** 2).sum(), abs=1e-10)


def test_gram_and_transpose(spark, groups):
    pts = as_df(spark, groups)
    gram = cells(graph.gram_cells(pts))
    tr = cells(graph.transpose_cells(pts))
    for g, x in groups.items():
        gx = x.T @ x
        for i in range(x.shape[1]):
            for j in range(x.shape[1]):
                assert gram[(g, i, j)] == pytest.approx(gx[i, j], abs=1e-9)
            for p in range(len(x)):
                assert tr[(g, i, p)] == x[p, i]


def dense_step(w, h):
    wh = w @ h
    hg = h @ (h.T @ h)
    out = h.copy()
    nz = hg != 0
    out[nz] = h[nz] * (0.5 + 0.5 * wh[nz] / hg[nz])
    return out


@pytest.mark.parametrize(("task_cells", "most"), [(0, 6), (nmf.TASK_CELLS, nmf.MAX_UPDATES)])
def test_symnmf_step_and_fit(spark, groups, monkeypatch, task_cells, most):
    monkeypatch.setattr(nmf, "TASK_CELLS", task_cells)
    x = groups[7]
    pts = as_df(spark, {7: x})
    scale = graph.inverse_sqrt_degrees(graph.degrees(pts))
    _, a = dense(x)
    r = a.sum(axis=1) ** -0.5
    w = a * r[:, None] * r[None, :]
    k = 3
    b = 2 * np.sqrt(w.mean() / k)
    ids = spark.createDataFrame([(7, i, k, float(b)) for i in range(len(x))], "g long, id long, k int, b double")
    h0 = np.array([[b * (1 + ((i + c) % 3)) / 4 for c in range(k)] for i in range(len(x))])
    got_h0 = {row.id: row.h for row in nmf.stand_in_start(ids).collect()}
    assert np.allclose([got_h0[i] for i in range(len(x))], h0)

    stepped = {row.id: row.h for row in nmf.step(pts, scale, nmf.stand_in_start(ids)).collect()}
    assert np.allclose([stepped[i] for i in range(len(x))], dense_step(w, h0), atol=1e-12)

    result = nmf.fit(pts, scale, nmf.stand_in_start(ids), most)
    h = h0
    expected_updates = 0
    for _ in range(most):
        new = dense_step(w, h)
        expected_updates += 1
        change = ((new - h) ** 2).sum()
        h = new
        if change < nmf.TOL:
            break
    got = {row.id: row.h for row in result.factors.collect()}
    assert np.allclose([got[i] for i in range(len(x))], h, atol=1e-9)
    status = result.groups.collect()[0]
    assert (status.updates, status.converged) == (expected_updates, bool(change < nmf.TOL))


def brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == lab].mean() for lab in set(labels) if lab != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_two_thousand_points_are_factored_in_a_task(spark, scratch_dir):
    x = np.random.default_rng(3).normal(size=(2100, 2))
    _, a = dense(x)
    r = a.sum(axis=1) ** -0.5
    scale = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(r)], "g long, id long, value double")
    h0 = np.random.default_rng(4).uniform(0, 0.03, size=(len(x), 2))
    start = spark.createDataFrame([(1, i, h.tolist()) for i, h in enumerate(h0)], "g long, id long, h array<double>")
    got = {row.id: row.h for row in nmf.fit(as_df(spark, {1: x}), scale, start, 1, work_dir=scratch_dir).factors.collect()}
    assert np.allclose([got[i] for i in range(len(x))], dense_step(a * r[:, None] * r[None, :], h0), atol=1e-12)
    assert os.listdir(scratch_dir) == ["whole"]
