"""Elbow curve, choice of k, suspect tags, supplied graphs and k-means++ reports against NumPy."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from support import distances, fitted, silhouettes
from clusterflow.operators import symnmf as nmf
from clusterflow.plans import datasets as ds
from clusterflow.plans import matrices as mx
from clusterflow.plans import runs as rn

DAY = dt.datetime(2026, 1, 2)


def seeds_of(x, draws, power):
    """Positions that the draws lead to, one running sum over all weights at a time."""
    chosen, weights = [], np.ones(len(x))
    for u in draws:
        if weights.sum() == 0:
            break
        chosen.append(int(np.argmax(np.cumsum(weights) > u * weights.sum())))
        weights = distances(x, x[chosen]).min(axis=1) ** power
    return chosen


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(9)
    spread = np.vstack([rng.normal(size=(25, 2)) + c for c in ([0, 0], [7, 0], [0, 7])] + [[[90.0, 90.0]]])
    few = np.repeat([[0.0, 0.0], [1.0, 0.0], [5.0, 5.0]], [3, 2, 4], axis=0)
    return {1: spread, 2: few, 3: np.array([[2.0, 2.0]])}


@pytest.fixture(scope="module")
def base_dir(spark, vectors, tmp_path_factory):
    """Tables with the vectors above; tags follow the three centres, some of them wrong."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [
        (d * 1000 + i, d, p.tolist(), (i + (i % 10 == 0) * 25) // 25 if d == 1 else None, "api", DAY, DAY)
        for d, x in vectors.items()
        for i, p in enumerate(x)
    ]
    schema = "point_id long, dataset_id long, features array<double>, tag int, source string, recorded_at timestamp, ingested_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "feature_rows.parquet"))
    schema = "dataset_id long, name string, dims int, target_k int, created_at timestamp, notes string"
    spark.createDataFrame([(d, "n", 2, None, DAY, None) for d in vectors], schema).write.parquet(os.path.join(folder, "datasets.parquet"))
    return folder


def test_elbow_curve_and_choice_of_k(spark, vectors, base_dir):
    draws = np.random.RandomState(0).random_sample(10)
    inertia, scores = {}, {}
    for d, x in vectors.items():
        seeds = seeds_of(x, draws, 2.0)
        for k in range(1, len(seeds) + 1):
            to_centres = distances(x, fitted(x, x[seeds[:k]]))
            labels = to_centres.argmin(axis=1)
            inertia[d, k] = (to_centres.min(axis=1) ** 2).sum()
            if 2 <= len(set(labels)) < len(x):
                scores[d, k] = np.mean([s for s, _ in silhouettes(x, labels)]), np.unique(labels, return_counts=True)[1].min()
    assert {k for d, k in inertia if d == 2} == {1, 2, 3}
    assert {(r["dataset_id"], r["k"]): r["inertia"] for r in ds.elbow_curve(spark, base_dir).collect()} == pytest.approx(inertia, abs=1e-8)
    got = {(r["dataset_id"], r["k"]): r for r in ds.choose_k(spark, base_dir).collect()}
    assert {key: r["silhouette"] for key, r in got.items()} == pytest.approx({key: s for key, (s, _) in scores.items()})
    assert {key: r["smallest"] for key, r in got.items()} == {key: n for key, (_, n) in scores.items()}
    best = {d: max((k for e, k in scores if e == d), key=lambda k: (round(scores[d, k][0], 9), -k)) for d in (1, 2)}
    assert {d: k for (d, k), r in got.items() if r["best"]} == best


def test_suspect_tags(spark, vectors, base_dir):
    x = vectors[1]
    tags = np.array([(i + (i % 10 == 0) * 25) // 25 for i in range(len(x))])
    expected = {1000 + i: (tags[i], other, pytest.approx(s)) for i, (s, other) in enumerate(silhouettes(x, tags)) if s < 0}
    assert len(expected) > 3
    assert {r["point_id"]: (r["tag"], r["suggested_tag"], r["silhouette"]) for r in ds.suspect_tags(spark, base_dir).collect()} == expected


@pytest.mark.parametrize("task_cells", [0, nmf.TASK_CELLS])
def test_factors_of_supplied_graphs(spark, tmp_path, monkeypatch, task_cells):
    monkeypatch.setattr(nmf, "TASK_CELLS", task_cells)
    rng = np.random.default_rng(4)
    w = np.where(rng.random((12, 12)) < 0.4, rng.random((12, 12)), 0.0)
    w[5], w[:, 5] = 0.0, 0.0  # a node without cells
    h = rng.random((12, 3))
    h[7] = 0.0
    cells = [(m, i, j, float(v)) for m, a in ((1, w), (2, h)) for (i, j), v in np.ndenumerate(a) if v]
    cells.append((1, 0, 1, 0.25))
    w[0, 1] += 0.25
    tables = {
        "matrices": ([(1, 12, 12), (2, 12, 3), (3, 12, 11)], "matrix_id long, n_rows long, n_cols long"),
        "matrix_cells": (cells, "matrix_id long, i long, j long, value double"),
        "matrix_jobs": ([(1, "symnmf", 1, 2), (2, "symnmf", 2, 1), (3, "symnmf", 1, 9), (4, "multiply", 1, 2)], "job_id long, goal string, left_id long, right_id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    work_dir = str(tmp_path / "work")
    got = sorted(mx.graph_factors(spark, str(tmp_path), work_dir).collect(), key=lambda r: r["id"])
    for updates in range(1, nmf.MAX_UPDATES + 1):
        bottom = h @ (h.T @ h)
        new = np.where(bottom == 0, h, h * (0.5 + 0.5 * (w @ h) / np.where(bottom == 0, 1, bottom)))
        change, h = ((new - h) ** 2).sum(), new
        if change < nmf.TOL:
            break
    assert np.allclose([r["h"] for r in got], h, atol=1e-9)
    assert [r["cluster"] for r in got] == h.argmax(axis=1).tolist()
    assert {(r["job_id"], r["updates"], r["converged"]) for r in got} == {(1, updates, bool(change < nmf.TOL))}
    assert {r["job_id"] for r in mx.failed_factors(spark, str(tmp_path)).collect()} == {2, 3}
    # A second start in the same folder goes on from the last update instead of beginning anew.
    kept = os.listdir(work_dir)
    assert len([name for name in kept if name.startswith("update=")]) == (0 if task_cells else updates + 1)
    assert mx.graph_factors(spark, str(tmp_path), work_dir).count() == 12
    assert sorted(os.listdir(work_dir)) == sorted(kept)


def test_kmeans_pp_report(spark, tmp_path):
    rng = np.random.default_rng(6)
    x, keys = rng.normal(size=(30, 3)).round(3) * 5, np.arange(30) * 3 + 1
    order = rng.permutation(30)
    lines = [(1, f"{keys[i]}.0,{x[i, 0]}") for i in order] + [(2, f"{keys[i]}.0,{x[i, 1]},{x[i, 2]}") for i in range(30)]
    lines += [(3, f"{i}.0,{i % 2}") for i in range(8)] + [(4, f"{i}.0,1") for i in range(8)]
    kinds = [(1, "keys_left", 2), (2, "keys_right", 1), (3, "keys_left", 4), (4, "keys_right", 3)]
    requests = [(1, "4", None, "0", 1, 2), (2, "30", None, "0.1", 1, 2), (3, "3", None, "0.1", 3, 4), (4, "3", "1", "0.1", 1, 2), (5, "3", None, "0.1", 1, 9), (6, "1", "1", "0.1", 1, 2)]
    tables = {
        "study_files": ([(f, "n", kind, other, DAY) for f, kind, other in kinds], "file_id long, file_name string, kind string, partner_file_id long, uploaded_at timestamp"),
        "study_lines": ([(n, f, n + 1, text) for n, (f, text) in enumerate(lines)], "line_id long, file_id long, line_no long, text string"),
        "study_runs": (
            [(r, DAY, "kmeanspp", *rest) for r, *rest in requests],
            "run_id long, requested_at timestamp, goal string, k_arg string, max_iter_arg string, eps_arg string, file_id long, second_file_id long",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    report = {}
    for r in sorted(rn.kmeans_pp_report(spark, str(tmp_path)).collect(), key=lambda r: (r["run_id"], r["line_no"])):
        report.setdefault(r["run_id"], []).append(r["line"])

    np.random.seed(1234)
    chosen = [np.random.choice(30)]
    while len(chosen) < 4:
        weights = distances(x, x[chosen]).min(axis=1)
        rest = [i for i in range(30) if i not in chosen]
        chosen.append(rest[np.random.choice(len(rest), p=weights[rest] / weights.sum())])
    centres = fitted(x, x[chosen], eps=0.0)
    assert report[1] == [",".join(str(keys[i]) for i in chosen), *(",".join(f"{v:.4f}" for v in c) for c in centres)]
    assert report[2] == report[6] == ["Invalid number of clusters!"]
    assert report[3] == report[5] == ["An Error Has Occurred"]
    assert report[4] == ["Invalid maximum iteration!"]


def test_cluster_profiles(spark, vectors, base_dir):
    want = {}
    for d, x in vectors.items():
        if len(x) <= 3:
            continue
        centres = fitted(x, x[:3])
        away, between = distances(x, centres), distances(centres, centres)
        labels = away.argmin(axis=1)
        tags = [(i + (i % 10 == 0) * 25) // 25 if d == 1 else None for i in range(len(x))]
        for c in range(3):
            mine = np.flatnonzero(labels == c)
            others = [o for o in range(3) if o != c]
            near = min(others, key=lambda o: (round(between[c, o], 9), o))
            counts = sorted((-[tags[i] for i in mine].count(t), t) for t in {tags[i] for i in mine} - {None})
            top = (counts[0][1], -counts[0][0]) if counts else (None, 0)
            own = away[mine, c]
            typical = d * 1000 + min(i for i, a in zip(mine, own) if a <= own.min() + 1e-9) if len(mine) else None
            spread = (pytest.approx(own.mean(), abs=1e-9), pytest.approx(own.max(), abs=1e-9)) if len(mine) else (None, None)
            want[d, c] = (len(mine), typical, *spread, near, *top)
    got = {(r["dataset_id"], r["cluster"]): tuple(r)[2:] for r in ds.cluster_profiles(spark, base_dir).collect()}
    assert got == want


def test_reports_on_matrix_jobs_and_communities(spark, tmp_path):
    rng = np.random.default_rng(2)
    w = np.where(rng.random((15, 15)) < 0.3, rng.random((15, 15)), 0.0)
    h = rng.random((15, 4))
    h[:, 3] = 0.0
    cells = [(m, i, j, float(v)) for m, a in ((1, w), (2, h)) for (i, j), v in np.ndenumerate(a) if v]
    cells += [(3, 2, 0, 1.0), (3, 0, 0, float("nan")), (3, 0, -1, float("inf")), (3, 1, 1, 1.0)]
    jobs = [(1, "symnmf", 1, 2), (2, "Symnmf", 3, 3), (3, "multiply", 3, 9), (4, "multiply", 1, 3), (5, "symnmf", 2, 2), (6, "multiply", 3, 3), (7, "multiply", 1, 2)]
    tables = {
        "matrices": ([(1, 15, 15), (2, 15, 4), (3, 2, 2)], "matrix_id long, n_rows long, n_cols long"),
        "matrix_cells": (cells, "matrix_id long, i long, j long, value double"),
        "matrix_jobs": (jobs, "job_id long, goal string, left_id long, right_id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert sorted(tuple(r) for r in mx.matrix_job_report(spark, str(tmp_path)).collect()) == [
        (1, "symnmf", None, 0, 15, 4),
        (2, "Symnmf", "goal", 3, None, None),
        (3, "multiply", "missing matrix", 3, None, None),
        (4, "multiply", "shape", 3, None, None),
        (5, "symnmf", "shape", 0, None, None),
        (6, "multiply", "bad cell", 3, None, None),
        (7, "multiply", None, 0, 15, 4),
    ]
    assert {r["job_id"] for r in mx.failed_products(spark, str(tmp_path)).collect()} == {3, 4, 6}
    labels = np.array([r["cluster"] for r in sorted(mx.graph_factors(spark, str(tmp_path)).collect(), key=lambda r: r["id"])])
    want = {}
    for c in range(4):
        to = [w[np.ix_(labels == c, labels == o)].sum() for o in range(4)]
        others = [(-to[o], o) for o in range(4) if o != c and to[o] > 0]
        want[c] = ((labels == c).sum(), pytest.approx(to[c]), pytest.approx(sum(to) - to[c], abs=1e-9), min(others)[1] if others else None)
    assert {r["cluster"]: tuple(r)[2:] for r in mx.community_report(spark, str(tmp_path)).collect()} == want
