"""Requests of every goal on built files: results, text answers and reasons, against NumPy.

The files and requests are made up, some of them wrong on purpose.
"""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from support import distances, fitted, silhouettes

from clusterflow.operators import symnmf as nmf
from clusterflow.plans import matrices as mx
from clusterflow.plans import runs as rn
from clusterflow.plans.files import Uploads

# Larger than a double can hold exactly.
FIRST = 2**60 + 1
REQUESTS = [
    # goal, k, max_iter, eps, file, second file, reason
    ("kmeans", "3", None, None, 1, None, None),
    ("sym", "3", None, None, 1, None, None),
    ("ddg", "3", None, None, 1, None, None),
    ("norm", "3", None, None, 1, None, None),
    ("symnmf", "3", None, None, 1, None, None),
    ("analysis", "3", None, None, 1, None, None),
    ("kmeanspp", "2", "100", "0", 3, 4, None),
    ("Sym", "3", None, None, 1, None, "goal"),
    ("kmeans", "3.5", None, None, 1, None, "k"),
    ("kmeans", "3", "1", None, 1, None, "max_iter"),
    ("kmeanspp", "2", "100", "-1", 3, 4, "eps"),
    ("sym", "3", None, None, 9, None, "file"),
    ("kmeans", "99", None, None, 1, None, "k range"),
    ("norm", "2", None, None, 2, None, "isolated point"),
    ("analysis", "2", None, None, 2, None, "isolated point"),
    ("kmeanspp", "3", "100", "0", 3, 4, "zero weight"),
    ("analysis", "2", None, None, 5, None, "labels"),
]


@pytest.fixture(scope="module")
def x():
    rng = np.random.default_rng(1)
    return np.vstack([rng.normal(size=(9, 2)).round(3) + c for c in ([0, 0], [4, 0], [0, 4])])


@pytest.fixture(scope="module")
def base_dir(spark, x, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("requests"))
    texts = {
        1: [",".join(map(repr, p)) for p in x.tolist()],
        2: ["0,0", "1,0", "500,500", "1,1"],
        3: [f"{i}.0,{i % 2}" for i in range(6)],
        4: [f"{i}.0,{i % 2}" for i in range(6)],
        5: ["1,1", "1,1", "1,1", "1,1"],
    }
    kinds = {3: ("keys_left", 4), 4: ("keys_right", 3)}
    files = [(f, f"{f}.txt", *kinds.get(f, ("points", None))) for f in texts]
    lines = [(f, n, text) for f, some in texts.items() for n, text in enumerate(some, 1)]
    requests = [(FIRST + i, *r[:-1]) for i, r in enumerate(REQUESTS)]
    schema = "run_id long, goal string, k_arg string, max_iter_arg string, eps_arg string, file_id long, second_file_id long"
    for files_name, lines_name, runs_name in (("point_files", "point_lines", "run_requests"), ("study_files", "study_lines", "study_runs")):
        spark.createDataFrame(files, "file_id long, file_name string, kind string, partner_file_id long").write.parquet(os.path.join(folder, f"{files_name}.parquet"))
        spark.createDataFrame(lines, "file_id long, line_no long, text string").write.parquet(os.path.join(folder, f"{lines_name}.parquet"))
        spark.createDataFrame(requests, schema).write.parquet(os.path.join(folder, f"{runs_name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def w(x):
    a = np.exp(-(distances(x, x) ** 2) / 2)
    np.fill_diagonal(a, 0)
    d = a.sum(axis=1)
    return a, d, a / np.sqrt(d[:, None] * d[None, :])


def test_matrix_goals(spark, base_dir, w):
    got = {i: np.zeros((27, 27)) for i in (1, 2, 3)}
    cells = rn.matrix_goal_runs(spark, base_dir).collect()
    assert len(cells) == 3 * 27 * 27
    for r in cells:
        got[r.run_id - FIRST][r.i, r.j] = r.value
    a, d, norm = w
    assert all(np.allclose(got[i], m, atol=1e-12) for i, m in ((1, a), (2, np.diag(d)), (3, norm)))


def test_files_that_cannot_be_normalized_are_reported(spark, base_dir):
    assert {tuple(r) for r in mx.failed_normalizations(spark, base_dir).collect()} == {(2, 1)}
    assert {r.file_id for r in mx.diagonal_power(spark, base_dir).collect()} == {1, 5}


def test_analysis_from_the_stand_in_start(spark, base_dir, x, w):
    h = np.array([[2 * np.sqrt(w[2].mean() / 3) * (1 + (i + c) % 3) / 4 for c in range(3)] for i in range(27)])
    for _ in range(nmf.MAX_UPDATES):
        new = h * (0.5 + 0.5 * (w[2] @ h) / (h @ (h.T @ h)))
        change, h = ((new - h) ** 2).sum(), new
        if change < nmf.TOL:
            break
    labels = {"nmf": h.argmax(axis=1), "kmeans": distances(x, fitted(x, x[:3])).argmin(axis=1)}
    want = {(FIRST + 5, m): pytest.approx(np.mean([s for s, _ in silhouettes(x, found)])) for m, found in labels.items()}
    assert {(r.run_id, r.method): r.silhouette for r in rn.analysis_given_start(spark, base_dir).collect()} == want


def test_random_starts_are_within_their_bound(spark, base_dir, w):
    h = np.array([r.h for r in rn.init_factors(spark, base_dir).collect()])
    bound = 2 * np.sqrt(w[2].mean() / 3)
    assert h.shape == (27, 3)
    assert 0 <= h.min() and h.max() < bound
    assert abs(h.mean() - bound / 2) < bound / 8
