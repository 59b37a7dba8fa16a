"""Point file parsing, keyed pairs and run request checks on small files built here.

The file contents below are made up for the tests, including deliberately broken lines.
"""

from __future__ import annotations

import datetime as dt

import pytest

from clusterflow.sources import point_files as pf
from clusterflow.sources import run_requests as rr

T0 = dt.datetime(2026, 1, 1)

FILES = [
    # file_id, kind, partner, lines (line_no order)
    (1, "points", None, ["1.0,2.0", "  ", "3.5 , -4e1\r", "", "0.00001,7"]),
    (2, "points", None, ["1,2", "3", "4,5"]),  # ragged at line 2
    (3, "points", None, ["1,2", "nan,1", "1,2,3"]),  # bad cell at 2, ragged at 3
    (4, "points", None, ["  ", ""]),  # blank only
    (5, "keys_left", 6, ["3.0,1.5", "1.0,2.5", "3.0,9.0", "7.0,1.0"]),
    (6, "keys_right", 5, ["1.0,10.0", "3.0,30.0", "5.0,50.0"]),
    (7, "keys_left", 8, ["1.5,1.0"]),  # fractional key
    (8, "keys_right", 7, ["1.0,1.0"]),
    (9, "points", None, []),  # no lines at all
    (10, "points", None, ["1,inf"]),
]


@pytest.fixture(scope="module")
def tables(spark):
    files = spark.createDataFrame(
        [(f, f"/up/{f}.txt", kind, partner, T0) for f, kind, partner, _ in FILES],
        "file_id long, file_name string, kind string, partner_file_id long, uploaded_at timestamp",
    )
    lines = [(f, n + 1, text) for f, _, _, texts in FILES for n, text in enumerate(texts)]
    # Stored in no particular order.
    lines = list(reversed(lines))
    point_lines = spark.createDataFrame(
        [(100 + i, f, n, t) for i, (f, n, t) in enumerate(lines)],
        "line_id long, file_id long, line_no long, text string",
    )
    return files, point_lines


def test_verdicts(tables):
    v = {r.file_id: r for r in pf.file_verdicts(*tables).collect()}
    assert (v[1].n_lines, v[1].n_blank, v[1].n_points, v[1].width, v[1].status) == (5, 2, 3, 2, "ok")
    assert (v[2].status, v[2].first_bad_line) == ("ragged", 2)
    assert (v[3].status, v[3].first_bad_line) == ("bad_cell", 2)
    assert (v[4].status, v[4].width, v[4].n_points) == ("empty", None, 0)
    assert (v[7].status, v[7].first_bad_line) == ("bad_cell", 1)
    assert (v[9].status, v[9].n_lines) == ("empty", 0)
    assert v[10].status == "bad_cell"
    assert v[5].status == "ok" and v[6].status == "ok"


def test_file_points_in_line_order(tables):
    pts = sorted((r.file_id, r.id, tuple(r.features)) for r in pf.file_points(*tables).collect())
    assert pts == [(1, 0, (1.0, 2.0)), (1, 1, (3.5, -40.0)), (1, 2, (0.00001, 7.0))]


def test_keyed_pair(tables):
    joined = sorted((r.left_file_id, r.key, r.position, tuple(r.features)) for r in pf.keyed_points(*tables).collect())
    # Key 3 repeats in the left file: its last line wins.
    assert joined == [(5, 1, 0, (2.5, 10.0)), (5, 3, 1, (9.0, 30.0))]
    report = {r.left_file_id: r for r in pf.keyed_pair_report(*tables).collect()}
    assert set(report) == {5}
    r = report[5]
    assert (r.left_keys, r.right_keys, r.left_repeats, r.right_repeats) == (3, 3, 1, 0)
    assert (r.matched, r.left_only, r.right_only) == (2, 1, 1)
    rejected = {r.left_file_id: r.reason for r in pf.rejected_pairs(*tables).collect()}
    assert rejected == {7: "left_bad_cell"}


def test_text_lines(spark):
    pts = spark.createDataFrame(
        [(1, 0, [1.0, -2.5, 1234567.0]), (1, 1, [0.00004, -0.00004, 0.12345678])],
        "file_id long, id long, features array<double>",
    )
    lines = {r.id: r.line for r in pf.points_to_text(pts).collect()}
    assert lines[0] == "1.0000,-2.5000,1234567.0000"
    assert lines[1].split(",")[0] == "0.0000" and lines[1].split(",")[2] == "0.1235"
    assert lines[1].split(",")[1] in ("0.0000", "-0.0000")


def test_run_requests(spark, tables):
    runs = spark.createDataFrame(
        [
            (1, T0, "kmeans", "2", None, None, 1, None),
            (2, T0, "kmeans", "3.00", None, None, 1, None),  # k = 3 = N
            (3, T0, "kmeans", "2.5", None, None, 1, None),
            (4, T0, "kmeans", "2", "1000", None, 1, None),
            (5, T0, "Kmeans", "2", None, None, 1, None),
            (6, T0, "sym", "2", None, None, 2, None),  # ragged file
            (7, T0, "kmeanspp", "1", None, "0.01", 5, 6),  # k must exceed 1
            (8, T0, "kmeanspp", "1", None, None, 5, 6),
            (9, T0, "ddg", " ٢ ", "50", None, 1, None),  # Arabic-Indic digit two
            (10, T0, "symnmf", "2", None, None, 404, None),  # no such file
        ],
        "run_id long, requested_at timestamp, goal string, k_arg string, max_iter_arg string,"
        " eps_arg string, file_id long, second_file_id long",
    )
    got = {r.run_id: r for r in rr.validate_runs(runs, *tables).collect()}
    assert (got[1].status, got[1].k, got[1].max_iter, got[1].eps, got[1].n) == ("ok", 2, 400, 0.001, 3)
    assert got[2].status == rr.BAD_K and got[2].k == 3
    assert got[3].status == rr.BAD_K
    assert got[4].status == rr.BAD_MAX_ITER
    assert got[5].status == rr.GENERIC_ERROR
    assert got[6].status == rr.GENERIC_ERROR
    assert got[7].status == rr.BAD_K and got[7].n == 2
    assert got[8].status == rr.BAD_EPS
    assert (got[9].status, got[9].k, got[9].max_iter) == ("ok", 2, 50)
    assert got[10].status == rr.GENERIC_ERROR and got[10].n is None


@pytest.fixture(scope="module")
def sf1(data_dir):
    import os

    return os.path.join(data_dir, "sf0.1")


@pytest.mark.parametrize(
    "name",
    ["points_file_validation", "points_file_ingest", "degrees", "transpose"],
)
def test_file_jobs_match_reference_sql(spark, sf1, name):
    from support import assert_same, duck

    from clusterflow.plans import files as fl
    from clusterflow.plans import files_sql as fsql
    from clusterflow.plans import matrices as mx

    jobs = {
        "points_file_validation": (fl.points_file_validation, fsql.FILE_VERDICTS),
        "points_file_ingest": (fl.points_file_ingest, fsql.FILE_POINTS),
        "degrees": (mx.degrees, fsql.DEGREES),
        "transpose": (mx.transpose, fsql.TRANSPOSE),
    }
    job, query = jobs[name]
    assert_same(job(spark, sf1), duck(query, sf1))


def test_kmeans_pp_runs_fit_from_reported_seeds(spark, tmp_path):
    # A made-up keyed pair of 14 keys, written as Parquet tables for a run request.
    import numpy as np

    from clusterflow.plans import runs as rn

    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(size=(7, 3)), rng.normal(loc=6, size=(7, 3))])
    keys = rng.permutation(np.arange(100, 114))
    left = [f"{float(k)},{x[i, 0]:.6f}" for i, k in enumerate(keys)]
    right = [f"{float(k)},{x[i, 1]:.6f},{x[i, 2]:.6f}" for i, k in enumerate(keys)]
    files = spark.createDataFrame(
        [(1, "/up/l.txt", "keys_left", 2, T0), (2, "/up/r.txt", "keys_right", 1, T0)],
        "file_id long, file_name string, kind string, partner_file_id long, uploaded_at timestamp",
    )
    lines = spark.createDataFrame(
        [(i, 1, i + 1, t) for i, t in enumerate(left)] + [(100 + i, 2, i + 1, t) for i, t in enumerate(right)],
        "line_id long, file_id long, line_no long, text string",
    )
    runs = spark.createDataFrame(
        [(1, T0, "kmeanspp", "3", "12", "0.0", 1, 2)],
        "run_id long, requested_at timestamp, goal string, k_arg string, max_iter_arg string,"
        " eps_arg string, file_id long, second_file_id long",
    )
    base = str(tmp_path)
    files.write.parquet(f"{base}/point_files.parquet")
    lines.write.parquet(f"{base}/point_lines.parquet")
    runs.write.parquet(f"{base}/run_requests.parquet")
    got = sorted(rn.kmeans_pp_runs(spark, base).collect(), key=lambda r: r.cluster)
    assert [r.cluster for r in got] == [0, 1, 2]
    seed_keys = [r.seed_key for r in got]
    assert len(set(seed_keys)) == 3
    by_key = {int(k): np.array([round(x[i, 0], 6), round(x[i, 1], 6), round(x[i, 2], 6)]) for i, k in enumerate(keys)}
    pts = np.array([by_key[k] for k in sorted(by_key)])
    c = np.array([by_key[k] for k in seed_keys])
    # eps 0 never stops early, so all 12 rounds run.
    for _ in range(12):
        d2 = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d2.argmin(axis=1)
        new = np.array([pts[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(3)])
        shift = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if shift < 0.0:
            break
    assert np.allclose([r.centroid for r in got], c, atol=1e-9)
