"""Lloyd k-means, seeding and the clean-points stream against brute-force versions."""

from __future__ import annotations

import glob
import os
import shutil

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from support import distances, duck

from clusterflow.operators import kmeans as km
from clusterflow.plans import datasets as ds
from clusterflow.plans import datasets_sql as sql
from clusterflow.streaming import clean_points as cp


def numpy_lloyd(x, c, max_iter=400, eps=0.001):
    c = c.copy()
    rounds, converged, labels = 0, False, None
    for _ in range(max_iter):
        d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        labels = d2.argmin(axis=1)
        new = np.array([x[labels == j].mean(axis=0) if (labels == j).any() else c[j] for j in range(len(c))])
        shift = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        rounds += 1
        if shift < eps:
            converged = True
            break
    return c, rounds, converged, labels


@pytest.fixture(params=["in tasks", "in rounds"])
def way(request, monkeypatch):
    """How groups are fitted: each in a task of its own, or all together in one job per round."""
    if request.param == "in rounds":
        monkeypatch.setattr(km, "TASK_VALUES", 0)
    return request.param


def test_lloyd_matches_numpy_with_ties_and_empty_clusters(spark, way):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(size=(20, 2)), rng.normal(loc=5, size=(20, 2))])
    seeds = np.array([[0.0, 0.0], [0.0, 0.0], [5.0, 5.0], [100.0, 100.0]])  # a tie and an empty cluster
    pts = spark.createDataFrame([(1, [float(v) for v in row]) for row in x], "g long, features array<double>")
    sd = spark.createDataFrame(
        [(1, j, [float(v) for v in seeds[j]]) for j in range(len(seeds))], "g long, cluster int, centroid array<double>"
    )
    result = km.lloyd(pts, sd, ["g"], 400, 0.001)
    got = sorted(result.model.collect(), key=lambda r: r.cluster)
    c, rounds, converged, _ = numpy_lloyd(x, seeds)
    assert np.allclose([r.centroid for r in got], c, atol=1e-9)
    assert got[0].rounds == rounds and got[0].converged == converged
    assert got[3].centroid == [100.0, 100.0]


def test_groups_that_stop_apart_resume_and_have_wide_vectors(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(km, "TASK_VALUES", 0)
    rng = np.random.default_rng(5)
    # A small wide group runs on while a large one, on two places only, stops early.
    line = np.sort(rng.uniform(0, 100, size=60))
    groups = {1: np.outer(line, np.ones(300)), 2: np.repeat([[0.0, 0.0], [9.0, 9.0]], 100, axis=0)}
    rows = [(g, p.tolist()) for g, x in groups.items() for p in x]
    pts = spark.createDataFrame(rows, "g long, features array<double>")
    seeds = {1: groups[1][:3], 2: groups[2][[0, 150]]}
    sd = spark.createDataFrame([(g, j, p.tolist()) for g, s in seeds.items() for j, p in enumerate(s)], "g long, cluster int, centroid array<double>")
    whole, stopped = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "stopped")

    def fit(folder):
        return {(r.g, r.cluster): r for r in km.lloyd(pts, sd, ["g"], work_dir=folder).centroids().collect()}

    got = fit(whole)
    for g, x in groups.items():
        c, rounds, converged, _ = numpy_lloyd(x, seeds[g])
        for j, centre in enumerate(c):
            assert np.allclose(got[g, j].centroid, centre, atol=1e-9)
            assert (got[g, j].rounds, got[g, j].converged) == (rounds, converged)
    assert got[1, 0].rounds > 2 > got[2, 0].rounds
    for n in (0, 1):
        shutil.copytree(os.path.join(whole, f"round={n}"), os.path.join(stopped, f"round={n}"))
    assert fit(stopped) == got
    # The wide group in rounds, the other one in a task.
    monkeypatch.setattr(km, "TASK_VALUES", 1000)
    both = fit(os.path.join(scratch_dir, "both"))
    assert both.keys() == got.keys()
    for key, r in both.items():
        assert np.allclose(r.centroid, got[key].centroid, atol=1e-9)
        assert (r.rounds, r.converged) == (got[key].rounds, got[key].converged)


def test_tiny_coordinates_move_until_they_stand_still(spark, way):
    x = np.random.default_rng(9).uniform(0, 1e-12, size=(200, 1))
    pts = spark.createDataFrame([(1, p) for p in x.tolist()], "g long, features array<double>")
    sd = spark.createDataFrame([(1, j, p) for j, p in enumerate(x[:4].tolist())], "g long, cluster int, centroid array<double>")
    got = sorted(km.lloyd(pts, sd, ["g"], 60, 0.0).centroids().collect(), key=lambda r: r.cluster)
    centres = numpy_lloyd(x, x[:4], 60, 0.0)[0]
    assert np.allclose([r.centroid for r in got], centres, rtol=1e-9, atol=0)
    assert {(r.rounds, r.converged) for r in got} == {(60, False)}


def test_kmeans_first_k_matches_numpy(spark, sf001):
    clean = {}
    for r in duck(sql.CLEAN_POINTS, sf001):
        clean.setdefault(r[1], []).append((r[0], r[2]))
    ks = {d: k for d, k in duck("SELECT dataset_id, coalesce(target_k, 3) FROM datasets", sf001)}
    model = {}
    for r in ds.kmeans_first_k(spark, sf001).collect():
        model.setdefault(r.dataset_id, {})[r.cluster] = r
    for d, pts in clean.items():
        pts.sort()
        x = np.array([p[1] for p in pts])
        k = ks[d]
        c, rounds, converged, _ = numpy_lloyd(x, x[:k])
        got = model[d]
        assert np.allclose([got[j].centroid for j in range(k)], c, atol=1e-9)
        assert got[0].rounds == rounds
        d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        sizes = np.bincount(d2.argmin(axis=1), minlength=k)
        assert [got[j].size for j in range(k)] == list(sizes)


def test_kmeans_pp_seeds_laws(spark, sf001):
    seeds = ds.kmeans_pp_seeds(spark, sf001, seed=7).collect()
    again = ds.kmeans_pp_seeds(spark, sf001, seed=7).collect()
    assert sorted(seeds) == sorted(again)
    by_ds = {}
    for r in seeds:
        by_ds.setdefault(r.dataset_id, []).append(r)
    for rows in by_ds.values():
        rows.sort(key=lambda r: r.cluster)
        assert len({r.point_id for r in rows}) == len(rows)
        for i in range(1, len(rows)):
            chosen = np.array([r.centroid for r in rows[:i]])
            assert ((chosen - np.array(rows[i].centroid)) ** 2).sum(axis=1).min() > 0


def test_seed_probabilities_sum_to_one(spark, sf001):
    probs = ds.seed_probabilities(spark, sf001)
    totals = probs.groupBy("dataset_id").agg(F.sum("probability").alias("p")).collect()
    assert all(abs(r.p - 1.0) < 1e-9 for r in totals)


def test_stream_equals_batch_across_micro_batches(spark, sf001, scratch_dir):
    # Feed the rows as several files in ingestion order, one file per micro-batch.
    src = os.path.join(scratch_dir, "rows")
    os.makedirs(src)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW fr AS SELECT * FROM read_parquet('{sf001}/feature_rows.parquet')")
    edges = [r[0] for r in con.execute("SELECT quantile_disc(ingested_at, [0.25, 0.5, 0.75]) FROM fr").fetchall()][0]
    bounds = [None, *edges, None]
    for n in range(len(bounds) - 1):
        lo, hi = bounds[n], bounds[n + 1]
        cond = " AND ".join(
            c for c in [f"ingested_at > '{lo}'" if lo else "", f"ingested_at <= '{hi}'" if hi else ""] if c
        )
        con.execute(f"COPY (SELECT * FROM fr WHERE {cond}) TO '{src}/part-{n}.parquet' (FORMAT parquet)")
    datasets = spark.read.parquet(f"{sf001}/datasets.parquet")
    seeds = spark.read.parquet(f"{sf001}/seed_centroids.parquet").select(
        "dataset_id", F.col("cluster").cast("int").alias("cluster"), "centroid"
    )
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    cp.start(spark, src, datasets, seeds, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert len(glob.glob(os.path.join(out, "changes", "batch_id=*"))) == 4
    # A restart finds nothing new and changes nothing.
    cp.start(spark, src, datasets, seeds, out, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = sorted((r.point_id, tuple(r.features)) for r in cp.clean_points(spark, out).collect())
    batch = sorted((r[0], tuple(r[2])) for r in duck(sql.CLEAN_POINTS, sf001))
    assert streamed == batch
    assigned = sorted(tuple(r) for r in cp.assignments(spark, out).collect())
    expected = sorted(tuple(r) for r in ds.assign_to_seed_centroids(spark, sf001).collect())
    assert [a[:3] for a in assigned] == [e[:3] for e in expected]
    counts = cp.hourly_counts(spark, out).agg(F.sum("points")).first()[0]
    assert counts == len(expected)


def numpy_daily(days, x, seeds):
    out = {}
    c = seeds.copy()
    for day in range(days.min(), days.max() + 1):
        part = x[days <= day]
        c, _, _, _ = numpy_lloyd(part, c)
        d2 = ((part[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        sizes = np.bincount(d2.argmin(axis=1), minlength=len(c))
        for j in range(len(c)):
            out[(day, j)] = (c[j], sizes[j])
    return out


def test_daily_refit_matches_numpy(spark, scratch_dir, way):
    rng = np.random.default_rng(21)
    groups = {}
    rows = []
    for g, n_days in [(1, 5), (2, 3)]:
        days = np.sort(rng.integers(100, 100 + n_days, size=25))
        days[0], days[-1] = 100, 100 + n_days - 1
        x = np.vstack([rng.normal(size=(13, 2)), rng.normal(loc=6, size=(12, 2))])
        groups[g] = (days, x)
        rows += [(g, int(d), [float(v) for v in p]) for d, p in zip(days, x)]
    # Day 102 of group 1 may have no points; the fit still runs for it.
    pts = spark.createDataFrame(rows, "g long, day int, features array<double>")
    seeds = np.array([[0.0, 0.0], [1.0, 1.0]])
    sd = spark.createDataFrame(
        [(g, j, [float(v) for v in seeds[j]]) for g in groups for j in range(2)], "g long, cluster int, centroid array<double>"
    )
    work = os.path.join(scratch_dir, "daily")
    got = {(r.g, r.day, r.cluster): r for r in km.lloyd_daily(pts, sd, ["g"], work_dir=work).models.collect()}
    n = 0
    for g, (days, x) in groups.items():
        for (day, j), (c, size) in numpy_daily(days, x, seeds).items():
            r = got[(g, day, j)]
            assert np.allclose(r.centroid, c, atol=1e-9) and r.size == size
            n += 1
    assert n == len(got)
    # Running again on the finished folder resumes at its end and changes nothing.
    again = {(r.g, r.day, r.cluster): r.size for r in km.lloyd_daily(pts, sd, ["g"], work_dir=work).models.collect()}
    assert again == {k: v.size for k, v in got.items()}


def test_points_are_packed_by_group_and_day(spark, monkeypatch):
    monkeypatch.setattr(km.kmeans_kernels, "PACKED_ROWS", 30)
    rows = [(i % 3, (i * 7) % 5, [float(i), float(-i)]) for i in range(200)]
    points = spark.createDataFrame(rows, "g long, day int, features array<double>")
    blocks = km._packed_points(points.coalesce(1), ["g"]).collect()
    found = [(b.g, day, b.x[2 * i : 2 * i + 2]) for b in blocks for i, day in enumerate(b.days)]
    assert sorted(found) == sorted(rows)
    assert len(blocks) == 9 and all(b.n <= 30 and b.days == sorted(b.days) for b in blocks)


def test_most_rounds_run_on_undecided_points(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(km, "TASK_VALUES", 0)
    rng = np.random.default_rng(8)
    x, seeds = rng.uniform(0, 100, size=(6000, 2)), np.array([[1.0, 1.0], [2.0, 2.0], [3.0, 1.0], [90.0, 5.0], [5.0, 4.0]])
    days = np.sort(rng.integers(100, 130, size=len(x)))
    pts = spark.createDataFrame([(1, int(d), p) for d, p in zip(days, x.tolist())], "g long, day int, features array<double>")
    sd = spark.createDataFrame([(1, j, p) for j, p in enumerate(seeds.tolist())], "g long, cluster int, centroid array<double>")
    got = sorted(km.lloyd(pts, sd, ["g"], work_dir=os.path.join(scratch_dir, "all")).centroids().collect(), key=lambda r: r.cluster)
    c, rounds, converged, _ = numpy_lloyd(x, seeds)
    assert np.allclose([r.centroid for r in got], c, atol=1e-9)
    assert {(r.rounds, r.converged) for r in got} == {(rounds, converged)}
    jobs = len(glob.glob(os.path.join(scratch_dir, "all", "round=*"))) - 1
    assert 3 * jobs < 2 * rounds
    daily = {(r.day, r.cluster): r for r in km.lloyd_daily(pts, sd, ["g"], work_dir=os.path.join(scratch_dir, "daily")).models.collect()}
    expected, rounds = numpy_daily(days, x, seeds), 0
    for day in range(100, 130):
        seeds, more, *_ = numpy_lloyd(x[days <= day], seeds)
        rounds += more
    assert daily.keys() == expected.keys()
    for key, (centroid, size) in expected.items():
        assert np.allclose(daily[key].centroid, centroid, atol=1e-9) and daily[key].size == size
    jobs = len(glob.glob(os.path.join(scratch_dir, "daily", "state", "step=*"))) - 1
    assert 3 * jobs < 2 * rounds


def test_inertia_of_several_models_of_the_same_points(spark):
    rng = np.random.default_rng(7)
    # The groups differ in width, and the last one has no model.
    groups = {1: rng.normal(size=(500, 3)), 2: rng.normal(size=(40, 1)), 3: np.ones((5, 2)), 4: np.ones((5, 2))}
    rows = [(g, x.tolist()) for g, points in groups.items() for x in points]
    points = spark.createDataFrame(rows, "g long, features array<double>").repartition(7)
    models = {(g, k): groups[g][:k] for g in (1, 2, 3) for k in (1, 4)}
    centroids = spark.createDataFrame([(g, k, c, x.tolist()) for (g, k), m in models.items() for c, x in enumerate(m)], "g long, k int, cluster int, centroid array<double>")
    found = {(r.g, r.k): r.inertia for r in km.inertia(points, centroids, ["g", "k"], point_cols=["g"]).collect()}
    assert found == pytest.approx({key: (distances(groups[key[0]], m).min(axis=1) ** 2).sum() for key, m in models.items()})
    assert found[3, 1] == 0
