"""Matrix products and the seeding report on small built tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from clusterflow.operators import products as pr
from clusterflow.operators.products import judged_products, products
from clusterflow.plans import datasets as ds
from clusterflow.sources import point_files as pf


def test_products_and_their_refusals(spark):
    rng = np.random.default_rng(3)
    x, y = (rng.integers(-2, 3, size) * 1.0 for size in ((5, 7), (7, 4)))
    cells = [(m, i, j, float(v)) for m, a in ((1, x), (2, y)) for (i, j), v in np.ndenumerate(a) if v]
    cells += [(1, 0, 0, 1.5), (3, 9, 0, 1.0), (4, 0, 0, float("inf"))]
    x[0, 0] += 1.5
    shapes = spark.createDataFrame([(1, 5, 7), (2, 7, 4), (3, 7, 4), (4, 7, 4)], "matrix_id long, n_rows long, n_cols long")
    table = spark.createDataFrame(cells, "matrix_id long, i long, j long, value double")
    jobs = spark.createDataFrame([(1, 1, 2), (2, 2, 1), (3, 1, 3), (4, 1, 4), (5, 1, 99)], "job_id long, left_id long, right_id long")
    judged = judged_products(jobs, shapes, table)
    assert {r["job_id"] for r in judged.filter("reason is not null").collect()} == {2, 3, 4, 5}
    got = np.zeros((5, 4))
    for r in products(judged, table).collect():
        assert r["job_id"] == 1
        got[r["i"], r["j"]] = r["value"]
    assert np.allclose(got, x @ y)


@pytest.mark.parametrize("share", [0.02, 0.3, 1.0])
def test_products_over_many_blocks(spark, monkeypatch, share):
    monkeypatch.setattr(pr, "BLOCK_SIDE", 8)
    rng = np.random.default_rng(4)
    x, y = (rng.integers(1, 9, size) * (rng.random(size) < share) * rng.choice([-1.0, 1.0], size) for size in ((37, 50), (50, 19)))
    cells = spark.createDataFrame([(m, i, j, float(v)) for m, a in ((1, x), (2, y)) for (i, j), v in np.ndenumerate(a) if v], "matrix_id long, i long, j long, value double")
    judged = spark.createDataFrame([(5, 1, 2, None), (6, 1, 2, None), (7, 2, 1, "the shapes don't fit")], "job_id long, left_id long, right_id long, reason string")
    rows = products(judged, cells).collect()
    # A place has a row if two stored cells meet in it, also if the sum is 0.
    met = (x != 0).astype(int) @ (y != 0).astype(int) > 0
    expected = {(job, int(i), int(j)): (x @ y)[i, j] for job in (5, 6) for i, j in np.argwhere(met)}
    assert len(rows) == len(expected)
    assert {(r["job_id"], r["i"], r["j"]): r["value"] for r in rows} == expected


def test_seeding_report_says_why_seeding_fails(spark, tmp_path):
    day = dt.datetime(2026, 1, 2)
    kinds = {1: [0.0, 1.0, 2.0, 3.0], 2: [0.0, 1.0], 3: [0.0, 0.0, 1.0, 1.0]}
    rows = [(d * 100 + i, d, [v], None, "api", day, day) for d, values in kinds.items() for i, v in enumerate(values)]
    schema = "point_id long, dataset_id long, features array<double>, tag int, source string, recorded_at timestamp, ingested_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "feature_rows.parquet"))
    specs = [(d, "n", 1, None, day, None) for d in (1, 2, 3, 4)]
    schema = "dataset_id long, name string, dims int, target_k int, created_at timestamp, notes string"
    spark.createDataFrame(specs, schema).write.parquet(str(tmp_path / "datasets.parquet"))
    got = {r["dataset_id"]: tuple(r)[1:] for r in ds.seeding_report(spark, str(tmp_path)).collect()}
    assert got == {1: (3, 4, 4, "ok"), 2: (3, 2, 2, "too few points"), 3: (3, 4, 2, "zero weight"), 4: (3, 0, 0, "too few points")}


def test_only_one_carriage_return_is_dropped(spark):
    files = spark.createDataFrame([(1, "points")], "file_id long, kind string")
    lines = spark.createDataFrame([(1, 1, "1,2\r"), (1, 2, "1,2\r\r")], "file_id long, line_no long, text string")
    assert {r["line_no"]: r["bad"] for r in pf.parse_lines(files, lines).collect()} == {1: False, 2: True}
