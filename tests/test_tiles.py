"""How pairs of blocks are dealt."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from clusterflow.operators import graph, tiles
from clusterflow.operators.tiles import tile_list
from clusterflow.runtime import materialize


def test_every_pair_of_blocks_once_and_evenly(spark):
    counts = spark.createDataFrame([(n, n, n) for n in range(1, 12)], "g long, n long, nb int")
    got = [tuple(r) for r in tile_list(counts).collect()]
    assert sorted((g, *sorted(pair)) for g, *pair in got) == [(n, i, j) for n in range(1, 12) for i in range(n) for j in range(i, n)]
    for n in range(1, 12):
        for side in (1, 2):
            tiles = Counter(r[side] for r in got if r[0] == n)
            assert len(tiles) == n
            assert max(tiles.values()) - min(tiles.values()) <= 1


def spread_out() -> dict[int, np.ndarray]:
    """Towns of points along two coordinates, one point far off, and a group in one place."""
    rng = np.random.default_rng(8)
    towns = np.array([(x, 1.5, y) for x in (-300.0, 0.0, 90.0, 4000.0) for y in (-50.0, 50.0)])
    return {1: np.vstack([np.repeat(towns, 12, axis=0) + rng.normal(size=(96, 3)), [[1e200, 0.0, -1e200]]]), 2: rng.normal(size=(30, 2))}


def test_far_blocks_never_meet(spark):
    groups = spread_out()
    rows = [(g, i, [float(v) for v in x]) for g, points in groups.items() for i, x in enumerate(points)]
    points = spark.createDataFrame(rows, "g long, id long, features array<double>")
    blocks, counts = tiles.point_blocks(materialize(tiles.placed(points, 6)), 6)
    near = {tuple(r) for r in tiles.near_tiles(blocks, counts).collect()}
    whole = {tuple(r) for r in tile_list(counts).collect()}
    held = {(r["g"], r["b"]): r["ids"] for r in blocks.collect()}
    assert sorted(i for (g, _), ids in held.items() for i in ids if g == 1) == list(range(97))
    assert near < whole
    assert len([t for t in near if t[0] == 1]) < len([t for t in whole if t[0] == 1]) / 3
    assert {t for t in near if t[0] == 2} == {t for t in whole if t[0] == 2}
    for g, i, j in whole - near:
        a, b = groups[g][held[g, i]], groups[g][held[g, j]]
        with np.errstate(over="ignore"):
            assert not np.exp(-((a[:, None] - b[None]) ** 2).sum(axis=2) / 2).any()


def test_sums_over_near_tiles_equal_those_over_all(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 6)
    paired = []
    monkeypatch.setattr(tiles, "near_tiles", lambda *x, near=tiles.near_tiles: paired.append(near(*x)) or paired[-1])
    groups = {g: x[:96] for g, x in spread_out().items()}
    rows = [(g, i, [float(v) for v in x]) for g, points in groups.items() for i, x in enumerate(points)]
    points = spark.createDataFrame(rows, "g long, id long, features array<double>")
    scale = graph.inverse_sqrt_degrees(materialize(graph.degrees(points)))
    degrees = {(r["g"], r["id"]): r["value"] ** -2 for r in scale.collect()}
    totals = {r["g"]: r for r in graph.norm_totals(points, scale).collect()}
    for g, x in groups.items():
        a = np.exp(-((x[:, None] - x[None]) ** 2).sum(axis=2) / 2)
        np.fill_diagonal(a, 0)
        d = a.sum(axis=1)
        w = a / np.sqrt(d[:, None] * d[None])
        assert [degrees[g, i] for i in range(len(x))] == pytest.approx(d.tolist(), rel=1e-9)
        assert totals[g]["sum_w"] == pytest.approx(w.sum())
        assert totals[g]["sum_sq_diff"] == pytest.approx(((a - w) ** 2).sum())
    assert len(paired) == 2
