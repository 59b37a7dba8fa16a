"""Helpers shared by the tests: DuckDB over the Parquet tables, and result comparison."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np

PROJECT_TABLES = ["datasets", "feature_rows", "seed_centroids", "point_files", "point_lines", "run_requests"]


def duck(sql: str, base_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every project table of ``base_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted, rounded tuples."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sorted_rows(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, duck_rows: list[tuple]) -> None:
    left = rows_of(spark_df)
    right = sorted_rows(duck_rows)
    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert a == b, (a, b)


def distances(x, y):
    return np.sqrt(((x[:, None, :] - y[None, :, :]) ** 2).sum(axis=2))


def fitted(x, centroids, max_iter=400, eps=0.001):
    for _ in range(max_iter):
        labels = distances(x, centroids).argmin(axis=1)
        new = np.array([x[labels == c].mean(axis=0) if (labels == c).any() else centroids[c] for c in range(len(centroids))])
        shift = np.sqrt(((new - centroids) ** 2).sum(axis=1)).max()
        centroids = new
        if shift < eps:
            break
    return centroids


def silhouettes(x, labels):
    """Silhouette of every point and the nearest other label."""
    d, out = distances(x, x), []
    for i, own in enumerate(labels):
        means = [(d[i, labels == c].mean(), c) for c in np.unique(labels) if c != own]
        b, other = min(means)
        mates = (labels == own).sum() - 1
        a = d[i, labels == own].sum() / mates if mates else 0.0
        out.append((0.0 if not mates or max(a, b) == 0 else (b - a) / max(a, b), other))
    return out
