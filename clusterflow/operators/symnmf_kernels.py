"""All SymNMF updates of one group whose W fits into a task, in NumPy.

The update and the rule for stopping are those of ``symnmf``. This module imports only NumPy, PyArrow
and its neighbour ``tile_kernels``; both are shipped to Python workers by value.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from . import tile_kernels as K

# Rows of W made at once, so that little is held besides W.
PART_ROWS = 256


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in vectors.chunks])
    return flat.reshape(len(vectors), -1)


def of_points(points: pa.Table, ids: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """W H for the similarity graph of ``points``, whose ``aux`` holds degree^-1/2."""
    order = np.argsort(points.column("id").to_numpy())
    x, scale = _matrix(points.column("features"))[order], _matrix(points.column("aux"))[order]
    w = np.empty((len(x), len(x)))
    for at in range(0, len(x), PART_ROWS):
        part = slice(at, at + PART_ROWS)
        w[part] = np.exp(-K.sq_distances(x[part], x) / 2.0) * scale[part] * scale.T
    np.fill_diagonal(w, 0.0)
    return lambda h: w @ h


def of_cells(cells: pa.Table, ids: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """W H for a graph given as cells ``(i, j, value)``."""
    i, j = (np.searchsorted(ids, cells.column(c).to_numpy()) for c in ("i", "j"))
    value = cells.column("value").to_numpy()
    return lambda h: np.stack([np.bincount(i, value * h[j, c], len(ids)) for c in range(h.shape[1])], axis=1)


def fit_group(products: Callable, schema: pa.Schema, max_updates: int, tol: float, beta: float):
    """Kernel updating the factors ``(g, id, h)`` of a group until they settle."""

    def kernel(rows: pa.Table, factors: pa.Table) -> pa.Table:
        if not factors.num_rows:
            return schema.empty_table()
        order = np.argsort(factors.column("id").to_numpy())
        ids, h = factors.column("id").to_numpy()[order], _matrix(factors.column("h"))[order]
        w_times = products(rows, ids) if rows.num_rows else np.zeros_like
        updates, converged = 0, False
        while updates < max_updates and not converged:
            below = h @ (h.T @ h)
            ratio = np.divide(w_times(h), below, out=np.ones_like(h), where=below != 0)
            after = h * (1 - beta + beta * ratio)
            change = ((after - h) ** 2).sum()
            h, updates, converged = after, updates + 1, bool(change < tol)
        n = len(ids)
        columns = [factors.column("g").combine_chunks().take(pa.array(order)), ids, pa.array(h.tolist(), schema.field("h").type)]
        return pa.Table.from_arrays([*map(pa.array, columns), pa.array([updates] * n, pa.int32()), pa.array([converged] * n)], schema=schema)

    return kernel
