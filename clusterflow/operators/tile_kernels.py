"""NumPy kernels run inside ``mapInArrow`` on tiles of point pairs.

A tile row holds two blocks of one group: ``ids_i``/``x_i``/``aux_i`` and
``ids_j``/``x_j``/``aux_j``, with vectors flattened row-major. A tile with
``bi == bj`` pairs a block with itself. Every kernel reads one tile at a time, so memory per
task is a few block-sized matrices however large the group is.

Squared distances are summed coordinate by coordinate; the ``|a|^2 + |b|^2 - 2ab`` shortcut
would lose precision for nearby points.

This module imports only NumPy and PyArrow; it is shipped to Python workers by value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _block(batch: pa.RecordBatch, r: int, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    ids = np.asarray(batch.column(f"ids_{side}")[r].values, dtype=np.int64)
    n = len(ids)
    x = np.asarray(batch.column(f"x_{side}")[r].values, dtype=np.float64)
    x = x.reshape(n, -1) if n else x.reshape(0, 0)
    aux = None
    if f"aux_{side}" in batch.schema.names:
        a = batch.column(f"aux_{side}")[r]
        if a.is_valid:
            aux = np.asarray(a.values, dtype=np.float64)
            aux = aux.reshape(n, -1) if n else aux.reshape(0, 0)
    return ids, x, aux


def sq_distances(xi: np.ndarray, xj: np.ndarray) -> np.ndarray:
    """``n_i x n_j`` squared Euclidean distances, summed one coordinate at a time."""
    out = np.zeros((xi.shape[0], xj.shape[0]), dtype=np.float64)
    for c in range(xi.shape[1]):
        diff = xi[:, c, None] - xj[None, :, c]
        out += diff * diff
    return out


def bounding_boxes(batches):
    """Least and greatest value of every coordinate per block: ``(g, b, low, high)``."""
    for batch in batches:
        points = [np.asarray(x.values, dtype=np.float64).reshape(len(ids.values), -1) for ids, x in zip(batch.column("ids"), batch.column("x"), strict=True)]
        edges = [pa.array([edge(x, axis=0) for x in points], type=pa.list_(pa.float64())) for edge in (np.min, np.max)]
        yield pa.RecordBatch.from_arrays([batch.column("g"), batch.column("b"), *edges], names=["g", "b", "low", "high"])


def _tiles(batches):
    """Yield ``(g, same_block, ids_i, x_i, aux_i, ids_j, x_j, aux_j)`` for every tile."""
    for batch in batches:
        g = batch.column("g").to_numpy(zero_copy_only=False)
        bi = batch.column("bi").to_numpy(zero_copy_only=False)
        bj = batch.column("bj").to_numpy(zero_copy_only=False)
        for r in range(batch.num_rows):
            ids_i, x_i, a_i = _block(batch, r, "i")
            ids_j, x_j, a_j = _block(batch, r, "j")
            yield int(g[r]), bool(bi[r] == bj[r]), ids_i, x_i, a_i, ids_j, x_j, a_j


def _cells(g: int, i: np.ndarray, j: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(i), g, dtype=np.int64)), pa.array(i), pa.array(j), pa.array(v)],
        names=["g", "i", "j", "value"],
    )


def _similarity(d2: np.ndarray, ids_i: np.ndarray, ids_j: np.ndarray) -> np.ndarray:
    a = np.exp(-d2 / 2.0)
    a[ids_i[:, None] == ids_j[None, :]] = 0.0
    return a


def pair_cells(kind: str):
    """Kernel emitting matrix cells ``(g, i, j, value)``.

    ``kind`` is ``sq`` (squared distance, each unordered pair once with i < j), ``sym``
    (similarity for every ordered pair i != j) or ``norm`` (similarity scaled by the
    ``aux`` value r = degree^-1/2 of both points, every ordered pair i != j).
    """

    def kernel(batches):
        for g, same, ids_i, x_i, a_i, ids_j, x_j, a_j in _tiles(batches):
            d2 = sq_distances(x_i, x_j)
            ii = np.broadcast_to(ids_i[:, None], d2.shape)
            jj = np.broadcast_to(ids_j[None, :], d2.shape)
            if kind == "sq":
                keep = ii < jj if same else np.ones(d2.shape, dtype=bool)
                lo, hi = np.minimum(ii, jj)[keep], np.maximum(ii, jj)[keep]
                yield _cells(g, lo, hi, d2[keep])
                continue
            v = _similarity(d2, ids_i, ids_j)
            if kind == "norm":
                v = v * a_i[:, 0][:, None] * a_j[:, 0][None, :]
            keep = ii != jj
            yield _cells(g, ii[keep], jj[keep], v[keep])
            if not same:
                yield _cells(g, jj[keep], ii[keep], v[keep])

    return kernel


def row_sums(batches):
    """Per point and tile: the sum of its similarities, as ``(g, id, degree)``."""
    for g, same, ids_i, x_i, _, ids_j, x_j, _ in _tiles(batches):
        a = _similarity(sq_distances(x_i, x_j), ids_i, ids_j)
        for ids, sums in [(ids_i, a.sum(axis=1))] if same else [(ids_i, a.sum(axis=1)), (ids_j, a.sum(axis=0))]:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), g)), pa.array(ids), pa.array(sums)], names=["g", "id", "degree"])


def point_stats(batches):
    """Per point and tile: similarity row sum and the smallest squared distance to another
    point. Emits ``(g, id, degree, nearest_sq)``; sums and minima over tiles give the totals."""
    for g, same, ids_i, x_i, _, ids_j, x_j, _ in _tiles(batches):
        d2 = sq_distances(x_i, x_j)
        a = _similarity(d2, ids_i, ids_j)
        d2 = np.where(ids_i[:, None] == ids_j[None, :], np.inf, d2)
        ids = [ids_i]
        deg = [a.sum(axis=1)]
        near = [d2.min(axis=1) if d2.shape[1] else np.full(len(ids_i), np.inf)]
        if not same:
            ids.append(ids_j)
            deg.append(a.sum(axis=0))
            near.append(d2.min(axis=0) if d2.shape[0] else np.full(len(ids_j), np.inf))
        ids_all = np.concatenate(ids)
        near_all = np.concatenate(near)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(ids_all), g, dtype=np.int64)),
                pa.array(ids_all),
                pa.array(np.concatenate(deg)),
                pa.array(np.where(np.isinf(near_all), np.nan, near_all), mask=np.isinf(near_all)),
            ],
            names=["g", "id", "degree", "nearest_sq"],
        )


def norm_totals(batches):
    """Per tile: the sum of W over its cells and the sum of (A - W)^2, with off-diagonal
    tiles counted twice for the mirrored half. Emits ``(g, sum_w, sum_sq_diff)``."""
    for g, same, ids_i, x_i, a_i, ids_j, x_j, a_j in _tiles(batches):
        a = _similarity(sq_distances(x_i, x_j), ids_i, ids_j)
        w = a * a_i[:, 0][:, None] * a_j[:, 0][None, :]
        factor = 1.0 if same else 2.0
        diff = a - w
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([g], type=pa.int64()),
                pa.array([factor * float(w.sum())]),
                pa.array([factor * float((diff * diff).sum())]),
            ],
            names=["g", "sum_w", "sum_sq_diff"],
        )


def w_times_h(batches):
    """Per tile: partial rows of W H. ``aux`` holds ``[r, h_0 .. h_{k-1}]`` per point.
    Emits ``(g, id, c, value)``; sums over tiles give (W H)[id][c]."""
    for g, same, ids_i, x_i, a_i, ids_j, x_j, a_j in _tiles(batches):
        a = _similarity(sq_distances(x_i, x_j), ids_i, ids_j)
        w = a * a_i[:, 0][:, None] * a_j[:, 0][None, :]
        parts = [(ids_i, w @ a_j[:, 1:])]
        if not same:
            parts.append((ids_j, w.T @ a_i[:, 1:]))
        for ids, wh in parts:
            n, k = wh.shape
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n * k, g, dtype=np.int64)),
                    pa.array(np.repeat(ids, k)),
                    pa.array(np.tile(np.arange(k, dtype=np.int32), n)),
                    pa.array(wh.reshape(-1)),
                ],
                names=["g", "id", "c", "value"],
            )


def gram_partials(batches):
    """Per batch of ``(g, features)`` rows: the partial Gram matrix X^T X of each group.
    Emits ``(g, i, j, value)``; sums over batches give the full matrix."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        g = batch.column("g").to_numpy(zero_copy_only=False)
        feats = batch.column("features")
        for key in np.unique(g):
            rows = np.nonzero(g == key)[0]
            x = np.stack([np.asarray(feats[int(r)].values, dtype=np.float64) for r in rows])
            gram = x.T @ x
            d = gram.shape[0]
            ii, jj = np.divmod(np.arange(d * d, dtype=np.int64), d)
            yield _cells(int(key), ii, jj, gram.reshape(-1))
