"""NumPy kernels that multiply and add blocks of matrices inside ``mapInArrow``.

This module imports only NumPy and PyArrow; it is shipped to Python workers by value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _array(batch: pa.RecordBatch, name: str, row: int, kind: type) -> np.ndarray:
    return np.asarray(batch.column(name)[row].values, dtype=kind)


def multiply(side: int):
    """Kernel over pairs of blocks ``(job_id, bi, bj, i, p, x, q, j, y)``.

    Emits ``(job_id, bi, bj, places, totals)`` with ``place = i * side + j`` for every place in which
    two stored cells meet. Only rows and columns with cells take part, so thin blocks cost little.
    """

    def kernel(batches):
        for batch in batches:
            for r in range(batch.num_rows):
                i, p, q, j = (_array(batch, name, r, np.int64) for name in ("i", "p", "q", "j"))
                inner = np.intersect1d(p, q)
                if not len(inner):
                    continue
                left, right = np.isin(p, inner), np.isin(q, inner)
                rows, at_i = np.unique(i[left], return_inverse=True)
                cols, at_j = np.unique(j[right], return_inverse=True)
                a, b = np.zeros((len(rows), len(inner))), np.zeros((len(inner), len(cols)))
                stored_a, stored_b = np.zeros(a.shape, np.float32), np.zeros(b.shape, np.float32)
                where_a, where_b = (at_i, np.searchsorted(inner, p[left])), (np.searchsorted(inner, q[right]), at_j)
                a[where_a], stored_a[where_a] = _array(batch, "x", r, np.float64)[left], 1
                b[where_b], stored_b[where_b] = _array(batch, "y", r, np.float64)[right], 1
                met = stored_a @ stored_b > 0
                places = (rows[:, None] * side + cols[None, :])[met]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name).slice(r, 1) for name in ("job_id", "bi", "bj")),
                        pa.array([places.astype(np.int32)], pa.list_(pa.int32())),
                        pa.array([(a @ b)[met]], pa.list_(pa.float64())),
                    ],
                    names=["job_id", "bi", "bj", "places", "totals"],
                )

    return kernel


def add_up(side: int):
    """Kernel over the parts of ``multiply``, those of one block in a row: its cells ``(job_id, i, j, value)``."""

    def cells(block: tuple[int, int, int], totals: np.ndarray, met: np.ndarray) -> pa.RecordBatch:
        job, bi, bj = block
        places = np.flatnonzero(met)
        columns = [np.full(len(places), job), bi * side + places // side, bj * side + places % side, totals[places]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["job_id", "i", "j", "value"])

    def kernel(batches):
        block = totals = met = None
        for batch in batches:
            keys = zip(*(batch.column(name).to_pylist() for name in ("job_id", "bi", "bj")), strict=True)
            for r, key in enumerate(keys):
                if key != block:
                    if block:
                        yield cells(block, totals, met)
                    block, totals, met = key, np.zeros(side * side), np.zeros(side * side, bool)
                places = _array(batch, "places", r, np.int64)
                totals[places] += _array(batch, "totals", r, np.float64)
                met[places] = True
        if block:
            yield cells(block, totals, met)

    return kernel
