"""Lloyd k-means in NumPy: all rounds of a group whose points fit into a task, or a task's share of one round.

Rounds, ties, empty clusters and stopping are those of ``kmeans.lloyd``. This module imports only
NumPy and PyArrow; it is shipped to Python workers by value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Points whose distances to all centroids are held at once.
BLOCK_ROWS = 8192
# Points that are read before they are gathered by group, and the most in one block of a group.
HELD_ROWS = 200_000
PACKED_ROWS = 16_384
# Fewer points than this are all assigned in every round.
PARTED_ROWS = 2048
# Rounding in distances, as a part of them.
ROUNDING = 1e-12


def nearest_two(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest centroid of every row, ties to the lowest, and the squared distances to it and to the next one."""
    found, least, second = np.zeros(len(x), np.int64), np.full(len(x), np.inf), np.full(len(x), np.inf)
    for at in range(0, len(x), BLOCK_ROWS):
        part = slice(at, at + BLOCK_ROWS)
        columns = np.ascontiguousarray(x[part].T)
        for j, centroid in enumerate(centroids):
            d2 = np.zeros(columns.shape[1])
            for column, value in zip(columns, centroid, strict=True):
                diff = column - value
                d2 += diff * diff
            closer = d2 < least[part]
            second[part] = np.where(closer, least[part], np.minimum(second[part], d2))
            least[part] = np.where(closer, d2, least[part])
            found[part][closer] = j
    return found, least, second


def undecided(least: np.ndarray, second: np.ndarray, reach: float) -> np.ndarray:
    """Rows whose nearest centroid may change once centroids have moved by up to half of ``reach``."""
    least, second = np.sqrt(least), np.sqrt(second)
    with np.errstate(invalid="ignore"):
        return ~(second - least > reach + ROUNDING * least)


def _shift(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.sqrt(((a - b) ** 2).sum(axis=1)).max())


def _sums(x: np.ndarray, cells: np.ndarray, n: int) -> np.ndarray:
    """Number and sums of the rows of ``x`` in each of ``n`` cells."""
    return np.column_stack([np.bincount(cells, minlength=n), *(np.bincount(cells, v, n) for v in x.T)])


class Members:
    """Members of each cluster while centroids move, with few points assigned anew.

    A point keeps its cluster until centroids have moved by half the difference of its distances to the two nearest
    ones. So the quarter of the points with the smallest differences is set apart, together with the sums of all others,
    and serves as long as no centroid has moved too far for these. Of that quarter, a quarter is set apart again.

    ``days`` are ascending numbers from 0 on. ``decided`` has the sums of further points, for each day those up to it.
    """

    def __init__(self, x: np.ndarray, days: np.ndarray, decided: np.ndarray):
        self.size, self.parts, self.last = len(x), [(x, days, decided, None, np.inf)], None

    def moved(self, centroids: np.ndarray, day: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Every centroid at the mean of its members up to ``day``, or where it was if it has none, and their numbers."""
        # A part rests on the sums of all before it, so it ends with the first of them that no longer serves.
        ended = [n for n, (*_, start, reach) in enumerate(self.parts) if n and 2 * _shift(centroids, start) > reach]
        if ended:
            del self.parts[ended[0] :]
        x, days, decided, *_ = self.parts[-1]
        known = np.searchsorted(days, day, side="right")
        assigned = nearest_two(x[:known], centroids)
        found = decided[day] + _sums(x[:known], assigned[0], len(centroids))
        if known >= PARTED_ROWS and self.last is not None:
            self._set_apart(centroids, known, assigned, 2 * _shift(centroids, self.last))
        self.last = centroids
        sizes = found[:, :1]
        return np.where(sizes > 0, found[:, 1:] / np.maximum(sizes, 1), centroids), sizes[:, 0].astype(np.int64)

    def _set_apart(self, centroids: np.ndarray, known: int, assigned: tuple, least_reach: float) -> None:
        """Set a quarter of the points apart if it will serve for moves like the last one."""
        x, days, decided, *_ = self.parts[-1]
        with np.errstate(invalid="ignore"):
            reach = np.partition(np.sqrt(assigned[2]) - np.sqrt(assigned[1]), known // 4)[known // 4]
        if not least_reach <= reach < np.inf:
            return
        if known < len(x):
            assigned = [np.concatenate(pair) for pair in zip(assigned, nearest_two(x[known:], centroids), strict=True)]
        labels, least, second = assigned
        near = undecided(least, second, reach)
        if 2 * np.count_nonzero(near) <= len(x):
            k = len(centroids)
            sums = _sums(x[~near], (days * k + labels)[~near], len(decided) * k)
            self.parts.append((x[near], days[near], decided + sums.reshape(decided.shape).cumsum(axis=0), centroids, reach))


def members_of(x: np.ndarray, k: int, days: np.ndarray | None = None) -> Members:
    """``Members`` of ``k`` clusters among all points of a group, on one day unless there are ``days``."""
    days = np.zeros(len(x), np.int64) if days is None else days
    return Members(x, days, np.zeros((int(days[-1]) + 1, k, x.shape[1] + 1)))


def fit(members: Members, centroids: np.ndarray, max_iter: int, eps: float, day: int = 0) -> tuple[np.ndarray, np.ndarray, int, bool]:
    """Final centroids, those of the last assignment, rounds and whether every shift was below ``eps``."""
    before, rounds, converged = centroids, 0, False
    while rounds < max_iter and not converged:
        before, (centroids, _) = centroids, members.moved(centroids, day)
        shift = _shift(centroids, before)
        rounds, converged = rounds + 1, shift < eps
        if shift == 0 and not converged:
            rounds = max_iter
    return centroids, before, rounds, converged


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in vectors.chunks])
    return flat.reshape(len(vectors), -1)


def packed_points(keys: list[str], schema: pa.Schema):
    """Kernel gathering rows ``(<keys>, [day,] features)`` into blocks of one group each, sorted by day if there is one."""

    def blocks(held: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(held)
        numbered = rows.select(keys).append_column("_row", pa.array(np.arange(rows.num_rows)))
        for group in numbered.group_by(keys).aggregate([("_row", "list")]).to_pylist():
            members = rows.take(pa.array(group.pop("_row_list")))
            if "day" in members.schema.names:
                members = members.sort_by("day")
            for at in range(0, len(members), PACKED_ROWS):
                part = members.slice(at, PACKED_ROWS)
                days = {"days": part.column("day").to_numpy()} if "day" in part.schema.names else {}
                yield pa.RecordBatch.from_pylist([group | days | {"n": len(part), "x": _matrix(part.column("features")).reshape(-1)}], schema)

    def kernel(batches):
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n >= HELD_ROWS:
                yield from blocks(held)
                held, n = [], 0
        if held:
            yield from blocks(held)

    return kernel


def _known(of: dict, r: int, ahead: int) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """Points, days and centroids of row ``r``, without the points from more than ``ahead`` days after its ``_day``."""
    x, days = np.asarray(of["x"][r].values).reshape(of["n"][r].as_py(), -1), None
    if "days" in of:
        days = np.asarray(of["days"][r].values)
        days = days[: np.searchsorted(days, of["_day"][r].as_py() + ahead, side="right")]
        x = x[: len(days)]
    return x, days, np.asarray(of["_centroids"][r].values).reshape(-1, x.shape[1])


def member_sums(keys: list[str], schema: pa.Schema, ahead: int):
    """Kernel assigning blocks of points to the centroids beside them: ``(<keys>, cluster, size, earlier, near, sums)``, a
    row for each group and cluster with members in this task.

    Of blocks with ``days``, only points up to ``_day`` count; ``earlier`` is the number of members from before it.
    ``near`` is the number of points, up to ``ahead`` days later, that ``_reach`` leaves undecided.
    """

    def kernel(batches):
        totals = {}
        for batch in batches:
            of = {name: batch.column(name) for name in batch.schema.names}
            for r in range(batch.num_rows):
                x, days, centroids = _known(of, r, ahead)
                if not len(x):
                    continue
                clusters, k = np.asarray(of["_clusters"][r].values), len(centroids)
                labels, least, second = nearest_two(x, centroids)
                near = np.bincount(labels[undecided(least, second, of["_reach"][r].as_py())], minlength=k)
                earlier = 0
                if days is not None:
                    earlier, until = np.searchsorted(days, of["_day"][r].as_py()), np.searchsorted(days, of["_day"][r].as_py(), side="right")
                    x, labels = x[:until], labels[:until]
                found = np.column_stack([np.bincount(labels, minlength=k), np.bincount(labels[:earlier], minlength=k), near, *(np.bincount(labels, v, k) for v in x.T)])
                key = tuple(of[c][r].as_py() for c in keys)
                totals[key] = (clusters, totals[key][1] + found if key in totals else found)
        rows = [
            dict(zip(keys, key, strict=True)) | {"cluster": c, "size": int(v[0]), "earlier": int(v[1]), "near": int(v[2]), "sums": v[3:]}
            for key, (clusters, found) in totals.items()
            for c, v in zip(clusters.tolist(), found, strict=True)
            if v[0] or v[2]
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return kernel


def inertia(keys: list[str], schema: pa.Schema):
    """Kernel for blocks of points with centroids beside them: the sum of squared distances to the nearest, a row per task and group."""

    def kernel(batches):
        totals = {}
        for batch in batches:
            of = {name: batch.column(name) for name in batch.schema.names}
            for r in range(batch.num_rows):
                x, _, centroids = _known(of, r, 0)
                key = tuple(of[c][r].as_py() for c in keys)
                totals[key] = totals.get(key, 0.0) + float(nearest_two(x, centroids)[1].sum())
        if totals:
            yield pa.RecordBatch.from_pylist([dict(zip([*keys, "inertia"], [*key, total], strict=True)) for key, total in totals.items()], schema)

    return kernel


def near_points(keys: list[str], schema: pa.Schema, ahead: int):
    """Kernel parting blocks of points by the centroids beside them: ``(<keys>, days, x, decided)``.

    Points that ``_reach`` leaves undecided are in ``x``. Of the others, ``decided`` has the number and the sums of the
    members of each cluster, for all days up to ``_day`` and each of the ``ahead`` days after it: a row per task and group.
    """

    def kernel(batches):
        totals = {}
        for batch in batches:
            of = {name: batch.column(name) for name in batch.schema.names}
            for r in range(batch.num_rows):
                x, days, centroids = _known(of, r, ahead)
                if not len(x):
                    continue
                labels, least, second = nearest_two(x, centroids)
                near = undecided(least, second, of["_reach"][r].as_py())
                after = np.zeros(len(x), np.int64) if days is None else np.maximum(days - of["_day"][r].as_py(), 0)
                key = tuple(of[c][r].as_py() for c in keys)
                cells, at = (ahead + 1) * len(centroids), (after * len(centroids) + labels)[~near]
                found = np.column_stack([np.bincount(at, minlength=cells), *(np.bincount(at, v, cells) for v in x[~near].T)])
                totals[key] = totals[key] + found if key in totals else found
                if near.any():
                    row = {"days": after[near].astype(np.int32), "x": x[near].reshape(-1), "decided": None}
                    yield pa.RecordBatch.from_pylist([dict(zip(keys, key, strict=True)) | row], schema)
        rows = [dict(zip(keys, key, strict=True)) | {"days": [], "x": [], "decided": found.reshape(-1)} for key, found in totals.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return kernel


def _parted(rows: pa.Table, centroids: np.ndarray, ahead: int) -> Members:
    """The points of one group as ``near_points`` gives them."""
    k, d = centroids.shape
    days, x = (np.concatenate([np.asarray(chunk.flatten()) for chunk in rows.column(c).chunks]) for c in ("days", "x"))
    order = np.argsort(days, kind="stable")
    decided = sum(np.asarray(v.values) for v in rows.column("decided") if v.is_valid)
    return Members(x.reshape(-1, d)[order], days[order].astype(np.int64), decided.reshape(ahead + 1, k, d + 1).cumsum(axis=0))


def more_rounds(schema: pa.Schema, standstill: float):
    """Kernel running the rounds of a model for which the parted points suffice."""

    def kernel(rows: pa.Table, models: pa.Table) -> pa.Table:
        model = models.to_pylist()[0]
        clusters = [c["cluster"] for c in model["cents"]]
        after, start = (np.array([c["centroid"] for c in model[name]], dtype=np.float64) for name in ("cents", "prev"))
        parted, before = _parted(rows, start, 0), start
        near = parted.size
        rounds, converged, shift = model["rounds"], False, model["shift"]
        while rounds < model["_max_iter"] and not converged and 2 * _shift(after, start) <= model["reach"]:
            before, (after, _) = after, parted.moved(after)
            shift = _shift(after, before)
            rounds, converged = rounds + 1, shift < model["_eps"]
            if not converged and shift <= standstill * np.abs(before).max():
                rounds = model["_max_iter"]
        done = {"cents": _packed(clusters, after), "prev": _packed(clusters, before), "rounds": rounds, "converged": converged}
        return pa.Table.from_pylist([model | done | {"shift": shift, "near": near}], schema)

    return kernel


def more_days(schema: pa.Schema, max_iter: int, eps: float, ahead: int):
    """Kernel running the rounds of a daily refit for which the parted points suffice, over several days if possible."""

    def kernel(rows: pa.Table, models: pa.Table) -> pa.Table:
        model = models.to_pylist()[0]
        clusters = [c["cluster"] for c in model["cents"]]
        now, start = (np.array([c["centroid"] for c in model[name]], dtype=np.float64) for name in ("cents", "prev"))
        parted, first = _parted(rows, start, ahead), model["prev_day"]
        day, rounds, shift, counting, done = (model[c] for c in ("day", "rounds", "shift", "counting", "done"))
        fitted, sizes, near, before, last = [], [], parted.size, start, first
        while not done and day - first <= ahead and 2 * _shift(now, start) <= model["reach"]:
            if rounds == 0 and day > model["first_day"]:
                # The first round of a day assigns the points of the day before to that day's result.
                counts = parted.moved(now, day - 1 - first)[1]
                sizes.append({"day": day - 1, "sizes": [{"cluster": c, "size": n} for c, n in zip(clusters, counts.tolist(), strict=True)]})
            if counting:
                done = True
                break
            before, last = now, day
            now, _ = parted.moved(before, day - first)
            shift = _shift(now, before)
            rounds += 1
            if shift < eps or rounds >= max_iter:
                fitted.append({"day": day, "cents": _packed(clusters, now)})
                day, rounds, counting = day + 1, 0, day + 1 > model["last_day"]
        state = {"cents": _packed(clusters, now), "day": day, "rounds": rounds, "shift": shift, "counting": counting, "done": done}
        state |= {"prev": _packed(clusters, before), "prev_day": last, "near": near}
        return pa.Table.from_pylist([model | state | {"models": fitted, "counts": sizes}], schema)

    return kernel


def _packed(clusters: list[int], centroids: np.ndarray) -> list[dict]:
    return [{"cluster": c, "centroid": v} for c, v in zip(clusters, centroids.tolist(), strict=True)]


def fit_models(schema: pa.Schema):
    """Kernel fitting every model of ``models`` (a row each, with its start in ``cents``) to one group of points."""

    def kernel(points: pa.Table, models: pa.Table) -> pa.Table:
        rows = []
        if points.num_rows and models.num_rows:
            x = _matrix(points.column("features"))
            for model in models.to_pylist():
                clusters = [c["cluster"] for c in model["cents"]]
                start = np.array([c["centroid"] for c in model["cents"]], dtype=np.float64)
                after, before, rounds, converged = fit(members_of(x, len(start)), start, model["_max_iter"], model["_eps"])
                done = {"cents": _packed(clusters, after), "prev": _packed(clusters, before), "rounds": rounds, "converged": converged}
                rows.append(model | done | {"points": len(x)})
        return pa.Table.from_pylist(rows, schema)

    return kernel


def fit_days(schema: pa.Schema, max_iter: int, eps: float):
    """Kernel fitting the points of one group day by day, each day from the result of the day before."""

    def kernel(points: pa.Table, models: pa.Table) -> pa.Table:
        rows = []
        if points.num_rows and models.num_rows:
            model = models.to_pylist()[0]
            cents = model.pop("cents")
            days = points.column("day").to_numpy()
            order = np.argsort(days, kind="stable")
            x, days = _matrix(points.column("features"))[order], days[order]
            centroids = np.array([c["centroid"] for c in cents], dtype=np.float64)
            members = members_of(x, len(cents), days.astype(np.int64) - days[0])
            for day in range(days[0], days[-1] + 1):
                centroids, *_ = fit(members, centroids, max_iter, eps, day - days[0])
                sizes = members.moved(centroids, day - days[0])[1]
                for c, v, n in zip(cents, centroids.tolist(), sizes.tolist(), strict=True):
                    rows.append(model | {"day": day, "cluster": c["cluster"], "centroid": v, "size": n})
        return pa.Table.from_pylist(rows, schema)

    return kernel
