"""Near-duplicate vectors by tiled comparison in PCA order.

Equal vectors are compared once, as one. The others are turned so that the directions of
largest variance come first, and cut into blocks; each pair of blocks of a label is one tile.
Inside a tile, products are summed over the leading directions first. The rest of a product
can't exceed the product of the remaining norms, so pairs that can't reach the threshold any
more are given up, and only the others are completed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterflow.llm.components import components
from clusterflow.runtime import materialize

BLOCK_ROWS = 1500
PCA_SAMPLE_ROWS = 5000
LEADING = 0.25


def usable(column: str) -> Column:
    """True for a vector with finite components only that isn't zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def principal_directions(vectors: DataFrame, width: int, rows: int = PCA_SAMPLE_ROWS) -> np.ndarray:
    """Directions of a bounded sample as columns, largest variance first.

    They only decide how early a comparison stops, never which pairs are found.
    """
    sample = vectors.filter(F.size("vector") == width).orderBy(F.xxhash64("id")).limit(rows).select("vector").collect()
    unit = np.array([r["vector"] for r in sample], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, turn: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``a`` and ``b`` whose cosine reaches ``threshold``."""
    unit_a, unit_b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    x, y = (unit_a @ turn, unit_b @ turn) if turn is not None else (unit_a, unit_b)
    lead = max(1, int(x.shape[1] * LEADING))
    rest_x, rest_y = (np.linalg.norm(v[:, lead:], axis=1) for v in (x, y))
    possible = x[:, :lead] @ y[:, :lead].T + np.outer(rest_x, rest_y) >= threshold - 1e-9
    i, j = np.nonzero(possible)
    found = [np.empty((2, 0), np.int64)]
    for at in range(0, len(i), 100_000):
        p, q = i[at : at + 100_000], j[at : at + 100_000]
        hit = np.einsum("ij,ij->i", unit_a[p], unit_b[q]) >= threshold
        found.append(np.stack([p[hit], q[hit]]))
    both = np.concatenate(found, axis=1)
    return both[0], both[1]


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``n`` rows reaches over the given links."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, i, before[j])
        np.minimum.at(low, j, before[i])
        low = low[low]
        if (low == before).all():
            return low


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``id, n_links, component_id, kept`` of every row of ``vectors`` (``id, vector, label``).

    Two vectors are linked if their labels are equal and not null, their widths are equal and
    their cosine in double precision is at least ``threshold``. Null and zero vectors, and
    those with null or non-finite components, have no links and are their own component.
    ``component_id`` is the smallest id that links lead to.
    """
    rows = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"), "label")
    sound = rows.filter(F.col("label").isNotNull() & usable("vector"))
    distinct = materialize(sound.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))

    sizes = distinct.groupBy("label", F.size("vector").alias("width")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    widths = [r["width"] for r in distinct.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count")).limit(8).collect()]
    turns = vectors.sparkSession.sparkContext.broadcast({w: principal_directions(distinct, w) for w in widths})

    # Block i meets itself and the next half of the blocks in a circle: every pair once, and
    # every block in equally many tiles. A row goes to the tiles of its block on either side.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("long")
    placed = distinct.withColumn("width", F.size("vector")).join(sizes, ["label", "width"]).withColumn("block", block)
    half = (F.col("blocks") / 2).cast("long")
    steps = F.sequence(F.lit(0).cast("long"), half)
    ahead = F.transform(steps, lambda s: F.struct(F.col("block").alias("tile"), s.alias("step"), F.lit(0).alias("side")))
    behind = F.transform(
        F.filter(steps, lambda s: s > 0),
        lambda s: F.struct(F.pmod(F.col("block") - s, F.col("blocks")).alias("tile"), s.alias("step"), F.lit(1).alias("side")),
    )
    # With an even number of blocks, opposite ones would meet twice.
    once = F.filter(F.concat(ahead, behind), lambda t: (2 * t["step"] < F.col("blocks")) | (t["step"] == 0) | (t["tile"] < half))
    tiles = placed.withColumn("t", F.explode(once)).select("label", "width", "t.tile", "t.step", "t.side", "id", "copies", "vector")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
        matrix, side = np.stack(tile["vector"].to_numpy()), tile["side"].to_numpy()
        first = np.flatnonzero(side == 0)
        alone = tile["step"].iloc[0] == 0
        second = first if alone else np.flatnonzero(side == 1)
        i, j = linked_pairs(matrix[first], matrix[second], turns.value.get(matrix.shape[1]), threshold)
        i, j = first[i], second[j]
        i, j = (i[i < j], j[i < j]) if alone else (i, j)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        low = smallest_reachable(len(ids), i, j)
        hit = links > 0
        return pd.DataFrame({"id": ids[hit], "links": links[hit].astype(np.int64), "near": ids[low[hit]]})

    kind = dict(rows.dtypes)["id"]
    found = materialize(
        tiles.groupBy("label", "width", "tile", "step").applyInPandas(compare, f"id {kind}, links long, near {kind}")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    classes = (
        distinct.join(links, "id", "left")
        .join(joined, "id", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    told = rows.join(classes, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return told.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
