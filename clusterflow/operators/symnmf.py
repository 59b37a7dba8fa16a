"""Symmetric non-negative matrix factorization W ≈ H Hᵀ, for many groups at once.

Kuang, Ding and Park (2012) update every cell from the previous H:

    H'[i][c] = H[i][c] * (1 - beta + beta * (W H)[i][c] / (H Hᵀ H)[i][c]),   beta = 0.5

and a cell whose denominator is 0 keeps its value. The products are formed so that nothing
N x N is stored:

* W H is reduced inside the similarity tiles (``tile_kernels.w_times_h``), recomputing W
  from the points each round; the points are cut into blocks once per fit, so a round
  shuffles only the k values of H per point;
* H Hᵀ H is H (Hᵀ H): Hᵀ H is k x k per group, summed per task and shipped as one row per
  group; each point then needs only its own row of H.

A fit stops after the first update whose squared Frobenius change is below ``tol`` or after
``max_updates``. Every update is written to the job's folder below ``spark.checkpoint.dir``;
the next round reads it back, so plans stay flat over hundreds of rounds and a stopped fit
resumes from its last update.

The updates of a group whose W fits into a task all run there instead, with W kept in memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..functions.vectors import uniform
from ..runtime import BROADCAST_ROW_LIMIT, completed, list_dirs, materialize, new_work_dir, save
from . import graph, symnmf_kernels, tiles
from . import tile_kernels as K
from .whole_groups import fit_in_tasks, split_by_size

cloudpickle.register_pickle_by_value(symnmf_kernels)

BETA = 0.5
TOL = 1e-4
MAX_UPDATES = 300
DEFAULT_SEED = 1234
# Cells of a full W that one task holds: 320 MB, or 6,300 points.
TASK_CELLS = 40_000_000
# Room that a cell of a supplied W takes with its place, in cells of a full one.
PLACED_CELL = 10
STATE = "g long, id long, h array<double>, updates int, converged boolean"


def start_bound(mean_w: Column, k: Column) -> Column:
    """Upper end b = 2 sqrt(mean(W) / k) of the starting values."""
    return F.lit(2.0) * F.sqrt(mean_w / k)


def random_start(ids: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(g, id, h)``: k values per point drawn uniformly from [0, b).

    ``ids`` is ``(g, id, k, b)``. Each value is a seeded hash of (group, id, column), so
    the same seed gives the same H0 whatever the partitioning.
    """
    return ids.select(
        "g",
        "id",
        F.transform(
            F.sequence(F.lit(0), F.col("k") - 1),
            lambda c: uniform(seed, F.col("g"), F.col("id"), c) * F.col("b"),
        ).alias("h"),
    )


def stand_in_start(ids: DataFrame) -> DataFrame:
    """``(g, id, h)`` with the fixed start ``H0[i][c] = b (1 + ((i + c) mod 3)) / 4``."""
    return ids.select(
        "g",
        "id",
        F.transform(
            F.sequence(F.lit(0), F.col("k") - 1),
            lambda c: F.col("b") * (F.lit(1) + F.pmod(F.col("id") + c, F.lit(3))) / F.lit(4.0),
        ).alias("h"),
    )


def gram(h: DataFrame) -> DataFrame:
    """``(g, hth)``: Hᵀ H of every group as a row-major array of k^2 values."""
    cells = graph.gram_cells(h.select("g", F.col("h").alias("features")))
    return cells.groupBy("g").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "j", "value"))), lambda s: s["value"]).alias("hth")
    )


def step(points: DataFrame, scale: DataFrame, h: DataFrame, blocks: tuple[DataFrame, DataFrame] | None = None, few: bool = False) -> DataFrame:
    """One update of every group in ``h``: ``(g, id, h)`` for the same points.

    ``points`` are ``(g, id, features)``, ``scale`` is ``(g, id, value)`` with value =
    degree^-1/2, and ``h`` is ``(g, id, h)``. ``blocks`` optionally holds the points already
    cut into blocks (``tiles.point_blocks``) and the tiles to compute, for exactly the groups of
    ``h``, so that only the k values per point are shuffled; ``scale`` then also has each point's
    block ``b``. ``few`` is that of ``updated``.
    """
    aux = scale.join(h, ["g", "id"]).withColumn("aux", F.concat(F.array("value"), F.col("h"))).drop("value", "h")
    if blocks is None:
        partial = tiles.run_near(points.join(aux, ["g", "id"]), K.w_times_h, tiles.WH)
    else:
        partial = tiles.tiles_with_aux(*blocks, aux).mapInArrow(K.w_times_h, tiles.WH)
    return updated(h, partial, few)


def updated(h: DataFrame, products: DataFrame, few: bool = False) -> DataFrame:
    """``(g, id, h)`` after one update, from the parts ``(g, id, c, value)`` of W H; absent ones are 0.

    ``few`` says that the groups were counted and one row for each can be broadcast.
    """
    wh = (
        products.groupBy("g", "id", "c")
        .agg(F.sum("value").alias("value"))
        .groupBy("g", "id")
        .agg(F.map_from_entries(F.collect_list(F.struct("c", "value"))).alias("wh"))
    )
    k = F.size("h")
    hg = F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda c: F.aggregate(
            F.sequence(F.lit(0), k - 1),
            F.lit(0.0),
            lambda acc, m: acc + F.col("h")[m] * F.col("hth")[m * k + c],
        ),
    )
    moved = F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda c: F.when(F.col("_hg")[c] == F.lit(0.0), F.col("h")[c]).otherwise(
            F.col("h")[c]
            * (F.lit(1.0 - BETA) + F.lit(BETA) * F.coalesce(F.try_element_at("wh", c), F.lit(0.0)) / F.col("_hg")[c])
        ),
    )
    hth = F.broadcast(gram(h)) if few else gram(h)
    return (
        h.join(hth, "g")
        .join(wh, ["g", "id"], "left")
        .withColumn("_hg", hg)
        .select("g", "id", moved.alias("h"))
    )


def graph_step(cells: DataFrame, h: DataFrame, few: bool = False) -> DataFrame:
    """One update of every group in ``h`` with W given as cells ``(g, i, j, value)``.

    W is used as it is, symmetric or not; absent cells are 0.
    """
    row = h.select("g", F.col("id").alias("j"), "h")
    terms = F.posexplode(F.transform("h", lambda x: x * F.col("value"))).alias("c", "value")
    return updated(h, cells.join(row, ["g", "j"]).select("g", F.col("i").alias("id"), terms), few)


@dataclass
class SymNMFResult:
    """Final factors ``(g, id, h)`` and per group ``(g, updates, converged)``."""

    state: DataFrame
    work_dir: str

    @property
    def factors(self) -> DataFrame:
        return self.state.select("g", "id", "h")

    @property
    def groups(self) -> DataFrame:
        return self.state.groupBy("g").agg(F.max("updates").alias("updates"), F.min("converged").alias("converged"))

    def report(self) -> DataFrame:
        return self.state.select("g", "id", "h", "updates", "converged")


_ROUND_DIR = re.compile(r"^update=(\d+)$")


def _sq_change(old: Column, new: Column) -> Column:
    return F.aggregate(F.zip_with(old, new, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)


def fit(
    points: DataFrame,
    scale: DataFrame,
    h0: DataFrame,
    max_updates: int = MAX_UPDATES,
    tol: float = TOL,
    work_dir: str | None = None,
) -> SymNMFResult:
    """Iterate ``step`` on every group from ``h0`` until its change is below ``tol``.

    The rules for stopping and resuming are those of ``iterate``.
    """
    spark = points.sparkSession
    work_dir = work_dir or new_work_dir(spark, "symnmf")
    in_task, in_updates = split_by_size(points, ["g"], F.count("*") * F.count("*"), TASK_CELLS)
    scaled = graph.with_scale(points, scale).join(in_task, "g", "left_semi").select("g", "id", "features", "aux")
    whole = _whole(scaled, h0.join(in_task, "g", "left_semi"), symnmf_kernels.of_points, max_updates, tol, work_dir)
    if in_updates is None:
        return SymNMFResult(whole, work_dir)
    points, scale, h0 = (x.join(in_updates, "g", "left_semi") for x in (points, scale, h0))
    # The points are cut into blocks by place once, and far blocks never meet; each update shuffles only H.
    pts = materialize(tiles.placed(points.select("g", "id", "features")))
    scl = scale.select("g", "id", "value").join(pts.select("g", "id", "b"), ["g", "id"]).persist(StorageLevel.MEMORY_AND_DISK)
    blocks, counts = tiles.point_blocks(pts)
    blocks = materialize(blocks)
    pairs = materialize(tiles.near_tiles(blocks, counts))

    def advance(h: DataFrame, few: bool) -> DataFrame:
        active = h.select("g").distinct()
        left = [x.join(active, "g", "left_semi") for x in (pts, scl, blocks, pairs)]
        return step(left[0], left[1], h, (left[2], left[3]), few)

    result = iterate(h0, advance, max_updates, tol, work_dir)
    scl.unpersist()
    return SymNMFResult(whole.unionByName(result.state), work_dir)


def _whole(rows: DataFrame, h0: DataFrame, products, max_updates: int, tol: float, work_dir: str) -> DataFrame:
    """The final state of groups whose W fits into a task; ``products`` makes W H from their ``rows``."""
    schema = StructType.fromDDL(STATE)
    kernel = symnmf_kernels.fit_group(products, to_arrow_schema(schema), max_updates, tol, BETA)
    return fit_in_tasks(rows, h0.select("g", "id", "h"), ["g"], kernel, schema, os.path.join(work_dir, "whole"))


def fit_graph(
    cells: DataFrame, h0: DataFrame, max_updates: int = MAX_UPDATES, tol: float = TOL, work_dir: str | None = None
) -> SymNMFResult:
    """As ``fit``, for supplied matrices W as cells ``(g, i, j, value)``, each place once."""
    work_dir = work_dir or new_work_dir(cells.sparkSession, "symnmf")
    # A graph without cells is small as well, so the groups are those of the factors.
    sizes = cells.groupBy("g").agg(F.count("*").alias("_cells")).unionByName(h0.groupBy("g").agg(F.sum(F.size("h")).alias("_cells")))
    in_task, in_updates = split_by_size(sizes, ["g"], F.sum("_cells") * PLACED_CELL, TASK_CELLS)
    parts = (x.join(in_task, "g", "left_semi") for x in (cells.select("g", "i", "j", "value"), h0))
    whole = _whole(*parts, symnmf_kernels.of_cells, max_updates, tol, work_dir)
    if in_updates is None:
        return SymNMFResult(whole, work_dir)
    cells, h0 = (x.join(in_updates, "g", "left_semi") for x in (cells, h0))
    held = cells.persist(StorageLevel.MEMORY_AND_DISK)
    result = iterate(h0, lambda h, few: graph_step(held, h, few), max_updates, tol, work_dir)
    held.unpersist()
    return SymNMFResult(whole.unionByName(result.state), work_dir)


def iterate(
    h0: DataFrame, advance: Callable[[DataFrame, bool], DataFrame], max_updates: int, tol: float, work_dir: str | None = None
) -> SymNMFResult:
    """Apply ``advance`` to the factors ``(g, id, h)`` of every group until they settle.

    ``advance`` is also told whether one row per group can be broadcast.

    Groups stop independently; a group that has stopped is carried along unchanged. The
    state is one table ``(g, id, h, updates, converged)`` written once per update; the same
    write counts the groups still running. With ``work_dir`` naming the folder of an
    earlier, stopped fit, it resumes from the last update on disk.
    """
    spark = h0.sparkSession
    work_dir = work_dir or new_work_dir(spark, "symnmf")
    done = sorted(
        int(m.group(1))
        for name in list_dirs(spark, work_dir)
        if (m := _ROUND_DIR.match(name)) and completed(spark, os.path.join(work_dir, name))
    )
    running = ~F.col("converged") & (F.col("updates") < F.lit(max_updates))
    if done:
        r = done[-1]
        state = spark.read.parquet(os.path.join(work_dir, f"update={r}"))
    else:
        r = 0
        start = h0.select("g", "id", "h", F.lit(0).alias("updates"), F.lit(False).alias("converged"))
        state = save(start, os.path.join(work_dir, "update=0"))
    few = state.select("g").distinct().limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    more = state.filter(running).limit(1).count() > 0
    while more:
        r += 1
        current = state.filter(running)
        stepped = advance(current.select("g", "id", "h"), few).withColumnRenamed("h", "h_new")
        joined = current.join(stepped, ["g", "id"]).persist(StorageLevel.MEMORY_AND_DISK)
        change = joined.groupBy("g").agg(F.sum(_sq_change(F.col("h"), F.col("h_new"))).alias("_change"))
        after = joined.join(F.broadcast(change) if few else change, "g").select(
            "g",
            "id",
            F.col("h_new").alias("h"),
            (F.col("updates") + 1).alias("updates"),
            (F.col("_change") < F.lit(tol)).alias("converged"),
        )
        left = Observation(f"symnmf-{r}")
        nxt = state.filter(~running).unionByName(after).observe(left, F.count_if(running).alias("running"))
        state = save(nxt, os.path.join(work_dir, f"update={r}"))
        joined.unpersist()
        more = (left.get.get("running") or 0) > 0
    return SymNMFResult(state, work_dir)


def hard_labels(h: DataFrame) -> DataFrame:
    """``(g, id, cluster)``: index of the largest value of each row; ties to the smallest."""
    return h.select("g", "id", (F.array_position("h", F.array_max("h")) - 1).cast("int").alias("cluster"))
