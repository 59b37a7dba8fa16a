"""Lloyd k-means over many independent groups at once.

Points are ``(<group cols>, features)`` and centroids ``(<group cols>, cluster, centroid)``.
Every group (a dataset, a file, a run) keeps its own centroids, and one Spark job per round
moves all groups that have not converged yet:

1. the centroids of each group are packed into one small row (k vectors) and broadcast
   after a size check, so assigning points is a map-side hash join with no shuffle of the
   points, which are cached as blocks of some thousand;
2. each task assigns its blocks and sums their members in NumPy, and ships at most k rows per
   group whatever the group's size;
3. the new centroids, their shifts and the convergence flags (one row per group) are
   written to the job's folder below ``spark.checkpoint.dir`` and read back. The plan of the
   next round therefore starts from a small table instead of the whole history, a lost
   executor never replays rounds, and a stopped fit resumes from its last round on disk.

Once centroids move little, most points can't change their cluster for many rounds. Their sums then go to one task
per group together with the few undecided points, and the task runs all of these rounds.

A group of at most ``TASK_VALUES`` coordinates doesn't need that: its points go to one task, which runs
all rounds in memory. Thousands of small groups are thus fitted side by side in a single job.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..functions.vectors import dist, nearest
from ..runtime import completed, list_dirs, new_work_dir, save, small
from . import kmeans_kernels
from .whole_groups import fit_in_tasks, split_by_size

cloudpickle.register_pickle_by_value(kmeans_kernels)

# Largest total number of centroid coordinates (sum of k·d over groups) that is broadcast.
BROADCAST_CELL_LIMIT = 20_000_000
# A round that moves no centroid further than rounding does, measured against the largest coordinate,
# would only repeat itself.
STANDSTILL = 1e-14
CENTS = "array<struct<cluster: int, centroid: array<double>>>"
# Coordinates of a group that one task fits by itself: 16 MB.
TASK_VALUES = 2_000_000
# Coordinates of a group's undecided points that one task takes.
NEAR_VALUES = 2_000_000
# Later days that are prepared together with a day.
DAYS_AHEAD = 16


def pack_centroids(centroids: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per group with ``_cents``: its centroids sorted by cluster (k entries)."""
    return centroids.groupBy(*group_cols).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("cluster").cast("int").alias("cluster"), F.col("centroid").alias("centroid")))
        ).alias("_cents")
    )


def _broadcastable(centroids: DataFrame) -> bool:
    cells = centroids.agg(F.sum(F.size("centroid"))).first()[0] or 0
    return cells <= BROADCAST_CELL_LIMIT


def assign(
    points: DataFrame,
    centroids: DataFrame,
    group_cols: list[str],
    broadcast: bool | None = None,
    point_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``cluster`` and ``d2`` (squared distance) of the nearest centroid to every point.

    Points of groups without centroids are dropped. Ties go to the lowest cluster. If the points
    have only some of the group columns, ``point_cols``, each one is assigned in every group
    that agrees with it there.
    """
    if broadcast is None:
        broadcast = _broadcastable(centroids)
    packed = pack_centroids(centroids, group_cols)
    if broadcast:
        packed = F.broadcast(packed)
    return (
        points.join(packed, point_cols or group_cols)
        .withColumn("_near", nearest(F.col("features"), F.col("_cents")))
        .withColumn("cluster", F.col("_near.cluster"))
        .withColumn("d2", F.col("_near.d2"))
        .drop("_near", "_cents")
    )


def assign_each(points: DataFrame, centroids: DataFrame, group_cols: list[str], model_col: str) -> DataFrame:
    """Add ``labels`` to every point: its nearest centroid in each model of its group, by ascending ``model_col``."""
    packed = pack_centroids(centroids, [*group_cols, model_col])
    packed = packed.groupBy(*group_cols).agg(F.array_sort(F.collect_list(F.struct(model_col, "_cents"))).alias("_models"))
    if _broadcastable(centroids):
        packed = F.broadcast(packed)
    labels = F.transform("_models", lambda m: nearest(F.col("features"), m["_cents"])["cluster"])
    return points.join(packed, group_cols).withColumn("labels", labels).drop("_models")


def max_width(points: DataFrame) -> int:
    """Largest vector width in ``points`` (one small aggregate job)."""
    return int(points.agg(F.max(F.size("features"))).first()[0] or 0)


def member_sums(assigned: DataFrame, keys: list[str], width: int | None = None) -> DataFrame:
    """``(<keys>, size, sums)``: member count and coordinate-wise sum of ``features`` per key.

    One aggregation with a sum per coordinate and map-side partial sums, so each task sends at
    most one row per key. Vectors of one key must share a width.
    """
    if width is None:
        width = max_width(assigned)
    # One parsed expression: a Column object per coordinate would cost more than a small round.
    each = ", ".join(f"sum(try_element_at(features, {i + 1}))" for i in range(width))
    sums = F.expr(f"slice(array({each}), 1, max(size(features)))").cast("array<double>").alias("sums")
    return assigned.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"), sums)


def member_means(assigned: DataFrame, group_cols: list[str], width: int | None = None) -> DataFrame:
    """``(<group>, cluster, size, mean)``: member count and coordinate-wise mean per cluster."""
    keys = [*group_cols, "cluster"]
    sums = member_sums(assigned, keys, width)
    return sums.select(*keys, "size", F.transform("sums", lambda v: v / F.col("size")).alias("mean"))


def update_centroids(
    points: DataFrame, centroids: DataFrame, group_cols: list[str], broadcast: bool | None = None
) -> DataFrame:
    """One Lloyd update: ``(<group>, cluster, size, centroid, shift)``.

    Each centroid moves to its members' mean; a cluster without members keeps its centroid
    (shift 0). Every input centroid row has an output row.
    """
    means = member_means(assign(points, centroids, group_cols, broadcast), group_cols)
    keys = [*group_cols, "cluster"]
    return (
        centroids.select(*keys, "centroid")
        .join(means, keys, "left")
        .select(
            *keys,
            F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
            F.coalesce(F.col("mean"), F.col("centroid")).alias("new_centroid"),
            F.col("centroid").alias("old_centroid"),
        )
        .select(
            *keys,
            "size",
            F.col("new_centroid").alias("centroid"),
            F.coalesce(dist(F.col("old_centroid"), F.col("new_centroid")), F.lit(0.0)).alias("shift"),
        )
    )


def cluster_sizes(points: DataFrame, centroids: DataFrame, group_cols: list[str]) -> DataFrame:
    """Members of every centroid's cluster, 0 for empty clusters."""
    keys = [*group_cols, "cluster"]
    counts = assign(points, centroids, group_cols).groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
    return centroids.select(*keys).join(counts, keys, "left").select(
        *keys, F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size")
    )


@dataclass
class LloydResult:
    """A fitted model: per group and cluster the final centroid and the centroids that
    entered the last round (``prev_centroid``), with ``rounds`` run and ``converged``."""

    model: DataFrame
    group_cols: list[str]
    work_dir: str

    def centroids(self) -> DataFrame:
        return self.model.select(*self.group_cols, "cluster", "centroid", "rounds", "converged")

    def last_centroids(self) -> DataFrame:
        """The centroids used by the last assignment (before the final update)."""
        return self.model.select(*self.group_cols, "cluster", F.col("prev_centroid").alias("centroid"))

    def final_centroids(self) -> DataFrame:
        return self.model.select(*self.group_cols, "cluster", "centroid")


_ROUND_DIR = re.compile(r"^round=(\d+)$")


def _done_rounds(spark, work_dir: str) -> list[int]:
    return sorted(
        int(m.group(1))
        for name in list_dirs(spark, work_dir)
        if (m := _ROUND_DIR.match(name)) and completed(spark, os.path.join(work_dir, name))
    )


def _cells_of(state: DataFrame) -> int:
    """Centroid coordinates held by a state table (one small aggregate job)."""
    cells = F.aggregate("cents", F.lit(0), lambda acc, c: acc + F.size(c["centroid"]))
    return int(state.agg(F.sum(cells)).first()[0] or 0)


def _member(c: F.Column) -> F.Column:
    """What ``_members`` holds for centroid ``c``; null for a cluster without members."""
    return F.try_element_at(F.col("_members"), c["cluster"])


def _blocks(points: DataFrame, keys: list[str]) -> DataFrame:
    """``(<keys>, [day,] features)`` as blocks of up to some thousand points of one group, where they lie."""
    days = "days array<int>, " if "day" in points.columns else ""
    schema = StructType([*points.select(*keys).schema.fields, *StructType.fromDDL(f"{days}n int, x array<double>").fields])
    return points.mapInArrow(kmeans_kernels.packed_points(keys, to_arrow_schema(schema)), schema)


def _packed_points(points: DataFrame, keys: list[str]) -> DataFrame:
    """The blocks of ``_blocks`` in the cache."""
    return _blocks(points, keys).persist(StorageLevel.MEMORY_AND_DISK)


def inertia(points: DataFrame, centroids: DataFrame, group_cols: list[str], point_cols: list[str] | None = None) -> DataFrame:
    """``(<group>, inertia)``: sum of the squared distances of a group's points to their nearest centroids.

    ``point_cols`` are those of ``assign``. A task measures blocks of points in NumPy and sends one row per group.
    """
    g = list(group_cols)
    flat = F.flatten(F.transform("_cents", lambda c: c["centroid"])).alias("_centroids")
    packed = pack_centroids(centroids, g).select(*g, flat)
    if _broadcastable(centroids):
        packed = F.broadcast(packed)
    of_points = point_cols or g
    schema = StructType([*centroids.select(*g).schema.fields, *StructType.fromDDL("inertia double").fields])
    joined = _blocks(points.select(*of_points, "features"), of_points).join(packed, of_points)
    parts = joined.mapInArrow(kmeans_kernels.inertia(g, to_arrow_schema(schema)), schema)
    return parts.groupBy(*g).agg(F.sum("inertia").alias("inertia"))


def _beside(blocks: DataFrame, state: DataFrame, g: list[str], of_points: list[str], cents: str, reach: F.Column, broadcast: bool, day: str = "day") -> DataFrame:
    """The packed points, each block with the centroids ``cents`` of its group's ``state``."""
    days = [F.col(day).alias("_day")] if "days" in blocks.columns else []
    centroids = F.flatten(F.transform(cents, lambda c: c["centroid"])).alias("_centroids")
    packed = state.select(*g, *days, F.transform(cents, lambda c: c["cluster"]).alias("_clusters"), centroids, reach.alias("_reach"))
    if broadcast:
        packed = F.broadcast(packed)
    joined = blocks.join(packed, of_points)
    return joined.filter(F.col("days")[0] <= F.col("_day") + DAYS_AHEAD) if days else joined


def _assigned_sums(blocks: DataFrame, state: DataFrame, g: list[str], of_points: list[str], width: int, broadcast: bool) -> DataFrame:
    """``(<group>, cluster, size, earlier, near, sums)`` after assigning the packed points to the centroids of ``state``.

    A task assigns its blocks in NumPy and sends one row per group and cluster.
    """
    fields = StructType.fromDDL("cluster int, size long, earlier long, near long, sums array<double>").fields
    schema = StructType([*state.select(*g).schema.fields, *fields])
    joined = _beside(blocks, state, g, of_points, "cents", _next_reach(width), broadcast)
    parts = joined.mapInArrow(kmeans_kernels.member_sums(g, to_arrow_schema(schema), DAYS_AHEAD), schema)
    each = ", ".join(f"sum(try_element_at(sums, {i + 1}))" for i in range(width))
    sums = F.expr(f"slice(array({each}), 1, max(size(sums)))").cast("array<double>").alias("sums")
    return parts.groupBy(*g, "cluster").agg(*(F.sum(c).alias(c) for c in ("size", "earlier", "near")), sums)


def _room(width: int) -> int:
    """The most undecided points of a group that one task takes; on a group's first days, these may be all."""
    return NEAR_VALUES // max(1, width)


def _next_reach(width: int) -> F.Column:
    """How far apart a point's two nearest centroids are at most if the next round counts it as undecided.

    Starts from the last shift and grows or shrinks until about half of the room is taken.
    """
    fitting = F.col("reach") * F.least(F.lit(16.0), F.lit(_room(width) + 1.0) / (2 * F.col("near") + 1))
    return F.when(F.col("reach") > 0, fitting).otherwise(8 * F.col("shift"))


def _ready(width: int) -> F.Column:
    """Whether a task can run more rounds on the undecided points alone, from what the last round has counted."""
    return (F.col("near") <= _room(width)) & (F.col("reach") >= 4 * F.col("shift"))


def _further(
    blocks: DataFrame, state: DataFrame, g: list[str], of_points: list[str], kernel, ahead: int, width: int, broadcast: bool
) -> DataFrame:
    """``state`` after all rounds of its groups that ``kernel`` can run on their undecided points.

    It is ready for more of them at once if the points that were undecided leave room for that.
    """
    schema = StructType([*state.select(*g).schema.fields, *StructType.fromDDL("days array<int>, x array<double>, decided array<double>").fields])
    joined = _beside(blocks, state, g, of_points, "prev", F.col("reach"), broadcast, "prev_day")
    parted = joined.mapInArrow(kmeans_kernels.near_points(g, to_arrow_schema(schema), ahead), schema)
    own = state.select(*(F.col(c).alias(c) for c in state.columns))
    after = parted.groupBy(*g).cogroup(own.groupBy(*g)).applyInArrow(kernel(to_arrow_schema(state.schema)), state.schema)
    return after.withColumn("reach", F.least(2 * F.col("reach"), _next_reach(width))).withColumn("ready", _ready(width))


def _moved(state: DataFrame, sums: DataFrame, group_cols: list[str]) -> DataFrame:
    """``state`` with the outcome of one assignment, given as ``_assigned_sums``.

    Adds ``_members`` (a map from cluster to its sums), ``_new`` (the centroids at
    their members' means, empty clusters unmoved) and ``_shift`` (the largest move). Sums and
    state meet in one aggregation per group, so nothing but k sums per group is shuffled and
    no join is needed. Groups without assigned points keep their centroids.
    """
    g = list(group_cols)
    found = F.struct("cluster", F.struct(*[c for c in sums.columns if c not in (*g, "cluster")]))
    held = F.struct(*[c for c in state.columns if c not in g])
    rows = sums.select(*g, found.alias("_found")).unionByName(state.select(*g, held.alias("_held")), allowMissingColumns=True)
    by_group = rows.groupBy(*g).agg(
        F.map_from_entries(F.collect_list("_found")).alias("_members"), F.first("_held", ignorenulls=True).alias("_held")
    )
    mean = F.transform(
        "cents",
        lambda c: F.struct(
            c["cluster"].alias("cluster"),
            F.when(_member(c)["size"] > 0, F.transform(_member(c)["sums"], lambda v: F.try_divide(v, _member(c)["size"])))
            .otherwise(c["centroid"])
            .alias("centroid"),
        ),
    )
    shift = F.array_max(F.zip_with("cents", "_new", lambda a, b: dist(a["centroid"], b["centroid"])))
    return by_group.select(*g, "_held.*", "_members").withColumn("_new", mean).withColumn("_shift", shift)


def lloyd(
    points: DataFrame,
    seeds: DataFrame,
    group_cols: list[str],
    max_iter: int | str = 400,
    eps: float | str = 0.001,
    work_dir: str | None = None,
    point_cols: list[str] | None = None,
) -> LloydResult:
    """Lloyd k-means of every group from its seed centroids.

    ``points``: ``(<group>, features)``; ``seeds``: ``(<group>, cluster, centroid)``.
    ``max_iter`` and ``eps`` are numbers, or names of per-group columns of ``seeds``.
    A round assigns every point to its nearest centroid (ties to the lowest cluster) and
    moves each centroid to its members' mean, keeping it when empty. A group stops after
    the first round in which every centroid moved less than ``eps``, or after ``max_iter``
    rounds; once nothing moves any more, the rest of these are counted without being run. Only groups
    that have seeds and at least one point are fitted. With ``point_cols``, some of the group columns,
    several models share the points that agree with them there.

    The state is a table of one row per group holding its k centroids. Points of groups that
    have stopped leave the cache once they are more than half of it. With ``work_dir`` naming
    the folder of an earlier, stopped run of the same fit, it resumes from the last round
    on disk.
    """
    spark = points.sparkSession
    g = list(group_cols)
    of_points = point_cols or g
    pts = points.select(*of_points, "features").persist(StorageLevel.MEMORY_AND_DISK)
    work_dir = work_dir or new_work_dir(spark, "lloyd")
    in_task, in_rounds = split_by_size(pts, of_points, F.sum(F.size("features")), TASK_VALUES)

    max_iter_col = F.col(max_iter) if isinstance(max_iter, str) else F.lit(int(max_iter))
    eps_col = F.col(eps) if isinstance(eps, str) else F.lit(float(eps))
    params = seeds.select(*g, max_iter_col.cast("int").alias("_max_iter"), eps_col.cast("double").alias("_eps"))
    params = params.groupBy(*g).agg(F.min("_max_iter").alias("_max_iter"), F.min("_eps").alias("_eps"))
    start = pack_centroids(seeds, g).join(params, g).select(
        *g,
        F.col("_cents").alias("cents"),
        F.col("_cents").alias("prev"),
        F.lit(0).alias("rounds"),
        F.lit(False).alias("converged"),
        F.lit(0).cast("long").alias("points"),
        "_max_iter",
        "_eps",
    )
    kernel = kmeans_kernels.fit_models(to_arrow_schema(start.schema))
    state = fit_in_tasks(pts.join(in_task, of_points, "left_semi"), start.join(in_task, of_points, "left_semi"), of_points, kernel, start.schema, os.path.join(work_dir, "whole"))
    if in_rounds:
        large = pts.join(in_rounds, of_points, "left_semi")
        state = state.unionByName(_in_rounds(large, start.join(in_rounds, of_points, "left_semi"), g, of_points, work_dir))
    pts.unpersist()
    model = state.select(
        *g,
        F.explode(F.arrays_zip(F.col("cents").alias("c"), F.col("prev").alias("p"))).alias("_z"),
        "rounds",
        "converged",
    ).select(
        *g,
        F.col("_z.c.cluster").alias("cluster"),
        F.col("_z.c.centroid").alias("centroid"),
        F.col("_z.p.centroid").alias("prev_centroid"),
        "rounds",
        "converged",
    )
    return LloydResult(model, g, work_dir)


def _total(name: str) -> F.Column:
    """Sum of a count over the clusters of ``_members``."""
    return F.aggregate(F.map_values("_members"), F.lit(0).cast("long"), lambda n, m: n + m[name])


def _in_rounds(points: DataFrame, start: DataFrame, g: list[str], of_points: list[str], work_dir: str) -> DataFrame:
    """The state of every group of ``start`` after its last round.

    A job runs one round on all points. It also counts those that centroids moving by ``reach`` / 2 may win or lose. If
    they are few, the next job runs as many rounds on them as keep within that distance, with the sums of the others.
    """
    spark = points.sparkSession
    pts = _packed_points(points, of_points)
    cached, width = pts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max(F.size("x") / F.col("n")), F.lit(0)).cast("int")).first()
    rounds_on_disk = _done_rounds(spark, work_dir)
    r = rounds_on_disk[-1] if rounds_on_disk else 0
    path = os.path.join(work_dir, f"round={r}")
    fresh = start.withColumns({"shift": F.lit(0.0), "reach": F.lit(0.0), "near": F.lit(0).cast("long"), "ready": F.lit(False)})
    state = spark.read.parquet(path) if rounds_on_disk else save(fresh, path)
    broadcast = _cells_of(state) <= BROADCAST_CELL_LIMIT
    largest = F.array_max(F.transform("cents", lambda c: F.array_max(F.transform(c["centroid"], F.abs))))
    stands = (F.col("_shift") <= F.lit(STANDSTILL) * largest) & (F.col("_eps") <= F.col("_shift"))

    running = ~F.col("converged") & (F.col("rounds") < F.col("_max_iter"))
    ready = running & F.col("ready")

    def kernel(schema):
        return kmeans_kernels.more_rounds(schema, STANDSTILL)

    more, further = (state.filter(found).limit(1).count() > 0 for found in (running, ready))
    while more:
        r += 1
        if further:
            nxt = _further(pts, state.filter(ready), g, of_points, kernel, 0, width, broadcast).unionByName(state.filter(~ready))
        else:
            sums = _assigned_sums(pts, state.filter(running), g, of_points, width, broadcast)
            nxt = _moved(state, sums, g).select(
                *g,
                F.when(running, F.col("_new")).otherwise(F.col("cents")).alias("cents"),
                F.when(running, F.col("cents")).otherwise(F.col("prev")).alias("prev"),
                F.when(running & stands, F.col("_max_iter"))
                .otherwise(F.col("rounds") + running.cast("int"))
                .alias("rounds"),
                F.when(running, F.col("_shift") < F.col("_eps")).otherwise(F.col("converged")).alias("converged"),
                _total("size").alias("points"),
                "_max_iter",
                "_eps",
                F.col("_shift").alias("shift"),
                _next_reach(width).alias("reach"),
                _total("near").alias("near"),
            ).withColumn("ready", _ready(width))
        # The write also counts what is still running, so no separate job checks for it.
        left = Observation(f"lloyd-{r}")
        counts = F.count_if(running).alias("groups"), F.count_if(ready).alias("ready"), F.sum(F.when(running, F.col("points"))).alias("points")
        state = save(nxt.observe(left, *counts), os.path.join(work_dir, f"round={r}"))
        more, further = left.get["groups"] > 0, left.get["ready"] > 0
        if more and 2 * left.get["points"] < cached:
            fewer = pts.join(small(state.filter(running).select(*of_points).distinct()), of_points, "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
            cached = fewer.agg(F.sum("n")).first()[0]
            pts.unpersist()
            pts = fewer
    pts.unpersist()
    return state.select(*start.columns)


def fit_report(points: DataFrame, result: LloydResult) -> DataFrame:
    """Final centroids with their member counts under the final centroids."""
    g = result.group_cols
    sizes = cluster_sizes(points.select(*g, "features"), result.final_centroids(), g)
    return result.centroids().join(sizes, [*g, "cluster"]).select(
        *g, "cluster", "centroid", "size", "rounds", "converged"
    )


@dataclass
class DailyResult:
    """Per group, day and cluster: ``centroid`` and ``size`` (members under that day's final
    centroids among the points recorded up to that day)."""

    models: DataFrame
    work_dir: str


_STEP_DIR = re.compile(r"^step=(\d+)$")


def lloyd_daily(
    points: DataFrame,
    seeds: DataFrame,
    group_cols: list[str],
    max_iter: int = 400,
    eps: float = 0.001,
    work_dir: str | None = None,
) -> DailyResult:
    """Refit every group once per day on the points recorded up to that day, each day
    warm-started from the previous day's result (the first day from ``seeds``).

    ``points`` is ``(<group>, day int, features)`` with ``day`` the recording day (days since
    1970-01-01); a group's days run from its first to its last point day. A group that fits into a
    task is refitted there day by day. For the others, a step runs one Lloyd round for every
    unfinished group, each on its own current day, or all rounds that need only undecided points, also
    those of later days.

    Sizes need an assignment to a day's final centroids; that assignment is the first round
    of the next day, so it is counted there for the points of the previous day (one closing
    step counts the last day). The state, each finished day's centroids and the counts are
    written per step below ``work_dir``; a stopped refit resumes from its last step.
    """
    spark = points.sparkSession
    g = list(group_cols)
    work_dir = work_dir or new_work_dir(spark, "daily")
    points = points.select(*g, "day", "features").persist(StorageLevel.MEMORY_AND_DISK)
    in_task, in_rounds = split_by_size(points, g, F.sum(F.size("features")), TASK_VALUES)
    packed_seeds = pack_centroids(seeds, g).withColumnRenamed("_cents", "cents")
    schema = StructType([*seeds.select(*g).schema.fields, *StructType.fromDDL("day int, cluster int, centroid array<double>, size long").fields])
    kernel = kmeans_kernels.fit_days(to_arrow_schema(schema), max_iter, eps)
    models = fit_in_tasks(points.join(in_task, g, "left_semi"), packed_seeds.join(in_task, g, "left_semi"), g, kernel, schema, os.path.join(work_dir, "whole"))
    if in_rounds:
        large = _daily_in_rounds(points.join(in_rounds, g, "left_semi"), seeds, g, max_iter, eps, work_dir)
        models = models.unionByName(large)
    points.unpersist()
    return DailyResult(models, work_dir)


def _daily_in_rounds(points: DataFrame, seeds: DataFrame, g: list[str], max_iter: int, eps: float, work_dir: str) -> DataFrame:
    """``(<group>, day, cluster, centroid, size)`` of every group.

    Jobs alternate as in ``_in_rounds``. One that runs on undecided points goes on to later days, if centroids keep
    within their distance.
    """
    spark = points.sparkSession
    pts = _packed_points(points.select(*g, "day", "features"), g)
    width = pts.agg(F.max(F.size("x") / F.col("n")).cast("int")).first()[0] or 0

    def step_path(kind: str, s: int) -> str:
        return os.path.join(work_dir, kind, f"step={s}")

    done = sorted(
        int(m.group(1))
        for name in list_dirs(spark, os.path.join(work_dir, "state"))
        if (m := _STEP_DIR.match(name)) and completed(spark, step_path("state", int(m.group(1))))
    )
    if done:
        s = done[-1]
        state = spark.read.parquet(step_path("state", s))
    else:
        s = 0
        spans = pts.groupBy(*g).agg(F.min(F.array_min("days")).alias("first_day"), F.max(F.array_max("days")).alias("last_day"))
        start = pack_centroids(seeds, g).join(spans, g).select(
            *g,
            F.col("_cents").alias("cents"),
            F.col("first_day").alias("day"),
            "first_day",
            "last_day",
            F.lit(0).alias("rounds"),
            F.lit(False).alias("counting"),
            F.lit(False).alias("done"),
            F.col("_cents").alias("prev"),
            F.col("first_day").alias("prev_day"),
            F.lit(0).cast("long").alias("points"),
            F.lit(0.0).alias("shift"),
            F.lit(0.0).alias("reach"),
            F.lit(0).cast("long").alias("near"),
            F.lit(False).alias("ready"),
            F.array().cast(f"array<struct<day: int, cents: {CENTS}>>").alias("models"),
            F.array().cast("array<struct<day: int, sizes: array<struct<cluster: int, size: bigint>>>>").alias("counts"),
        )
        state = save(start, step_path("state", 0))
    broadcast = _cells_of(state) <= BROADCAST_CELL_LIMIT

    running = ~F.col("done")
    ready = running & F.col("ready")
    # A day's first round assigns points to the centroids of the day before.
    first_round = running & (F.col("rounds") == 0) & (F.col("day") > F.col("first_day"))
    finished = running & ~F.col("counting") & ((F.col("_shift") < F.lit(eps)) | (F.col("rounds") + 1 >= max_iter))
    sizes = F.transform(
        "cents",
        lambda c: F.struct(
            c["cluster"].alias("cluster"), F.coalesce(_member(c)["earlier"], F.lit(0)).cast("long").alias("size")
        ),
    )

    def kernel(schema):
        return kmeans_kernels.more_days(schema, max_iter, eps, DAYS_AHEAD)

    more, further = (state.filter(found).limit(1).count() > 0 for found in (running, ready))
    while more:
        s += 1
        if further:
            # What earlier steps have finished stands in their own tables.
            others = state.filter(~ready).withColumns({"models": F.slice("models", 1, 0), "counts": F.slice("counts", 1, 0)})
            nxt = _further(pts, state.filter(ready), g, g, kernel, DAYS_AHEAD, width, broadcast).unionByName(others)
        else:
            sums = _assigned_sums(pts, state.filter(running), g, g, width, broadcast)
            nxt = _moved(state, sums, g).select(
                *g,
                F.when(running & ~F.col("counting"), F.col("_new")).otherwise(F.col("cents")).alias("cents"),
                (F.col("day") + finished.cast("int")).alias("day"),
                "first_day",
                "last_day",
                F.when(finished, F.lit(0)).otherwise(F.col("rounds") + 1).alias("rounds"),
                (finished & (F.col("day") + 1 > F.col("last_day"))).alias("counting"),
                (F.col("done") | F.col("counting")).alias("done"),
                F.col("cents").alias("prev"),
                F.col("day").alias("prev_day"),
                _total("size").alias("points"),
                F.col("_shift").alias("shift"),
                _next_reach(width).alias("reach"),
                _total("near").alias("near"),
                F.when(finished, F.array(F.struct("day", F.col("_new").alias("cents")))).alias("models"),
                F.when(first_round, F.array(F.struct((F.col("day") - 1).alias("day"), sizes.alias("sizes")))).alias("counts"),
            ).withColumn("ready", _ready(width))
        left = Observation(f"daily-{s}")
        state = save(nxt.observe(left, F.count_if(running).alias("groups"), F.count_if(ready).alias("ready")), step_path("state", s))
        more, further = left.get["groups"] > 0, left.get["ready"] > 0
    pts.unpersist()
    steps = spark.read.parquet(os.path.join(work_dir, "state")).filter((F.col("step") >= 1) & (F.col("step") <= s))
    models = steps.select(*g, F.inline("models")).select(*g, "day", F.inline("cents"))
    sizes = steps.select(*g, F.inline("counts")).select(*g, "day", F.inline("sizes"))
    keys = [*g, "day", "cluster"]
    return models.join(sizes, keys, "left").select(*keys, "centroid", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
