"""Similarity graph of a point set and the matrices built on it.

Points are ``(g, id, features)`` with ``g`` the group (a file, a run). For every group:

* ``A[i][j] = exp(-|x_i - x_j|^2 / 2)`` for ``i != j`` and 0 on the diagonal; the bandwidth
  is fixed, so a point far from all others has degree 0;
* ``degree_i = sum_j A[i][j]``, the diagonal of D;
* ``W = D^-1/2 A D^-1/2``, defined only when no degree is 0.

Row sums, minima and totals are reduced inside the tiles; only the ``*_cells`` functions
expand a matrix into one row per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tile_kernels as K
from . import tiles


def pairwise_sq(points: DataFrame) -> DataFrame:
    """``(g, i, j, value)``: squared distance of every pair ``i < j``."""
    return tiles.run(points, K.pair_cells("sq"), tiles.CELLS)


def similarity_cells(points: DataFrame) -> DataFrame:
    """``(g, i, j, value)``: A for every ordered pair ``i != j`` (the zero diagonal is left out)."""
    return tiles.run(points, K.pair_cells("sym"), tiles.CELLS)


def point_stats(points: DataFrame) -> DataFrame:
    """``(g, id, degree, nearest_sq)``: degree and squared distance to the nearest other point
    (null for a group of one point)."""
    partial = tiles.run(points, K.point_stats, tiles.POINT_STATS)
    return partial.groupBy("g", "id").agg(F.sum("degree").alias("degree"), F.min("nearest_sq").alias("nearest_sq"))


def degrees(points: DataFrame) -> DataFrame:
    """``(g, id, degree)``; points too far apart for a similarity above 0 are never compared."""
    return tiles.run_near(points, K.row_sums, tiles.DEGREES).groupBy("g", "id").agg(F.sum("degree").alias("degree"))


def isolated(points: DataFrame) -> DataFrame:
    """Points whose degree is exactly 0: ``(g, id, nearest_sq)``."""
    return point_stats(points).filter(F.col("degree") == F.lit(0.0)).select("g", "id", "nearest_sq")


def failed_groups(degree_table: DataFrame) -> DataFrame:
    """Groups with a zero degree, for which D^-1/2 and W do not exist: ``(g, zero_degrees)``."""
    return (
        degree_table.groupBy("g")
        .agg(F.count_if(F.col("degree") == F.lit(0.0)).alias("zero_degrees"))
        .filter(F.col("zero_degrees") > 0)
    )


def inverse_sqrt_degrees(degree_table: DataFrame) -> DataFrame:
    """``(g, id, value)`` with value = degree^-1/2, for groups without a zero degree."""
    ok = degree_table.join(failed_groups(degree_table).select("g"), "g", "left_anti")
    return ok.select("g", "id", F.pow(F.col("degree"), F.lit(-0.5)).alias("value"))


def with_scale(points: DataFrame, scale: DataFrame) -> DataFrame:
    """Attach ``aux = [degree^-1/2]`` to points of groups that have a scale (inner join)."""
    return points.join(scale.select("g", "id", F.array(F.col("value")).alias("aux")), ["g", "id"])


def normalized_cells(points: DataFrame, scale: DataFrame) -> DataFrame:
    """``(g, i, j, value)``: W for every ordered pair ``i != j`` of groups with a scale."""
    return tiles.run(with_scale(points, scale), K.pair_cells("norm"), tiles.CELLS)


def norm_totals(points: DataFrame, scale: DataFrame) -> DataFrame:
    """``(g, n, sum_w, sum_sq_diff)``: the sum of W over all N^2 cells and the squared
    Frobenius distance between A and W, for groups with a scale."""
    scaled = with_scale(points, scale)
    partial = tiles.run_near(scaled, K.norm_totals, tiles.NORM_TOTALS)
    sums = partial.groupBy("g").agg(F.sum("sum_w").alias("sum_w"), F.sum("sum_sq_diff").alias("sum_sq_diff"))
    counts = scaled.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(sums, "g").select("g", "n", "sum_w", "sum_sq_diff")


def transpose_cells(points: DataFrame) -> DataFrame:
    """``(g, i, j, value)`` of X^T: i is the coordinate, j the point id. No shuffle."""
    return points.select("g", F.col("id").alias("j"), F.posexplode("features").alias("i", "value")).select(
        "g", F.col("i").cast("long").alias("i"), "j", "value"
    )


def gram_cells(points: DataFrame) -> DataFrame:
    """``(g, i, j, value)`` of X^T X, every cell of the d x d matrix.

    Each task forms the partial product of its own rows with NumPy, so the shuffle carries
    d^2 values per task and group instead of d^2 per point.
    """
    partial = points.select("g", "features").mapInArrow(K.gram_partials, tiles.CELLS)
    return partial.groupBy("g", "i", "j").agg(F.sum("value").alias("value"))
