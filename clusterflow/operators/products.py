"""Products of matrices that are stored as cells, many at once.

The cells are gathered into square blocks, and pairs of blocks are multiplied with NumPy. What is
shuffled grows with the pairs of blocks; a join of single cells would make a row of every
multiplication.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import product_kernels

cloudpickle.register_pickle_by_value(product_kernels)

ZERO_BELOW = 1e-9
# Rows and columns of a block: a full one holds 2 MB of values.
BLOCK_SIDE = 512


def judged_products(jobs: DataFrame, matrices: DataFrame, cells: DataFrame, square: bool = False) -> DataFrame:
    """``(job_id, left_id, right_id, reason)``; ``reason`` says why a job can't run, else it is null.

    With ``square``, the left matrix also needs as many rows as columns.
    """
    shapes = matrices.select("matrix_id", "n_rows", "n_cols")
    outside = (F.col("i") < 0) | (F.col("j") < 0) | (F.col("i") >= F.col("n_rows")) | (F.col("j") >= F.col("n_cols"))
    infinite = F.isnan("value") | (F.abs("value") == float("inf"))
    broken = cells.join(shapes, "matrix_id").groupBy("matrix_id").agg(F.max(outside | infinite).alias("broken"))
    sound = shapes.join(broken, "matrix_id", "left")
    left = sound.select(F.col("matrix_id").alias("left_id"), F.col("n_rows").alias("_rows"), F.col("n_cols").alias("_inner"), F.col("broken").alias("_left"))
    right = sound.select(F.col("matrix_id").alias("right_id"), F.col("n_rows").alias("_outer"), F.col("broken").alias("_right"))
    reason = (
        F.when(F.col("_inner").isNull() | F.col("_outer").isNull(), "a matrix is missing")
        .when((F.col("_inner") != F.col("_outer")) | (F.lit(square) & (F.col("_rows") != F.col("_inner"))), "the shapes don't fit")
        .when(F.coalesce("_left", F.lit(False)) | F.coalesce("_right", F.lit(False)), "a cell is outside its matrix or not finite")
    )
    return jobs.join(left, "left_id", "left").join(right, "right_id", "left").select("job_id", "left_id", "right_id", reason.alias("reason"))


def summed(cells: DataFrame) -> DataFrame:
    """Each place of a matrix once: cells stored for the same place add up."""
    return cells.groupBy("matrix_id", "i", "j").agg(F.sum("value").alias("value"))


def dense_rows(matrices: DataFrame, cells: DataFrame) -> DataFrame:
    """``(matrix_id, i, values)`` of every row of narrow ``matrices``, those without cells included."""
    stored = summed(cells).groupBy("matrix_id", "i").agg(F.map_from_entries(F.collect_list(F.struct("j", "value"))).alias("_v"))
    rows = matrices.filter("n_rows > 0 and n_cols > 0").select("matrix_id", "n_cols", F.explode(F.expr("sequence(0L, n_rows - 1)")).alias("i"))
    values = F.transform(F.expr("sequence(0L, n_cols - 1)"), lambda j: F.coalesce(F.try_element_at("_v", j), F.lit(0.0)))
    return rows.join(stored, ["matrix_id", "i"], "left").select("matrix_id", "i", values.alias("values"))


def products(judged: DataFrame, cells: DataFrame) -> DataFrame:
    """``(job_id, i, j, value)`` of every job without a ``reason``.

    There is a row for each place that a pair of stored cells meets in. Cells stored twice
    for one place add up, and values within ``ZERO_BELOW`` of 0 count as 0.
    """
    ready = judged.filter("reason is null")
    side = BLOCK_SIDE
    left = _blocks(ready, cells, "left_id", side).toDF("job_id", "bi", "bp", "i", "p", "x")
    right = _blocks(ready, cells, "right_id", side).toDF("job_id", "bp", "bj", "q", "j", "y")
    # A tall matrix has many blocks for one inner block; AQE splits such a key.
    pairs = left.join(right, ["job_id", "bp"]).select("job_id", "bi", "bj", "i", "p", "x", "q", "j", "y")
    parts = pairs.mapInArrow(product_kernels.multiply(side), "job_id long, bi long, bj long, places array<int>, totals array<double>")
    block = ["job_id", "bi", "bj"]
    total = parts.repartition(*block).sortWithinPartitions(*block).mapInArrow(product_kernels.add_up(side), "job_id long, i long, j long, value double")
    return total.withColumn("value", F.when(F.abs("value") < ZERO_BELOW, 0.0).otherwise(F.col("value")))


def _blocks(jobs: DataFrame, cells: DataFrame, matrix: str, side: int) -> DataFrame:
    """The blocks of the matrix that each job names in ``matrix``: job, row and column of the block, and
    three lists with row, column and value of its cells."""
    wanted = jobs.select("job_id", F.col(matrix).alias("matrix_id"))
    row, column = (F.floor(F.col(c) / F.lit(side)) for c in ("i", "j"))
    within = F.struct(*((F.col(c) % side).cast("int").alias(c) for c in ("i", "j")), "value")
    held = summed(cells.join(wanted, "matrix_id", "left_semi")).groupBy("matrix_id", row.alias("r"), column.alias("c")).agg(F.collect_list(within).alias("held"))
    return held.join(wanted, "matrix_id").select("job_id", "r", "c", "held.i", "held.j", "held.value")


def job_report(jobs: DataFrame, matrices: DataFrame, cells: DataFrame) -> DataFrame:
    """``(job_id, goal, reason, bad_cells, n_rows, n_cols)`` of every job on supplied matrices.

    ``reason`` is null if the job can be computed, and the shape is then that of its result. ``bad_cells`` counts
    the cells of its matrices that lie outside them or aren't finite, whatever the reason.
    """
    shapes = matrices.select("matrix_id", "n_rows", "n_cols")
    outside = ~F.col("i").between(0, F.col("n_rows") - 1) | ~F.col("j").between(0, F.col("n_cols") - 1)
    bad = outside | F.isnan("value") | (F.abs("value") == float("inf"))
    counted = shapes.join(cells.join(shapes, "matrix_id").groupBy("matrix_id").agg(F.count_if(bad).alias("bad")), "matrix_id", "left")
    left, right = (
        counted.select(F.col("matrix_id").alias(f"{side}_id"), *(F.col(c).alias(f"{side}_{c}") for c in ("n_rows", "n_cols", "bad")))
        for side in ("left", "right")
    )
    joined = jobs.join(left, "left_id", "left").join(right, "right_id", "left")
    fits = F.when(F.col("goal") == "multiply", F.col("left_n_cols") == F.col("right_n_rows")).otherwise(
        (F.col("left_n_rows") == F.col("left_n_cols")) & (F.col("right_n_rows") == F.col("left_n_rows"))
    )
    right_bad = F.when(F.col("left_id") != F.col("right_id"), F.col("right_bad"))
    bad_cells = F.coalesce("left_bad", F.lit(0)) + F.coalesce(right_bad, F.lit(0))
    reason = (
        F.when(~F.col("goal").isin("symnmf", "multiply"), "goal")
        .when(F.col("left_n_rows").isNull() | F.col("right_n_rows").isNull(), "missing matrix")
        .when(~fits, "shape")
        .when(bad_cells > 0, "bad cell")
    )
    judged = joined.select("job_id", "goal", reason.alias("reason"), bad_cells.cast("long").alias("bad_cells"), "left_n_rows", "right_n_cols")
    shape = [F.when(F.col("reason").isNull(), F.col(c)).alias(name) for c, name in (("left_n_rows", "n_rows"), ("right_n_cols", "n_cols"))]
    return judged.select("job_id", "goal", "reason", "bad_cells", *shape)
