"""All-pairs work (distances, similarity graphs, silhouettes, SymNMF products) as tiles.

An exact all-pairs operator over N points costs O(N^2) whatever the engine. Spreading it
evenly is what matters, so the points of each group are cut into blocks and every pair of
blocks of a group becomes one tile, computed by a NumPy kernel inside
``mapInArrow`` (see ``tile_kernels``):

* a point's block is ``pmod(xxhash64(id), nb)`` with ``nb = ceil(n / BLOCK_ROWS)`` for its
  group, so a group that holds a third of all points simply has many blocks;
* the tile list, ``(g, bi, bj)`` per group, is tiny; it is repartitioned to a fixed number
  of partitions before the blocks are joined to it, so tiles of one hot group spread over
  all tasks. Joins are on ``(g, block)``, a key with no hot values; AQE broadcasts the
  block table when it is small;
* work on similarities alone skips most tiles of spread-out points: ``placed`` cuts the blocks
  by place instead of by hash, and ``near_tiles`` drops every two blocks whose bounding boxes are
  so far apart that each similarity between them is exactly 0;
* kernels reduce inside the tile (row sums, W·H) so only
  O(N · nb) rows are shuffled, except where the caller asks for the matrix cells.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ..runtime import materialize
from . import tile_kernels
from .positions import with_positions

cloudpickle.register_pickle_by_value(tile_kernels)

# Points per block. A tile holds two blocks and the kernel a few block-by-block matrices:
# 512 x 512 doubles is 2 MB.
BLOCK_ROWS = 512
# exp(-d2 / 2) is 0 in doubles from a squared distance of about 1,490.3 on; the rest is for rounding.
REACH_SQ = 1500.0
# Side of the grid cells by which points are ordered: the reach.
CELL_SIDE = 39.0
# Groups with fewer blocks than this have too few tiles for ordering their points to pay.
PLACED_FROM = 8
# Upper bound on the partitions of the tile list.
MAX_TILE_PARTITIONS = 20_000

CELLS = "g long, i long, j long, value double"
DEGREES = "g long, id long, degree double"
POINT_STATS = "g long, id long, degree double, nearest_sq double"
NORM_TOTALS = "g long, sum_w double, sum_sq_diff double"
BOXES = "g long, b int, low array<double>, high array<double>"
WH = "g long, id long, c int, value double"


def _block_counts(points: DataFrame, block_rows: int) -> DataFrame:
    return points.groupBy("g").agg(F.count(F.lit(1)).alias("n")).select(
        "g", "n", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(block_rows))).cast("int").alias("nb")
    )


def placed(points: DataFrame, block_rows: int | None = None) -> DataFrame:
    """``points`` with a column ``b``: blocks of neighbouring points instead of hashed ones.

    Points stand in the order of their grid cells, one coordinate after the other, and then of
    their ids, so a cell with very many points is cut as well. Coordinates that stay within a
    cell don't matter to the order.
    """
    cells = F.transform("features", lambda x: F.floor(x / F.lit(CELL_SIDE)))
    ordered = with_positions(points.withColumn("_place", F.struct(cells.alias("cells"), F.col("id").alias("id"))), ["g"], "_place")
    return ordered.withColumn("b", F.floor(F.col("position") / F.lit(block_rows or BLOCK_ROWS)).cast("int")).drop("_place", "position")


def _block_of(points: DataFrame):
    """The column ``b`` of placed points, else a block by the hash of the id."""
    return F.col("b") if "b" in points.columns else F.pmod(F.xxhash64("id"), F.col("nb")).cast("int").alias("b")


def point_blocks(points: DataFrame, block_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Cut ``(g, id, features[, aux][, b])`` into blocks, by ``b`` if there is one.

    Returns ``(blocks, counts)``: blocks are ``(g, b, ids, x, aux)`` with rows sorted by id
    and vectors flattened; counts are ``(g, n, nb)``.
    """
    counts = _block_counts(points, block_rows or BLOCK_ROWS)
    aux = F.col("aux") if "aux" in points.columns else F.lit(None).cast("array<double>")
    # One row per group. AQE broadcasts it when small and otherwise splits a skewed group's
    # partition of the join, so a group holding a third of all points is not one task.
    keyed = points.join(counts.select("g", "nb"), "g").select("g", _block_of(points), "id", "features", aux.alias("aux"))
    return gathered(keyed), counts


def gathered(points: DataFrame) -> DataFrame:
    """One row ``(g, b, ids, x, aux)`` for each block ``b`` of ``(g, b, id, features, aux)``."""
    blocks = points.groupBy("g", "b").agg(F.array_sort(F.collect_list(F.struct("id", "features", "aux"))).alias("_rows"))
    return blocks.select(
        "g",
        "b",
        F.transform("_rows", lambda p: p["id"]).alias("ids"),
        F.flatten(F.transform("_rows", lambda p: p["features"])).alias("x"),
        F.flatten(F.transform("_rows", lambda p: F.coalesce(p["aux"], F.array().cast("array<double>")))).alias("aux"),
    )


def tile_list(counts: DataFrame) -> DataFrame:
    """``(g, bi, bj)`` for every two blocks of each group once, and each block with itself, spread evenly.

    The blocks stand in a circle and each one is paired with the half of them that follows, so that no block has
    more tiles than another (but for one, if their number is even).
    """
    following = F.expr("sequence(0, cast(if(nb % 2 = 0 and bi >= nb / 2, nb / 2 - 1, floor(nb / 2)) as int))")
    pairs = counts.select("g", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bi"), "nb").select(
        "g", "bi", "nb", F.explode(following).alias("_step")
    )
    pairs = pairs.select("g", "bi", F.pmod(F.col("bi") + F.col("_step"), F.col("nb")).cast("int").alias("bj"))
    return pairs.repartition(tile_partitions(counts.sparkSession), "g", "bi", "bj")


def near_tiles(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """The tiles of ``tile_list`` in which a similarity above 0 is possible."""
    boxes = blocks.select("g", "b", "ids", "x").mapInArrow(tile_kernels.bounding_boxes, BOXES)
    side_i, side_j = (boxes.select("g", *(F.col(c).alias(f"{c}{side}") for c in ("b", "low", "high"))) for side in "ij")
    # Along each coordinate, one box ends before the other begins, or they overlap.
    apart = F.zip_with(
        F.zip_with("lowi", "highj", lambda a, b: a - b), F.zip_with("lowj", "highi", lambda a, b: a - b), lambda a, b: F.greatest(a, b, F.lit(0.0))
    )
    gap_sq = F.aggregate(apart, F.lit(0.0), lambda total, x: total + x * x)
    found = tile_list(counts).join(side_i, ["g", "bi"]).join(side_j, ["g", "bj"]).filter(gap_sq <= F.lit(REACH_SQ))
    return found.select("g", "bi", "bj").repartition(tile_partitions(counts.sparkSession), "g", "bi", "bj")


def tile_partitions(spark) -> int:
    """Partitions of a tile list: a few per core, so tiles of one group spread over every
    task slot without counting them first."""
    return max(1, min(MAX_TILE_PARTITIONS, 4 * spark.sparkContext.defaultParallelism))


def _paired(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """The blocks of both sides next to each other for every ``(g, bi, bj)``."""
    side_i, side_j = (
        blocks.select("g", F.col("b").alias(f"b{side}"), *(F.col(c).alias(f"{c}_{side}") for c in ("ids", "x", "aux"))) for side in "ij"
    )
    return pairs.join(side_i, ["g", "bi"]).join(side_j, ["g", "bj"]).select(
        "g", "bi", "bj", "ids_i", "x_i", "aux_i", "ids_j", "x_j", "aux_j"
    )


def tiles(points: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Tiles ``(g, bi, bj, ids_i, x_i, aux_i, ids_j, x_j, aux_j)`` over ``(g, id, features[, aux])``."""
    blocks, counts = point_blocks(points, block_rows)
    return _paired(tile_list(counts), blocks)


def aux_blocks(aux: DataFrame) -> DataFrame:
    """Per-point values ``(g, id, b, aux)`` cut into their blocks ``b``: ``(g, b, aux)`` flattened
    in id order, aligned with the ``ids`` that ``point_blocks`` gives for the same ``b``."""
    return aux.groupBy("g", "b").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("id", "aux"))), lambda p: p["aux"])).alias("aux")
    )


def tiles_with_aux(blocks: DataFrame, pairs: DataFrame, aux: DataFrame) -> DataFrame:
    """The tiles ``pairs`` over blocks cut once (``point_blocks``, e.g. materialized) with fresh
    per-point ``aux`` values. Only the aux values are shuffled; the coordinates are not cut again.
    Every point of the groups in ``pairs`` must have an aux row with its block ``b``."""
    return _paired(pairs, blocks.drop("aux").join(aux_blocks(aux), ["g", "b"]))


def run(points: DataFrame, kernel, schema: str | StructType | DataType, block_rows: int | None = None) -> DataFrame:
    """Apply a tile kernel to every tile of ``points`` (``g, id, features[, aux]``)."""
    return tiles(points, block_rows).mapInArrow(kernel, schema)


def run_near(points: DataFrame, kernel, schema: str | StructType | DataType, block_rows: int | None = None) -> DataFrame:
    """As ``run``, for kernels to which a similarity of 0 adds nothing: far blocks of large groups never meet."""
    if _block_counts(points, block_rows or BLOCK_ROWS).filter(F.col("nb") >= PLACED_FROM).isEmpty():
        return run(points, kernel, schema, block_rows)
    blocks, counts = point_blocks(placed(points, block_rows), block_rows)
    blocks = materialize(blocks)
    return _paired(near_tiles(blocks, counts), blocks).mapInArrow(kernel, schema)
