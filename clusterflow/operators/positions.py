"""0-based row positions within groups, without a per-group window.

A window partitioned by the group would put a hot group (one dataset may hold a third of
all points) into a single task. Instead the rows are range-partitioned on (group, order),
so a hot group is spread over many partitions. Each partition numbers its rows with
``monotonically_increasing_id`` (consecutive within a partition once sorted), and a small
table of per-(partition, group) counts gives each slice its offset, the number of rows of
the same group in earlier partitions. The partitioned rows are written once and both sides
read them back: Spark samples the range bounds anew each time it plans the partitioning, so
offsets from a second run would belong to other partitions. That table has at most one row per partition and per
group, so AQE broadcasts it whenever it is small; it is not hinted, because the number of
groups grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import materialize


def with_positions(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position``: the number of rows of the same group with a smaller ``order_col``.

    ``order_col`` must be unique within a group. The result does not depend on the storage
    order or partitioning of ``df``.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, order_col]
    ranged = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    slices = ranged.groupBy("_part", *group_cols).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return (
        ranged.join(offsets.select("_part", *group_cols, "_first", "_offset"), ["_part", *group_cols])
        .withColumn(position_col, (F.col("_row") - F.col("_first") + F.col("_offset")).cast("long"))
        .drop("_part", "_row", "_first", "_offset")
    )


def first_rows(df: DataFrame, group_cols: list[str], order_col: str, k_col: str, max_k: int) -> DataFrame:
    """The first ``k`` rows of every group by ``order_col``, numbered from 0 as ``rank``.

    ``k`` is a column; ``max_k`` (a literal bound on it) lets Spark cut every group to
    ``max_k`` rows in each task before the shuffle, so a hot group sends only ``max_k`` rows
    per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(order_col)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= F.lit(max_k))
        .filter(F.col("_rank") <= F.col(k_col))
        .withColumn("rank", (F.col("_rank") - 1).cast("int"))
        .drop("_rank")
    )


def numbered_groups(df: DataFrame, group_cols: list[str], number_col: str = "g") -> DataFrame:
    """Every group once, with a whole number of its own for operators that take a single group column."""
    return materialize(df.select(*group_cols).distinct().withColumn(number_col, F.monotonically_increasing_id()))
