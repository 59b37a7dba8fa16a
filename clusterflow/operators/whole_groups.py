"""Iterative fits of groups that fit into a task: all steps in memory, thousands of groups side by side.

Larger groups take one Spark job per step instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..runtime import completed, save


def split_by_size(rows: DataFrame, keys: list[str], size: Column, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Keys of the groups whose ``size``, an aggregate, is within ``limit``, and of the others if there are any."""
    sizes = rows.groupBy(*keys).agg(size.alias("_size")).persist(StorageLevel.MEMORY_AND_DISK)
    fits = F.col("_size") <= limit
    more = sizes.filter(~fits).limit(1).count() > 0
    return sizes.filter(fits).select(*keys), sizes.filter(~fits).select(*keys) if more else None


def fit_in_tasks(
    rows: DataFrame, models: DataFrame, keys: list[str], kernel: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType, path: str
) -> DataFrame:
    """Apply ``kernel`` to the rows and models of each group in one task, and keep the result in ``path``.

    A result that an earlier, stopped run has left there complete is read instead.
    """
    spark = rows.sparkSession
    if completed(spark, path):
        return spark.read.schema(schema).parquet(path)
    # Models may stem from the same table as the rows, whose columns they must not be taken for.
    own = models.select(*(F.col(c).alias(c) for c in models.columns))
    return save(rows.groupBy(*keys).cogroup(own.groupBy(*keys)).applyInArrow(kernel, schema), path)
