"""Streaming jobs run over a table folder until every delivered row has been consumed.

Each function starts the clean-points stream on the ``feature_rows`` files of ``base_dir`` with a
fresh output and checkpoint folder below ``spark.checkpoint.dir``, waits until the
available input is processed, and returns the maintained table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import new_work_dir, table
from ..streaming import clean_points as cp


def run_stream(spark: SparkSession, base_dir: str, with_seeds: bool, max_files_per_trigger: int | None = None) -> str:
    """Consume the whole feature_rows folder; returns the stream's output folder."""
    work = new_work_dir(spark, "stream")
    seeds = None
    if with_seeds:
        seeds = table(spark, base_dir, "seed_centroids").select(
            "dataset_id", F.col("cluster").cast("int").alias("cluster"), "centroid"
        )
    query = cp.start(
        spark,
        base_dir,
        table(spark, base_dir, "datasets"),
        seeds,
        os.path.join(work, "out"),
        os.path.join(work, "checkpoint"),
        max_files_per_trigger,
        file_glob="feature_rows*.parquet",
    )
    query.awaitTermination()
    return os.path.join(work, "out")


def feature_rows_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean points table maintained from the stream of delivered rows."""
    return cp.clean_points(spark, run_stream(spark, base_dir, with_seeds=False))


def stream_assign_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest supplied seed centroid of every clean point, maintained from the stream."""
    return cp.assignments(spark, run_stream(spark, base_dir, with_seeds=True))


def stream_cluster_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly member counts per supplied seed cluster, maintained from the stream."""
    return cp.hourly_counts(spark, run_stream(spark, base_dir, with_seeds=True))
