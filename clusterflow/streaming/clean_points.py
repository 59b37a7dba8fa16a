"""The clean points table and seed assignments, kept up to date as feature rows arrive.

``feature_rows`` files are read as a stream that keeps no state, however many points there are. The
``foreachBatch`` sink takes the latest version of each point in a micro-batch, judges it (quarantine
reason), assigns it to the nearest supplied seed centroid if it is usable, and writes all of them as one
change set ``batch_id=<n>`` below the output folder. Writing a batch overwrites only its own folder, so a
batch replayed after a failure replaces its earlier attempt instead of adding to it.

The tables readers use are views over the change sets: the version with the latest ``ingested_at`` wins,
also if an older one arrives after it. A correction replaces the earlier row, a quarantined correction removes the point, and
hourly counts move with it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.vectors import nearest, unusable_reason
from ..operators import kmeans as km
from ..sources.feature_rows import CLEAN_COLUMNS, utc_hour

VERSION_FIELDS = ["dataset_id", "features", "tag", "source", "recorded_at", "ingested_at"]


def _changes_dir(out_dir: str) -> str:
    return os.path.join(out_dir, "changes")


def _write_changes(datasets: DataFrame, seeds: DataFrame | None, out_dir: str):
    """The ``foreachBatch`` function: judge, assign and write one change set."""

    def write(batch: DataFrame, batch_id: int) -> None:
        dims = datasets.select("dataset_id", "dims")
        latest = batch.groupBy("point_id").agg(F.max_by(F.struct(*VERSION_FIELDS), F.col("ingested_at")).alias("v"))
        judged = (
            latest.select("point_id", "v.*")
            .join(dims, "dataset_id", "left")
            .withColumn("reason", unusable_reason(F.col("features"), F.col("dims")))
            .drop("dims")
        )
        if seeds is not None:
            # Each row is assigned where it is; without seeds or a usable vector there is no cluster.
            packed = km.pack_centroids(seeds, ["dataset_id"])
            near = F.when(F.col("reason").isNull(), nearest(F.col("features"), F.col("_cents")))
            judged = judged.join(packed, "dataset_id", "left").withColumn("_near", near)
            judged = judged.withColumn("cluster", F.col("_near.cluster")).withColumn("distance", F.sqrt("_near.d2")).drop("_near", "_cents")
        else:
            judged = judged.withColumn("cluster", F.lit(None).cast("int")).withColumn(
                "distance", F.lit(None).cast("double")
            )
        out = judged.withColumn("hour", utc_hour(F.col("recorded_at")))
        out.write.mode("overwrite").parquet(os.path.join(_changes_dir(out_dir), f"batch_id={batch_id}"))

    return write


def start(
    spark: SparkSession,
    source_dir: str,
    datasets: DataFrame,
    seeds: DataFrame | None,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start the stream over the Parquet files of ``source_dir`` (only those matching
    ``file_glob`` when given, or lying in a folder that does); files are taken in arrival order.

    ``seeds`` is ``(dataset_id, cluster, centroid)`` (static) or None. With
    ``available_now`` the query processes what is there and stops; otherwise it keeps
    running. ``checkpoint_dir`` must be on storage shared by the cluster.
    """
    source = os.path.join(source_dir, file_glob) if file_glob else source_dir
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    writer = (
        rows.writeStream.outputMode("append")
        .foreachBatch(_write_changes(datasets, seeds, out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest written version of every point, usable or not, with its ``reason``."""
    changes = spark.read.parquet(_changes_dir(out_dir))
    fields = [c for c in changes.columns if c not in ("point_id", "batch_id")]
    return (
        changes.groupBy("point_id")
        .agg(F.max_by(F.struct(*fields), F.col("ingested_at")).alias("_v"))
        .select("point_id", "_v.*")
    )


def clean_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean points table as maintained by the stream."""
    return current_versions(spark, out_dir).filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def assignments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Nearest seed cluster and distance of every clean point of a dataset with seeds."""
    return (
        current_versions(spark, out_dir)
        .filter(F.col("reason").isNull() & F.col("cluster").isNotNull())
        .select("point_id", "dataset_id", "cluster", "distance")
    )


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clean points per dataset, seed cluster and UTC hour of recording."""
    current = current_versions(spark, out_dir).filter(F.col("reason").isNull() & F.col("cluster").isNotNull())
    return current.groupBy("dataset_id", "cluster", "hour").agg(F.count(F.lit(1)).alias("points"))
