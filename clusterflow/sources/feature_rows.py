"""Delivered vector rows → one clean current version per point.

``feature_rows`` holds every delivery: byte-equal repeats, corrections (a later
``ingested_at`` for the same ``point_id``) and unusable vectors. The current version of a
point is its row with the latest ``ingested_at``. A point whose current version cannot be
clustered is quarantined; an older valid version is never used in its place.

All steps group by ``point_id`` only, a key with a handful of rows at most, so the shuffles
here have no hot keys and aggregate partially before the exchange.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import unusable_reason
from ..runtime import small

CLEAN_COLUMNS = ["point_id", "dataset_id", "features", "tag", "recorded_at", "ingested_at"]
DEFAULT_K = 3
LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def dataset_dims(datasets: DataFrame) -> DataFrame:
    """``(dataset_id, dims, k)``: declared width and the number of clusters to use (3 if unstated)."""
    return datasets.select(
        "dataset_id",
        "dims",
        F.coalesce(F.col("target_k"), F.lit(DEFAULT_K)).cast("int").alias("k"),
    )


def point_versions(feature_rows: DataFrame) -> DataFrame:
    """One row per ``point_id``: its latest delivery plus delivery counts.

    Columns: the latest row's fields, ``deliveries`` (rows for the point) and ``versions``
    (distinct ``ingested_at`` values; rows sharing one are identical copies).
    """
    fields = [c for c in feature_rows.columns if c != "point_id"]
    latest = F.max_by(F.struct(*fields), F.col("ingested_at"))
    return (
        feature_rows.groupBy("point_id")
        .agg(
            latest.alias("_latest"),
            F.count(F.lit(1)).alias("deliveries"),
            F.size(F.collect_set("ingested_at")).cast("long").alias("versions"),
        )
        .select("point_id", "_latest.*", "deliveries", "versions")
    )


def judged_versions(feature_rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Current versions with ``reason`` (null when usable) against the dataset's width."""
    dims = small(datasets.select("dataset_id", "dims"))
    return point_versions(feature_rows).join(dims, "dataset_id", "left").withColumn(
        "reason", unusable_reason(F.col("features"), F.col("dims"))
    )


def clean_points(feature_rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """The clean points table: usable current versions, one row per point."""
    return judged_versions(feature_rows, datasets).filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_points(feature_rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Points whose current version is unusable, with the first reason that applies."""
    return judged_versions(feature_rows, datasets).filter(F.col("reason").isNotNull()).select(
        "point_id", "dataset_id", "reason"
    )


def latest_point_versions(feature_rows: DataFrame) -> DataFrame:
    """Last delivered version of every point, usable or not, with its delivery counts."""
    return point_versions(feature_rows).select(
        "point_id", "dataset_id", "features", "ingested_at", "deliveries", "versions"
    )


def write_ingest(feature_rows: DataFrame, datasets: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write ``clean`` and ``quarantine`` tables under ``out_dir``.

    Both are overwritten from the whole input, so running again on the same input leaves the
    same tables. Returns the two tables as read back.
    """
    judged = judged_versions(feature_rows, datasets).persist()
    try:
        clean_path = os.path.join(out_dir, "clean")
        quarantine_path = os.path.join(out_dir, "quarantine")
        judged.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(clean_path)
        judged.filter(F.col("reason").isNotNull()).select("point_id", "dataset_id", "reason").write.mode(
            "overwrite"
        ).parquet(quarantine_path)
    finally:
        judged.unpersist()
    spark = feature_rows.sparkSession
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def late_micros(clean: DataFrame) -> F.Column:
    """Delay between recording and ingestion, in microseconds."""
    return F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("recorded_at"))


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: F.Column) -> F.Column:
    """A timestamp truncated to its UTC hour, independent of the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def points_shape(clean: DataFrame, datasets: DataFrame) -> DataFrame:
    """Clean point count and declared width of every dataset (0 points if none)."""
    counts = clean.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
    return datasets.select("dataset_id", F.col("dims").cast("int").alias("d")).join(
        counts, "dataset_id", "left"
    ).select("dataset_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "d")


def dataset_summary(feature_rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Deliveries, repeats, corrections, quarantined, clean and late points per dataset."""
    judged = judged_versions(feature_rows, datasets)
    is_clean = F.col("reason").isNull()
    per_dataset = judged.groupBy("dataset_id").agg(
        F.sum("deliveries").alias("rows"),
        F.sum(F.col("deliveries") - F.col("versions")).alias("repeats"),
        F.count_if(F.col("versions") > 1).alias("corrected"),
        F.count_if(~is_clean).alias("quarantined"),
        F.count_if(is_clean).alias("clean"),
        F.count_if(is_clean & (late_micros(judged) > LATE_AFTER_MICROS)).alias("late"),
    )
    counts = ["rows", "repeats", "corrected", "quarantined", "clean", "late"]
    return datasets.select("dataset_id", F.regexp_replace(F.col("name"), r"^\s+|\s+$", "").alias("name")).join(
        per_dataset, "dataset_id", "left"
    ).select("dataset_id", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def late_arrivals(clean: DataFrame) -> DataFrame:
    """Per dataset and UTC day of ingestion: clean points that arrived over a day late."""
    delay = late_micros(clean)
    return (
        clean.filter(delay > LATE_AFTER_MICROS)
        .groupBy("dataset_id", utc_day(F.col("ingested_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("late"),
            (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
    )
