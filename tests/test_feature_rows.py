"""Ingest of delivered vector rows, compared with reference SQL in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import assert_same, duck

from clusterflow.plans import datasets as ds
from clusterflow.plans import datasets_sql as sql
from clusterflow.sources import feature_rows as fr


@pytest.mark.parametrize(
    "job, query",
    [
        (ds.feature_rows_ingest, sql.CLEAN_POINTS),
        (ds.validate_points, sql.QUARANTINED_POINTS),
        (ds.latest_point_versions, sql.LATEST_POINT_VERSIONS),
        (ds.points_shape, sql.POINTS_SHAPE),
        (ds.point_positions, sql.POINT_POSITIONS),
        (ds.dataset_summary, sql.DATASET_SUMMARY),
        (ds.first_k_seeds, sql.FIRST_K_SEEDS),
        (ds.assign_to_seed_centroids, sql.ASSIGN_TO_SEED_CENTROIDS),
        (ds.cluster_sizes, sql.CLUSTER_SIZES),
        (ds.late_arrivals, sql.LATE_ARRIVALS),
        (ds.points_to_cells, sql.POINTS_TO_CELLS),
        (ds.repeated_coordinates, sql.REPEATED_COORDINATES),
        (ds.update_centroids, sql.UPDATE_CENTROIDS),
        (ds.centroid_shift, sql.CENTROID_SHIFT),
        (ds.seed_probabilities, sql.SEED_PROBABILITIES),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(query, base))


def test_quarantine_and_clean_cover_every_point(spark, odd):
    clean = {r[0] for r in ds.feature_rows_ingest(spark, odd).select("point_id").collect()}
    bad = {r[0] for r in ds.validate_points(spark, odd).select("point_id").collect()}
    every = {r[0] for r in duck("SELECT DISTINCT point_id FROM feature_rows", odd)}
    assert not clean & bad
    assert clean | bad == every


def test_points_to_cells_round_trip(spark, sf001):
    cells = ds.points_to_cells(spark, sf001)
    back = ds.from_cells(cells).select("point_id", F.col("features").alias("back"))
    clean = ds.feature_rows_ingest(spark, sf001).select("point_id", "features")
    diff = back.join(clean, "point_id").filter(F.col("features") != F.col("back"))
    assert diff.count() == 0
    assert back.count() == clean.count()


def test_positions_do_not_depend_on_partitioning(spark, sf001):
    from clusterflow.operators.positions import with_positions

    clean = ds.feature_rows_ingest(spark, sf001).select("point_id", "dataset_id")
    a = with_positions(clean, ["dataset_id"], "point_id", num_partitions=3)
    b = with_positions(clean.repartition(11), ["dataset_id"], "point_id", num_partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_repeated_coordinates_groups(spark, sf001):
    groups = ds.repeated_coordinates(spark, sf001).collect()
    for g in groups:
        assert g.size == len(g.point_ids) >= 2
        assert g.first_point_id == min(g.point_ids)


def test_written_tables_hold_every_point_once(spark, odd, scratch_dir):
    rows, datasets = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("feature_rows", "datasets"))
    for _ in range(2):
        clean, quarantined = fr.write_ingest(rows, datasets, scratch_dir)
    assert_same(clean, duck(sql.CLEAN_POINTS, odd))
    assert clean.count() + quarantined.count() == rows.select("point_id").distinct().count()
