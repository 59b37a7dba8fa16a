"""Physical plans: no row-at-a-time Python, no single-partition steps over points, and
all-pairs work in vectorized Arrow batches."""

from __future__ import annotations

from clusterflow.plans import datasets as ds
from clusterflow.plans import matrices as mx


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assignment_stays_in_the_jvm(spark, sf001):
    plan = plan_of(ds.assign_to_seed_centroids(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_positions_do_not_gather_points_in_one_partition(spark, sf001):
    plan = plan_of(ds.point_positions(spark, sf001))
    assert "SinglePartition" not in plan


def test_all_pairs_run_as_arrow_batches(spark, data_dir):
    import os

    plan = plan_of(mx.degrees(spark, os.path.join(data_dir, "sf0.1")))
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan
