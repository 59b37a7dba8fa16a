"""Tables that arrive as a stream may be single files or folders of files. All rows are made up."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from clusterflow.plans import streams as st

AT = datetime(2026, 1, 1, 10, 30)
ROWS = [(1, 7, [0.0, 1.0], 0, "api", AT, AT), (2, 7, [5.0, 5.0], 1, "api", AT, AT), (3, 7, None, 1, "api", AT, AT)]
TABLES = {
    "feature_rows": (ROWS, "point_id long, dataset_id long, features array<double>, tag int, source string, recorded_at timestamp, ingested_at timestamp"),
    "datasets": ([(7, 2, 2)], "dataset_id long, dims int, target_k int"),
    "seed_centroids": ([(7, 0, [0.0, 0.0]), (7, 1, [5.0, 4.0])], "dataset_id long, cluster int, centroid array<double>"),
    "study_files": ([(1, "1.txt", "points", None)], "file_id long, file_name string, kind string, partner_file_id long"),
    "study_lines": ([(1, n, f"{n},{n}") for n in range(1, 5)], "file_id long, line_no long, text string"),
    "study_runs": (
        [(1, "kmeans", "2", None, None, 1, None), (2, "kmeans", "9", None, None, 1, None)],
        "run_id long, goal string, k_arg string, max_iter_arg string, eps_arg string, file_id long, second_file_id long",
    ),
}


@pytest.fixture(scope="module", params=["folders", "files"])
def base_dir(spark, request, tmp_path_factory):
    base = str(tmp_path_factory.mktemp(request.param))
    for name, (rows, schema) in TABLES.items():
        path = os.path.join(base, f"{name}.parquet")
        table = spark.createDataFrame(rows, schema)
        if request.param == "folders":
            table.repartition(2).write.parquet(path)
        else:
            pq.write_table(pa.Table.from_batches(table.toArrow().to_batches()), path)
    return base


def test_delivered_rows(spark, base_dir):
    assert sorted(r.point_id for r in st.feature_rows_stream_ingest(spark, base_dir).collect()) == [1, 2]
    assert sorted(map(tuple, st.stream_assign_clusters(spark, base_dir).collect())) == [(1, 7, 0, 1.0), (2, 7, 1, 1.0)]
    assert sorted((r.cluster, r.points) for r in st.stream_cluster_counts(spark, base_dir).collect()) == [(0, 1), (1, 1)]
