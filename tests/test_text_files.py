"""Text files written and read back, also in many splits; the lines are made up and some are broken on purpose."""

from __future__ import annotations

import os

import pytest

from clusterflow.plans.files import text_file_points
from clusterflow.sources.point_files import read_text, write_text

FILES = {
    1: [f"{i}.5,{-i}" + "\r" * (i % 7 == 0) for i in range(900)],
    2: ["1,2", "", "3,x", "4,5"],
    3: [f"{i}.0,{i}" for i in range(300, 0, -1)],
    4: ["2.0,20,21", "7.0,70,71", "2.0,22,23", "", "5.0,1,1"],
    5: ["1.0,1"],
    6: ["1.5,1"],
}
KINDS = {1: "points", 2: "points", 3: "keys_left", 4: "keys_right", 5: "keys_left", 6: "keys_right"}
PARTNERS = {3: 4, 4: 3, 5: 6, 6: 5}


@pytest.fixture
def folder(spark, scratch_dir):
    """The files as text, read in splits of 200 bytes."""
    rows = [(f, n, text) for f, texts in FILES.items() for n, text in enumerate(texts, 1)]
    folder = os.path.join(scratch_dir, "files")
    write_text(spark.createDataFrame(rows[::-1], "file_id long, line_no long, line string").repartition(5), folder, order_col="line_no")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield folder
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_lines_keep_their_order_across_splits(spark, folder):
    assert all(len([x for x in os.listdir(os.path.join(folder, f"file_id={f}")) if x.endswith(".txt")]) == 1 for f in FILES)
    assert spark.read.text(folder).rdd.getNumPartitions() > 20
    got = sorted(tuple(r) for r in read_text(spark, folder).collect())
    assert got == [(f, n, text) for f, texts in FILES.items() for n, text in enumerate(texts, 1)]


def test_points_and_reasons(spark, folder):
    uploads = spark.createDataFrame([(f, kind, PARTNERS.get(f)) for f, kind in KINDS.items()], "file_id long, kind string, partner_file_id long")
    points, rejected = text_file_points(spark, uploads, folder)
    want = [(1, i, None, [i + 0.5, float(-i)]) for i in range(900)]
    want += [(3, 0, 2, [2.0, 22.0, 23.0]), (3, 1, 5, [5.0, 1.0, 1.0]), (3, 2, 7, [7.0, 70.0, 71.0])]
    assert sorted(tuple(r) for r in points.collect()) == want
    assert {tuple(r) for r in rejected.collect()} == {(2, "bad_cell", 3), (5, "right_bad_cell", 1)}
