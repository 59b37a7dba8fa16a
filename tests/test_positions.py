"""Row positions at sizes where range bounds differ between two samplings."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clusterflow.operators.positions import with_positions


@pytest.mark.parametrize("groups", [1, 4000])
def test_positions_equal_a_window_on_many_rows(spark, groups):
    ids = spark.range(120_000).withColumn("g", F.pmod(F.xxhash64("id"), F.lit(groups)))
    df = ids.withColumn("features", F.array(F.rand(1), F.rand(2), F.rand(3))).withColumn("at", F.xxhash64("id", F.lit(5)))
    got = with_positions(df, ["g"], "at").select("id", "position")
    want = df.select("id", (F.row_number().over(Window.partitionBy("g").orderBy("at")) - 1).alias("want"))
    both = got.join(want, "id")
    assert got.count() == both.count() == 120_000
    assert both.filter("position != want").isEmpty()
