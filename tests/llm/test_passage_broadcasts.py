"""Which tables of lists are sent to every task."""

from __future__ import annotations

from pyspark.sql import functions as F

from clusterflow.llm.passages import light


def test_long_lists_are_not_broadcast(spark):
    def sent(rows: int, length: int) -> bool:
        df = spark.range(rows).select("id", F.sequence(F.lit(1), F.lit(length)).alias("found"))
        return "strategy=broadcast" in light(df, "found")._jdf.queryExecution().analyzed().toString()

    assert sent(3, 10)
    assert not sent(3, 1_000_000)
    assert not sent(300_000, 1)
