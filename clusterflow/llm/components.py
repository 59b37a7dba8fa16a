"""Connected components of links between rows, with pointer jumping.

Every node keeps the smallest id that it knows of. In each round it takes the smallest one
among its own, its neighbours' and that of the node it points to, so the number of rounds
grows with the logarithm of the longest chain. A node with very many links is no problem:
minima are combined before the shuffle, and skewed joins are split by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterflow.runtime import BROADCAST_ROW_LIMIT, materialize


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every node in ``links`` (``a, b``, in either order).

    ``component_id`` is the smallest id that can be reached. Repeated links, both directions
    of a link and links of a node with itself are allowed; no links give an empty result.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(both.groupBy("a", "b").agg(F.lit(1).alias("_")).select("a", "b"))
    labels = materialize(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
    # Below a bound on the number of nodes, every task gets all labels and links stay in place.
    share = F.broadcast if labels.count() <= BROADCAST_ROW_LIMIT else (lambda df: df)
    while True:
        of_b = share(labels.select(F.col("a").alias("b"), "low"))
        around = edges.join(of_b, "b").groupBy("a").agg(F.min("low").alias("near"))
        step = around.join(share(labels), "a").select("a", F.least("low", "near").alias("low"), (F.col("near") < F.col("low")).alias("moved"))
        pointed = share(labels.select(F.col("a").alias("low"), F.col("low").alias("further")))
        jumped = F.coalesce(F.col("further") < F.col("low"), F.lit(False))
        after = materialize(
            step.join(pointed, "low", "left").select("a", F.least("low", "further").alias("low"), (F.col("moved") | jumped).alias("moved"))
        )
        labels = after.select("a", "low")
        if not after.agg(F.max("moved")).first()[0]:
            return labels.select(F.col("a").alias("id"), F.col("low").alias("component_id"))
