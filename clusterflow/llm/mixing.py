"""Mixing sources to target weights with Efraimidis-Spirakis sampling.

Every source has a word budget. Whole passes over the source (epochs) are spent first; the
rest of the budget goes to a weighted sample without replacement. Each document draws an
exponential key ``-ln(u) / weight``, and the documents with the smallest keys are taken until
their sizes add up to the rest. ``u`` is a hash of the document's id, so reruns agree.

The order within a source is never built in one task: keys fall into ``KEY_RANGES`` ranges,
sizes are summed per range, and only documents of one range are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterflow.runtime import materialize

KEY_RANGES = 1024


def source_targets(sizes: DataFrame, weights: list[int], share: float, max_epochs: float) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``share`` times the size of all. No target exceeds ``max_epochs`` times its source; what
    is above goes to the others by weight. Works on one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
        .withColumn("_most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
    )
    # Sources fill up in the order of most/weight. Given the ones filled before, the level is
    # what a unit of weight gets; a source is full if the level reaches its own limit.
    filled = everything.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    left = total - F.coalesce(F.sum("_most").over(filled), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(filled), F.lit(0.0))
    levelled = sources.withColumn("_level", left / weight_left)
    full = F.col("_level") >= F.col("_full_at")
    level = F.min_by(F.when(~full, F.col("_level")), F.when(~full, F.col("_full_at"))).over(everything)
    target = F.when(full, F.col("_most")).otherwise(F.col("_weight") * level)
    return levelled.select("source", "source_size", target.alias("target"))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """Exponential key of a document; its rate is the weight, so heavier ones come earlier."""
    u = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(u) / F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(1e-9))


def mix_sources(
    docs: DataFrame,
    weights: list[int] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words) and ``weight`` (quality, above 0);
    further columns are ignored. Returns ``doc_id, size, source_size, target, taken, copies``:
    ``copies`` is how often the whole document is taken and ``taken`` is ``copies * size``.
    A source's taken words differ from its target by half a document at most. Documents
    without words are never sampled; an empty table gives an empty result. Repeated ids get
    equal keys and are ordered by size.
    """
    rows = materialize(docs.select("doc_id", "source", F.col("size").cast("long").alias("size"), F.col("weight").cast("double").alias("weight")))
    targets = source_targets(rows, list(weights), share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    targets = materialize(
        targets.withColumn("_epochs", epochs.cast("long")).withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
    )
    key = sampling_key(F.col("doc_id"), F.col("weight"), seed)
    keyed = rows.withColumn("_key", key).withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * KEY_RANGES).cast("int"))

    ranges = keyed.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("source", "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    plan = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).drop(targets["source"])

    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = keyed.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    match = ordered["source"].eqNullSafe(plan["source"]) & (ordered["_range"] == plan["_range"])
    sampled = (F.col("size") > 0) & (F.col("_start") + F.col("_before") + F.col("size") / 2 <= F.col("_rest"))
    return (
        ordered.join(plan, match)
        .withColumn("copies", F.col("_epochs") + sampled.cast("long"))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
    )
