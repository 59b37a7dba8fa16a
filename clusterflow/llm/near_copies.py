"""Near-duplicate documents by MinHash signatures in an LSH forest.

A document is the set of its word shingles. Its signature has the smallest hash of the set
under many hash functions, so two signatures agree at a place as often as the sets overlap.
The forest sorts all signatures several times, each time by another order of their places.
Documents that share the first ``MIN_DEPTH`` places of an order are a region, and every pair
of a region is looked at, in two steps:

1. Sorted neighbours are compared, and every document with the region's centre. This is cheap
   and connects most of what belongs together.
2. Regions whose documents are not all connected by then are cut into tiles of bounded size,
   which hold the full sets. A tile compares each pair that is not connected yet.

All links are confirmed on the full sets. Equal sets are settled by their digest before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterflow.llm.components import components
from clusterflow.llm.words import map_rows, mix, sequence_hashes, word_hashes, words
from clusterflow.runtime import materialize, small

PLACES = 96
ORDERS = 24
MIN_DEPTH = 4
# Places of an order that the sort compares and that estimate the similarity of candidates.
KEY_PLACES = 48
NEIGHBOURS = 3
# Signatures that agree at fewer places than this below the threshold aren't candidates: more
# than three standard deviations at a similarity of 0.8.
SLACK = 0.2
REGION_ROWS = 20_000
# Shingles in one side of a tile, about.
BLOCK_SHINGLES = 250_000

_FACTORS = (mix(np.arange(1, PLACES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words, with A-Z in lower case.

    A text with fewer words has one shingle, all of it; one without words has none.
    """
    hashes = word_hashes(words(text, lower=True))
    if not len(hashes):
        return hashes
    return np.unique(mix(sequence_hashes(hashes, min(length, len(hashes)))))


def signature(found: np.ndarray) -> np.ndarray:
    """Two bytes of the smallest hash under each function."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    low = np.full(PLACES, np.iinfo(np.uint32).max)
    for at in range(0, len(short), 4096):
        low = np.minimum(low, (short[None, at : at + 4096] * _FACTORS[:, None]).min(axis=1))
    return (mix(low.astype(np.uint64)) & np.uint64(0xFFFF)).astype(">u2")


def prefixes(places: np.ndarray) -> list[int]:
    """The first ``MIN_DEPTH`` places of every order, each as one number."""
    return np.stack([order_of(places, number)[:MIN_DEPTH] for number in range(ORDERS)]).view(">i8").ravel().tolist()


def order_of(places: np.ndarray, number: int) -> np.ndarray:
    """The first places of a signature in one of the orders; each begins with places of its own."""
    return np.roll(places, -number * (PLACES // ORDERS))[:KEY_PLACES]


def region_pairs(ids: list, keys: np.ndarray, least: int) -> Iterator[tuple]:
    """Candidates ``(a, b, agreeing places)`` of one region in sorted order."""
    n = len(ids)
    sorted_columns = np.sort(keys, axis=0)
    # The centre agrees most with the usual value of each place.
    usual = sorted_columns[n // 2] if n < 3 else np.array([_mode(c) for c in sorted_columns.T])
    centre = int((keys == usual).sum(axis=1).argmax())
    ways = [(np.arange(n), np.full(n, centre))] + [(np.arange(s, n), np.arange(n - s)) for s in range(1, min(NEIGHBOURS, n - 1) + 1)]
    for i, j in ways:
        agree = (keys[i] == keys[j]).sum(axis=1)
        for p in np.flatnonzero((agree >= least) & (i != j)).tolist():
            a, b = ids[i[p]], ids[j[p]]
            yield (a, b, int(agree[p])) if a < b else (b, a, int(agree[p]))


def _mode(values: np.ndarray) -> int:
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return values[starts[np.diff(np.r_[starts, len(values)]).argmax()]]


def region_members(signatures: DataFrame) -> DataFrame:
    """``doc_id, number, key``: a row for each order in which a document shares a region with others."""
    kind = dict(signatures.dtypes)["doc_id"]
    starts = signatures.select("doc_id", F.posexplode("prefixes").alias("number", "prefix"))
    shared = starts.groupBy("number", "prefix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    members = starts.join(shared.select("number", "prefix"), ["number", "prefix"]).groupBy("doc_id").agg(F.collect_list("number").alias("numbers"))

    def keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, places, numbers in rows:
            as_array = np.frombuffer(places, ">u2")
            for number in numbers:
                yield doc_id, number, order_of(as_array, number).tobytes()

    return materialize(map_rows(signatures.join(members, "doc_id"), ["doc_id", "places", "numbers"], keys, f"doc_id {kind}, number int, key binary"))


def forest_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs ``(a, b, agree)`` of neighbours and centres in the regions of ``members``."""
    kind = dict(members.dtypes)["doc_id"]
    least = int((threshold - SLACK) * KEY_PLACES)

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        region, ids, held = None, [], []

        def close() -> Iterator[tuple]:
            if len(ids) > 1:
                yield from region_pairs(ids, np.frombuffer(b"".join(held), ">u2").reshape(len(ids), -1), least)

        for doc_id, number, key in rows:
            at = (number, key[: 2 * MIN_DEPTH])
            if at != region or len(ids) >= REGION_ROWS:
                yield from close()
                # A region that is cut for its size goes on from its last document.
                ids, held = (ids[-1:], held[-1:]) if at == region else ([], [])
                region = at
            ids.append(doc_id)
            held.append(key)
        yield from close()

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = members.repartitionByRange(parts, "number", "key").sortWithinPartitions("number", "key", "doc_id")
    pairs = map_rows(ordered, ["doc_id", "number", "key"], compare, f"a {kind}, b {kind}, agree int")
    return materialize(pairs.groupBy("a", "b").agg(F.max("agree").alias("agree")))


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have a Jaccard similarity of ``threshold`` or more."""
    percent = round(100 * threshold)
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    sized = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", common.alias("both"), (F.size("x") + F.size("y")).alias("sum"))
    return sized.filter(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("a", "b")


def tile_links(rows: list[tuple], number: int, threshold: float) -> Iterator[tuple]:
    """Links ``(a, b)`` that connect what belongs together in one tile of a region of order ``number``.

    ``rows`` has ``(doc_id, group, side, places, shingles)``. Documents of one group are
    connected already. With two sides, only pairs across them are compared. A pair that
    shares a region of an earlier order is left to that one.
    """
    ids, groups, sides, places, found = zip(*rows, strict=True)
    codes = {group: code for code, group in enumerate(dict.fromkeys(groups))}
    label = np.array([codes[group] for group in groups])
    side = np.array(sides)
    across = side.min() < side.max()
    places = np.frombuffer(b"".join(places), ">u2").reshape(len(ids), PLACES)
    starts = places.view(">u8")[:, :number]
    size = np.array([len(x) // 8 for x in found])
    _, local = np.unique(np.frombuffer(b"".join(found), np.uint64), return_inverse=True)
    sets = np.split(local, np.cumsum(size)[:-1])
    held = np.zeros(len(local), np.int32)
    percent, least = round(100 * threshold), int((threshold - SLACK) * PLACES)
    for i in range(len(ids) - 1):
        others = label[i + 1 :] != label[i]
        if across:
            others &= side[i + 1 :] != side[i]
        j = np.flatnonzero(others) + i + 1
        j = j[100 * np.minimum(size[j], size[i]) >= percent * np.maximum(size[j], size[i])]
        j = j[~(starts[j] == starts[i]).any(axis=1)]
        j = j[(places[j] == places[i]).sum(axis=1) >= least]
        if not len(j):
            continue
        held[sets[i]] = 1
        both = np.add.reduceat(held[np.concatenate([sets[x] for x in j])], np.r_[0, np.cumsum(size[j])[:-1]])
        held[sets[i]] = 0
        for x in j[100 * both >= percent * (size[i] + size[j] - both)].tolist():
            if label[x] != label[i]:
                label[label == label[x]] = label[i]
                yield ids[i], ids[x]


def remaining_links(docs: DataFrame, members: DataFrame, signatures: DataFrame, joined: DataFrame, length: int, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between documents that share a region but aren't connected in ``joined``.

    A group that fills blocks of its own isn't compared with itself, so a region with one large
    group costs its size times the number of the other documents.
    """
    kind = dict(docs.dtypes)["doc_id"]
    region = ["number", "prefix"]
    grouped = signatures.join(small(joined), signatures["doc_id"] == joined["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("group")
    )
    rows = members.select("doc_id", "number", F.substring("key", 1, 2 * MIN_DEPTH).alias("prefix")).join(grouped, "doc_id")
    sizes = rows.groupBy(*region, "group").agg(F.sum("n_shingles").alias("size"))
    large = F.col("size") > BLOCK_SHINGLES
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int")
    still_open = materialize(
        sizes.groupBy(*region)
        .agg(
            F.count("*").alias("n_groups"),
            F.ceil(F.coalesce(F.sum(F.when(~large, F.col("size"))), F.lit(0)) / BLOCK_SHINGLES).cast("int").alias("mixed"),
            F.collect_list(F.when(large, F.struct("group", blocks.alias("blocks")))).alias("large"),
        )
        .filter("n_groups > 1")
        .drop("n_groups")
    )

    def deal(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, number, prefix, group, place, mixed, large in source:
            owners = [None] * mixed + [x["group"] for x in large for _ in range(x["blocks"])]
            first = owners.index(group) if group in owners else 0
            own = first + place % owners.count(owners[first])
            for other, owner in enumerate(owners):
                if owner is None or owner != owners[own]:
                    yield doc_id, group, number, prefix, min(own, other), max(own, other), int(own > other)

    dealt = map_rows(
        rows.join(small(still_open), region).withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))),
        ["doc_id", "number", "prefix", "group", "place", "mixed", "large"],
        deal,
        f"doc_id {kind}, group {kind}, number int, prefix binary, low int, high int, side int",
    )
    dealt = materialize(dealt)

    def collect(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in source:
            found = shingles(text, length)
            yield doc_id, signature(found).tobytes(), found.tobytes()

    ends = small(dealt.select("doc_id").distinct())
    sets = map_rows(docs.select("doc_id", "text").join(ends, "doc_id"), ["doc_id", "text"], collect, f"doc_id {kind}, places binary, shingles binary")

    def compare(source: Iterator[tuple]) -> Iterator[tuple]:
        tile, held = None, []
        for number, prefix, low, high, *row in source:
            if (number, prefix, low, high) != tile:
                if len(held) > 1:
                    yield from tile_links(held, tile[0], threshold)
                tile, held = (number, prefix, low, high), []
            held.append(row)
        if len(held) > 1:
            yield from tile_links(held, tile[0], threshold)

    key = ["number", "prefix", "low", "high"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = dealt.join(materialize(sets), "doc_id").repartition(parts, *key).sortWithinPartitions(*key)
    return materialize(map_rows(tiles, [*key, "doc_id", "group", "side", "places", "shingles"], compare, f"a {kind}, b {kind}"))


def near_copies(docs: DataFrame, length: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document of ``docs`` (``doc_id, text``).

    Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold`` (in whole percent). ``component_id`` is the smallest id that links lead to,
    and ``kept`` marks the document that has it. Null texts and texts without words have no
    links. Repeated rows of one id count as one document and get the same answer.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def sign(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = shingles(text, length)
            digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
            places = signature(found) if len(found) else None
            yield doc_id, len(found), digest, None if places is None else places.tobytes(), None if places is None else prefixes(places)

    signed = materialize(map_rows(docs, ["doc_id", "text"], sign, f"doc_id {kind}, n_shingles long, digest binary, places binary, prefixes array<long>"))
    firsts = materialize(
        signed.filter("digest is not null and doc_id is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "places", "prefixes")).alias("first")).select("digest", "first.*")
    )
    members = region_members(firsts.select("doc_id", "places", "prefixes"))
    candidates = forest_candidates(members, threshold)

    def collect(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, shingles(text, length).view(np.int64)

    # The most similar candidates connect most groups; whatever they leave apart is compared in tiles.
    best = Window.partitionBy("b").orderBy(F.desc("agree"), "a")
    ranked = materialize(candidates.withColumn("rank", F.row_number().over(best)).filter("rank <= 3").select("a", "b"))
    ends = small(ranked.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = materialize(map_rows(docs.select("doc_id", "text").join(ends, "doc_id"), ["doc_id", "text"], collect, f"doc_id {kind}, shingles array<long>"))
    links = materialize(confirmed(ranked, sets, threshold))
    joined = components(links)
    more = remaining_links(docs, members, firsts, joined, length, threshold)
    if not more.isEmpty():
        joined = components(links.union(more))

    groups = firsts.join(joined, firsts["doc_id"] == joined["id"], "left").select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
