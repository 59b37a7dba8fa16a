"""Grouping the spelling variants of the words that a corpus uses.

Two words are near if one inserted, deleted or replaced letter turns one into the other. All
words are laid into two tries, one over the words and one over their reversals, and every node
gets a number. Leaving out the letter at some place of a word gives a pair of numbers, the node
of what stands before it and the node of what stands behind it; so does a place between two
letters where one could be inserted. Words that meet in such a pair are exactly the near ones,
so an aggregation over pairs of integers finds them all, without comparing strings.

A pair holds at most one word per letter of the alphabet and the word without that letter, so
no group grows with the number of words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterflow.llm.words import map_rows
from clusterflow.runtime import materialize

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 300_000
# A word, and the trie nodes from the root to its end.
Path = tuple[str, list[int]]
ROOT: Path = ("", [0])


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` of all words with enough letters and occurrences; only A-Z are lower-cased.

    A word is a longest run of letters from A-Z, a-z and U+00C0 to U+00FF. Null texts have none,
    and repeated rows count as often as they come.
    """

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        found: Counter[str] = Counter()
        for (text,) in source:
            found.update(LETTERS.findall(text or ""))
            if len(found) > COUNTED_AT_ONCE:
                yield from found.items()
                found.clear()
        yield from found.items()

    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = map_rows(docs, [text_col], rows, "word string, n long").filter(F.length("word") >= min_length)
    return counts.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def shared_length(a: str, b: str) -> int:
    """Number of letters that two words have in common at their start."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def branch(word: str, free: int, before: Path, after: Path) -> list[int]:
    """Trie nodes of a word between two others in sorted order, whose nodes are known.

    It has the nodes of its common start with the closer one; the others get numbers from ``free`` on.
    """
    left, right = shared_length(before[0], word), shared_length(after[0], word)
    known = before[1][: left + 1] if left >= right else after[1][: right + 1]
    return known + list(range(free, free + len(word) + 1 - len(known)))


def sorted_by(words: DataFrame, column: str) -> DataFrame:
    """The rows in the order of ``column`` over all partitions, with their ``place`` in that order."""
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = words.repartitionByRange(parts, column).sortWithinPartitions(column)
    return materialize(ranged.withColumn("place", F.monotonically_increasing_id()))


def trie_nodes(ordered: DataFrame, column: str, id_col: str) -> DataFrame:
    """``id, nodes``: the trie nodes of every word of ``column``, by the number of letters before them.

    ``ordered`` comes from ``sorted_by``. Tasks whose ranges of words adjoin have no nodes in common but
    those of the first words of ranges, so these are numbered in advance: one word for each task.
    """
    firsts = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min(column).alias("first"))
    edges, free = [], 1
    for (word,) in sorted(firsts.select("first").collect()):
        edges.append((word, branch(word, free, edges[-1] if edges else ROOT, ROOT)))
        free += len(word)
    shared = ordered.sparkSession.sparkContext.broadcast(edges)

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        edges = shared.value
        free = (TaskContext.get().partitionId() + 1) << 36
        before = after = None
        for key, word in source:
            if before is None:
                at = bisect_right(edges, word, key=lambda edge: edge[0])
                before, after = edges[at - 1], edges[at] if at < len(edges) else ROOT
            before = (word, branch(word, free, before, after))
            free += len(word)
            yield key, before[1]

    return map_rows(ordered, [id_col, column], rows, f"`{id_col}` long, nodes array<long>")


def near_words(ordered: DataFrame) -> DataFrame:
    """``place, n_near, best``: how many near words each word has, and the most frequent of them.

    ``ordered`` holds ``word, n, place`` from ``sorted_by``; words without near ones are left out.
    ``best`` is ``(rarity, place)`` with rarity = -n, so ties go to the first in the order of words.
    """
    backward = sorted_by(ordered.select(F.col("place").alias("id"), F.reverse("word").alias("turned")), "turned")
    nodes = trie_nodes(ordered, "word", "place").withColumnRenamed("nodes", "ahead").join(
        trie_nodes(backward, "turned", "id").select(F.col("id").alias("place"), F.col("nodes").alias("behind")), "place"
    )
    words = ordered.filter("word != ''").select("place", F.split("word", "").alias("letters"), (-F.col("n")).alias("rarity")).join(nodes, "place")
    # Odd steps leave out a letter, even ones are the places between letters.
    last = F.size("ahead") - 1
    steps = words.select("*", F.explode(F.sequence(F.lit(0), 2 * last)).alias("step"))
    i, odd = F.shiftright("step", 1), F.col("step") % 2
    # Of equal letters side by side, leaving out any gives the same word: only the last one is counted.
    last_of_equal = ~F.get("letters", i).eqNullSafe(F.get("letters", i + 1))
    pairs = steps.select(
        "place",
        "rarity",
        F.col("ahead")[i].alias("p"),
        F.col("behind")[last - i - odd].alias("s"),
        (odd == 1).alias("longer"),
        ((odd == 1) & last_of_equal).cast("long").alias("counts"),
    )
    # Most pairs hold a single word. They go before words are gathered, which costs far more than counting them.
    shared = pairs.withColumn("size", F.count("*").over(Window.partitionBy("p", "s"))).filter("size > 1")
    member = F.struct("rarity", "place", "longer", "counts")
    met = shared.groupBy("p", "s").agg(F.array_sort(F.collect_list(member)).alias("met"))
    longer = F.size(F.filter("met", lambda m: m["longer"]))
    shorter = F.size("met") - longer
    near = F.when(F.col("m.longer"), longer - 1 + shorter * F.col("m.counts")).otherwise(
        F.aggregate("met", F.lit(0).cast("long"), lambda total, m: total + m["counts"])
    )
    other = F.when(F.col("met")[0]["place"] == F.col("m.place"), F.col("met")[1]).otherwise(F.col("met")[0])
    each = met.select("met", F.explode("met").alias("m")).select(
        F.col("m.place").alias("place"), near.alias("near"), F.struct(other["rarity"].alias("rarity"), other["place"].alias("place")).alias("best")
    )
    return each.groupBy("place").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def chain_ends(links: DataFrame) -> DataFrame:
    """``place, root`` for links ``place, form`` without circles: the last word that following them reaches.

    Each pass doubles the links that a root has followed. As counts at least double from link to link,
    chains are short: six passes cover any count that fits into 64 bits.
    """
    ends = materialize(links.select("place", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("place").alias("root"), F.col("root").alias("next"))
        followed = materialize(ends.join(further, "root", "left").select("place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ends = followed.select("place", "root")
        if not followed.filter("moved").limit(1).count():
            return ends


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct words with their counts ``word, n``.

    ``form`` is the most frequent near word, if it is at least twice as frequent as the word itself;
    of equally frequent ones it is the first in code-point order. ``root`` is where following the
    forms ends, the word itself if it has none. An empty table gives an empty result.
    """
    ordered = sorted_by(counts.select("word", "n"), "word")
    near = materialize(ordered.select("place", "n").join(near_words(ordered), "place"))
    links = near.filter(-F.col("best.rarity") >= 2 * F.col("n")).select("place", F.col("best.place").alias("form"))
    known = near.select("place", "n_near").join(links, "place", "left").join(chain_ends(links), "place", "left")
    forms = ordered.select(F.col("place").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    roots = ordered.select(F.col("place").alias("root"), F.col("word").alias("root_word"))
    return (
        ordered.join(known, "place", "left")
        .join(forms, "form", "left")
        .join(roots, "root", "left")
        .select(
            "word",
            F.col("form_word").alias("form"),
            F.coalesce("root_word", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            "form_n",
        )
    )
