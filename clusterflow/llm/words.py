"""Words of whole texts, and their hashes.

A word is a longest run of characters other than space, tab, newline, vertical tab, form
feed and carriage return. ``bytes.split()`` cuts UTF-8 at exactly these six characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text as UTF-8; none for a null text. ``lower`` folds A-Z only."""
    data = (text or "").encode()
    return (data.translate(_LOWER) if lower else data).split()


def word_count(text: str | Column) -> Column:
    """Number of words of a text column as a Spark expression; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")


def word_hashes(found: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same on every executor."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # Doubling: a run of 2k words is hashed from the two runs of k words that it joins.
    out, have, done = np.zeros(n, np.uint64), 0, hashes
    size = 1
    while True:
        if length & size:
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + done[have : have + n])
            have += size
        if 2 * size > length:
            return out
        done = mix(done[: len(done) - size] * np.uint64(0xD6E8FEB86659FD93) + done[size:])
        size *= 2


def map_rows(df: DataFrame, columns: list[str], rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``rows`` to each task's tuples of ``columns``; it yields tuples of ``schema``.

    Rows come and go in Arrow batches, so a task holds a few thousand texts at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def source() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    yield from zip(*(c.to_pylist() for c in part.columns), strict=True)

        held: list[tuple] = []
        weight = 0
        for row in rows(source()):
            held.append(row)
            weight += 1 + sum(len(x) for x in row if isinstance(x, (str, bytes, list, np.ndarray))) // 64
            if weight >= 20_000:
                yield _batch(held, arrow)
                held, weight = [], 0
        if held:
            yield _batch(held, arrow)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.select(*columns).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(c, type=f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
