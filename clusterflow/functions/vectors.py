"""Column expressions on dense vectors stored as ``array<double>``.

All of them are built-in Spark SQL higher-order functions, so they run inside
whole-stage code generation without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sqdist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance. Null if either side is null or the widths differ."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def dist(a: Column, b: Column) -> Column:
    """Euclidean distance."""
    return F.sqrt(sqdist(a, b))


def nearest(features: Column, centroids: Column) -> Column:
    """Nearest centroid of a point.

    ``centroids`` is an ``array<struct<cluster int, centroid array<double>>>``. The result is a
    ``struct<d2 double, cluster int>``: the smallest squared distance and its cluster. Struct
    ordering compares ``d2`` first and then ``cluster``, so ties go to the lowest cluster.
    There is no distance cap.
    """
    return F.array_min(
        F.transform(
            centroids,
            lambda c: F.struct(sqdist(features, c["centroid"]).alias("d2"), c["cluster"].alias("cluster")),
        )
    )


def unusable_reason(features: Column, dims: Column) -> Column:
    """Why a vector cannot be clustered, or null if it can.

    Checked in this order: null vector, null element, NaN or infinite element, wrong width.
    """
    return (
        F.when(features.isNull(), F.lit("null_vector"))
        .when(F.exists(features, lambda x: x.isNull()), F.lit("null_value"))
        .when(F.exists(features, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), F.lit("not_finite"))
        .when(F.size(features) != dims, F.lit("wrong_width"))
    )


def canonical(features: Column) -> Column:
    """The vector with -0.0 replaced by 0.0, so equal coordinates compare and hash equal."""
    return F.transform(features, lambda x: x + F.lit(0.0))


def fmt4(x: Column) -> Column:
    """A number with exactly four decimals, no thousands separator, '-' for negatives."""
    return F.call_function("format_number", x, F.lit("0.0000"))


def fmt4_line(features: Column) -> Column:
    """A vector as one comma-joined line of four-decimal numbers."""
    return F.array_join(F.transform(features, fmt4), ",")


_TWO_53 = float(2**53)


def uniform(seed: int | Column, *parts: Column) -> Column:
    """A uniform draw in (0, 1) that depends only on ``seed`` and ``parts``.

    Built from a 64-bit hash of the values, so the draw for a row is the same whatever the
    partitioning or the order in which rows are processed.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("long")
    h = F.xxhash64(seed_col, *parts)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)
