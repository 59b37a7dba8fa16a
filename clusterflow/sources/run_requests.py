"""Clustering run requests: which may run, with which parameters, and which one-line error
the others end with.

Parameters arrive as typed by a person (``3``, ``3.00``, ``03``, Unicode digits, blanks).
Checks run in a fixed order and the first failure decides the message. The k-means goals
name the parameter at fault; every other failure reads ``An Error Has Occurred``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import typed_number, whole_number
from . import point_files as pf

GOALS = ["kmeans", "kmeanspp", "sym", "ddg", "norm", "symnmf", "analysis"]
KMEANS_GOALS = ["kmeans", "kmeanspp"]
MATRIX_GOALS = ["sym", "ddg", "norm"]

# Defaults of the k-means goals.
DEFAULT_MAX_ITER = 400
DEFAULT_EPS = 0.001

OK = "ok"
GENERIC_ERROR = "An Error Has Occurred"
BAD_K = "Invalid number of clusters!"
BAD_MAX_ITER = "Invalid maximum iteration!"
BAD_EPS = "Invalid epsilon!"


def input_sizes(point_files: DataFrame, verdicts: DataFrame, keyed: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(file_id, pair_file_id, n)`` for every usable input.

    A ``points`` file that parses has ``pair_file_id`` null and n = its point count; an
    accepted keyed pair (``pairs`` as from ``point_files.pair_status``) has its right file as
    ``pair_file_id`` and n = its matched keys in ``keyed``.
    """
    singles = verdicts.filter((F.col("status") == F.lit(OK)) & (F.col("kind") == F.lit(pf.POINTS))).select(
        "file_id", F.lit(None).cast("long").alias("pair_file_id"), F.col("n_points").alias("n")
    )
    matched = keyed.groupBy("left_file_id").agg(F.count(F.lit(1)).alias("n"))
    ok_pairs = pairs.filter(F.col("reason").isNull())
    sized = ok_pairs.join(matched, "left_file_id", "left").select(
        F.col("left_file_id").alias("file_id"),
        F.col("right_file_id").alias("pair_file_id"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )
    return singles.unionByName(sized)


def validate_runs(run_requests: DataFrame, point_files: DataFrame, point_lines: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """One row per run: ``(run_id, goal, file_id, second_file_id, status, k, max_iter, eps, n, failed_check)``.

    ``failed_check`` names the first check that failed: goal, k, max_iter, eps, file or k range. ``status`` is ``ok`` or the one-line error. ``max_iter`` defaults to 400 and ``eps`` to
    0.001 for k-means; k-means++ needs an explicit ``eps``. ``sizes`` is the table of
    ``input_sizes``, derived from the files when not given.
    """
    goal = F.col("goal")
    is_kmeans = goal.isin(*KMEANS_GOALS)
    is_pp = goal == F.lit("kmeanspp")

    k_num = typed_number(F.col("k_arg"))
    k_ok = k_num.isNotNull() & whole_number(k_num)

    m_num = typed_number(F.col("max_iter_arg"))
    m_given = F.col("max_iter_arg").isNotNull()
    m_ok = ~m_given | (m_num.isNotNull() & whole_number(m_num) & (m_num > 1) & (m_num < 1000))
    max_iter = F.when(m_given & m_ok, m_num).when(~m_given & is_kmeans, F.lit(DEFAULT_MAX_ITER))

    e_num = typed_number(F.col("eps_arg"))
    e_ok = ~is_pp | (e_num.isNotNull() & (e_num >= 0))
    eps = F.when(is_pp & e_ok, e_num).when(goal == F.lit("kmeans"), F.lit(DEFAULT_EPS))

    if sizes is None:
        verdicts = pf.file_verdicts(point_files, point_lines)
        sizes = input_sizes(
            point_files,
            verdicts,
            pf.keyed_points(point_files, point_lines, verdicts),
            pf.pair_status(point_files, point_lines, verdicts),
        )
    runs = run_requests.select(
        "run_id",
        "goal",
        "file_id",
        "second_file_id",
        k_num.alias("_k"),
        k_ok.alias("_k_ok"),
        m_ok.alias("_m_ok"),
        max_iter.alias("_max_iter"),
        e_ok.alias("_e_ok"),
        eps.alias("_eps"),
    )
    # A k-means++ run names a keyed pair; every other goal a points file.
    joined = runs.join(
        sizes,
        (runs.file_id == sizes.file_id)
        & (
            F.when(runs.goal == F.lit("kmeanspp"), runs.second_file_id.eqNullSafe(sizes.pair_file_id)).otherwise(
                sizes.pair_file_id.isNull()
            )
        ),
        "left",
    ).select(runs["*"], sizes.n.alias("n"))

    k_fits = (F.col("_k") > 1) & (F.col("_k") < F.col("n"))
    failed = (
        F.when(~goal.isin(*GOALS), "goal")
        .when(~F.col("_k_ok"), "k")
        .when(~F.col("_m_ok"), "max_iter")
        .when(~F.col("_e_ok"), "eps")
        .when(F.col("n").isNull() | (F.col("n") < 1), "file")
        .when(~k_fits, "k range")
    )
    joined = joined.withColumn("failed_check", failed)
    status = F.when(F.col("failed_check").isNull(), OK)
    for message, checks in ((BAD_K, ["k", "k range"]), (BAD_MAX_ITER, ["max_iter"]), (BAD_EPS, ["eps"])):
        status = status.when(is_kmeans & F.col("failed_check").isin(*checks), message)
    status = status.otherwise(GENERIC_ERROR)
    return joined.select(
        "run_id",
        "goal",
        "file_id",
        "second_file_id",
        status.alias("status"),
        F.when(F.col("_k_ok"), F.col("_k")).try_cast("int").alias("k"),
        F.col("_max_iter").try_cast("int").alias("max_iter"),
        F.col("_eps").cast("double").alias("eps"),
        F.col("n").cast("long").alias("n"),
        "failed_check",
    )
