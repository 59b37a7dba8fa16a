"""Run requests carried out: k-means, matrix goals, SymNMF and the silhouette analysis.

Each function takes ``(spark, base_dir)`` and works on every valid request of its goal at
once: the points of a run are its file's points, keyed by ``run_id`` so that all runs of a
goal share one Spark job per round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import fmt4, fmt4_line
from ..operators import graph
from ..operators import kmeans as km
from ..operators import seeding
from ..operators import silhouette as sil
from ..operators import symnmf as nmf
from ..operators.positions import numbered_groups
from ..runtime import materialize, small
from ..sources import run_requests as rr
from .files import Uploads

RUN = "run_id"
KMEANS_SILHOUETTE_ROUNDS = 300
KMEANS_EPS = 0.001


def run_points(uploads: Uploads, goals: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(runs, points)``: valid runs of the goals and their points ``(g, id, features)``
    with ``g`` the run id; computed once per job."""
    runs = materialize(uploads.runs(goals))
    run_pts = uploads.points.join(small(runs.select(F.col(RUN).alias("g"), "file_id")), "file_id").select("g", "id", "features")
    return runs, materialize(run_pts)


def _first_k(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Seeds ``(g, cluster, centroid, max_iter, eps)``: the points with ids 0..k-1."""
    spec = runs.select(F.col(RUN).alias("g"), "k", "max_iter", "eps")
    return (
        points.join(spec, "g")
        .filter(F.col("id") < F.col("k"))
        .select("g", F.col("id").cast("int").alias("cluster"), F.col("features").alias("centroid"), "max_iter", "eps")
    )


def kmeans_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final centroids of every valid kmeans run, first-k seeded Lloyd k-means."""
    return kmeans_centroids(Uploads.read(spark, base_dir))


def kmeans_centroids(uploads: Uploads) -> DataFrame:
    """``(run_id, cluster, centroid)`` of every valid kmeans run."""
    runs, points = run_points(uploads, ["kmeans"])
    result = km.lloyd(points, _first_k(points, runs), ["g"], "max_iter", "eps")
    return result.final_centroids().select(F.col("g").alias(RUN), "cluster", "centroid")


def kmeans_pp_runs(spark: SparkSession, base_dir: str, seed: int = seeding.DEFAULT_SEED) -> DataFrame:
    """Every valid kmeanspp run: the keyed pair joined into points, k seeds drawn by distance
    weights (reproducible per run and seed), then Lloyd rounds with the run's max_iter and eps.
    Returns the seed key of every cluster in pick order and the final centroid."""
    uploads = Uploads.read(spark, base_dir)
    runs, keyed = materialize(uploads.runs(["kmeanspp"])), uploads.keyed
    points = materialize(
        runs.select(F.col(RUN).alias("g"), F.col("file_id").alias("left_file_id"))
        .join(keyed, "left_file_id")
        .select("g", F.col("key").alias("id"), "features")
    )
    spec = runs.select(F.col(RUN).alias("g"), "k", "max_iter", "eps")
    drawn = seeding.kmeans_pp_seeds(points, spec.select("g", "k"), ["g"], "id", seed)
    seeds = drawn.seeds.join(spec, "g").select("g", "cluster", "centroid", "max_iter", "eps")
    result = km.lloyd(points, seeds, ["g"], "max_iter", "eps")
    keys = drawn.seeds.select("g", "cluster", F.col("id").alias("seed_key"))
    return result.final_centroids().join(keys, ["g", "cluster"]).select(
        F.col("g").alias(RUN), "cluster", "seed_key", "centroid"
    )


def twister_draws(n: Column, k: Column, seed: int = seeding.DEFAULT_SEED) -> Column:
    """Draws for ``seeds_from_draws`` from the Mersenne Twister, started anew for every row: a whole
    number below ``n`` for the first seed, then a number in [0, 1) for each of the others."""

    @F.pandas_udf("array<double>")
    def draw(sizes: pd.Series, counts: pd.Series) -> pd.Series:
        def one(size: int, count: int) -> list[float]:
            generator = np.random.RandomState(seed)
            first = generator.randint(size)
            return [(first + 0.5) / size, *generator.random_sample(count - 1)]

        return pd.Series([one(*pair) for pair in zip(sizes, counts, strict=True)], dtype=object)

    return draw(n, k)


def kmeans_pp_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text report of every k-means++ request on checked files, ``(run_id, line_no, line)``:
    the seed keys in pick order, then a line for each final centroid, or one line with an error."""
    return kmeans_pp_lines(Uploads.read_checked(spark, base_dir))


def kmeans_pp_lines(uploads: Uploads) -> DataFrame:
    """The report lines ``(run_id, line_no, line)`` of every k-means++ request."""
    runs, keyed = uploads.validated.filter("goal = 'kmeanspp'"), uploads.keyed
    spec = runs.filter(F.col("status") == rr.OK).select(F.col(RUN).alias("g"), F.col("file_id").alias("left_file_id"), "k", "max_iter", "eps", "n")
    points = materialize(keyed.join(small(spec.select("g", "left_file_id")), "left_file_id").select("g", F.col("key").alias("id"), "features"))
    drawn = seeding.seeds_from_draws(points, spec.select("g", twister_draws(F.col("n"), F.col("k")).alias("draws")), ["g"])
    complete = drawn.groupBy("g").agg(F.count(F.lit(1)).alias("_found")).join(spec, "g").filter("_found = k").drop("_found")
    seeds = drawn.join(small(complete), "g")
    fitted = km.lloyd(points, seeds.select("g", "cluster", "centroid", "max_iter", "eps"), ["g"], "max_iter", "eps")

    keys = seed_key_lines(seeds.select(F.col("g").alias(RUN), "cluster", F.col("id").alias("seed_key")))
    centroids = centroid_lines(fitted.final_centroids().withColumnRenamed("g", RUN))
    bad_k = F.col("k").isNull() | (F.col("k") <= 1) | F.coalesce(F.col("k") >= F.col("n"), F.lit(False))
    error = F.when(bad_k, rr.BAD_K).when(F.col("status") == rr.OK, rr.GENERIC_ERROR).otherwise(F.col("status"))
    failed = runs.join(complete.select(F.col("g").alias(RUN)), RUN, "left_anti").select(RUN, F.lit(1).alias("line_no"), error.alias("line"))
    return (
        keys.select(RUN, F.lit(1).alias("line_no"), "line")
        .unionByName(centroids.withColumn("line_no", F.col("line_no") + 1))
        .unionByName(failed)
    )


def seed_key_lines(report: DataFrame) -> DataFrame:
    """``(run_id, line)``: the seed keys of a run in pick order, comma-joined, as its first line."""
    return report.groupBy(RUN).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("cluster", "seed_key"))), lambda s: s["seed_key"].cast("string")),
            ",",
        ).alias("line")
    )


def centroid_lines(centroids: DataFrame) -> DataFrame:
    """``(run_id, line_no, line)``: a run's centroids as four-decimal text lines in cluster order."""
    return centroids.select(RUN, (F.col("cluster") + 1).cast("int").alias("line_no"), fmt4_line(F.col("centroid")).alias("line"))


# ------------------------------------------------------------------------- matrix goals


def _diagonal(points: DataFrame, value: F.Column) -> DataFrame:
    return points.select("g", F.col("id").alias("i"), F.col("id").alias("j"), value.alias("value"))


def matrix_goal_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of the N x N matrix of each valid sym, ddg or norm run.

    sym gives A, ddg the diagonal degree matrix D, norm W; a norm run with a zero degree
    fails and has no rows. Zero cells are generated next to the points, one row of the
    matrix per point, so no task holds a whole matrix.
    """
    return matrix_cells(Uploads.read(spark, base_dir))


def matrix_cells(uploads: Uploads) -> DataFrame:
    """``(run_id, i, j, value)`` as ``matrix_goal_runs`` returns them."""
    runs, points = run_points(uploads, rr.MATRIX_GOALS)
    goal_of = runs.select(F.col(RUN).alias("g"), "goal")
    by_goal = {
        goal: points.join(goal_of.filter(F.col("goal") == F.lit(goal)), "g", "left_semi") for goal in rr.MATRIX_GOALS
    }
    sym = graph.similarity_cells(by_goal["sym"]).unionByName(_diagonal(by_goal["sym"], F.lit(0.0)))

    ddg_points = by_goal["ddg"]
    sizes = ddg_points.groupBy("g").agg(F.count(F.lit(1)).alias("_n"))
    deg = graph.degrees(ddg_points)
    ddg = (
        ddg_points.select("g", "id")
        .join(sizes, "g")
        .join(deg, ["g", "id"])
        .select("g", F.col("id").alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("j"), "degree")
        .select("g", "i", "j", F.when(F.col("i") == F.col("j"), F.col("degree")).otherwise(F.lit(0.0)).alias("value"))
    )

    norm_points = by_goal["norm"]
    scale = graph.inverse_sqrt_degrees(graph.degrees(norm_points))
    norm_ok = norm_points.join(scale.select("g").distinct(), "g", "left_semi")
    norm = graph.normalized_cells(norm_points, scale).unionByName(_diagonal(norm_ok, F.lit(0.0)))

    return sym.unionByName(ddg).unionByName(norm).select(F.col("g").alias(RUN), "i", "j", "value")


def matrix_lines(cells: DataFrame) -> DataFrame:
    """``(run_id, i, line)``: each matrix row as comma-joined four-decimal values in column order."""
    return cells.groupBy(RUN, "i").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("j", "value"))), lambda c: fmt4(c["value"])), ","
        ).alias("line")
    )


# --------------------------------------------------------------------------------- SymNMF


def _factor_inputs(uploads: Uploads, goals: list[str]):
    """Runs whose file can be normalized: ``(runs, points, scale, ids)`` with ``ids`` =
    ``(g, id, k, b)`` and b = 2 sqrt(mean(W) / k)."""
    runs, points = run_points(uploads, goals)
    scale = materialize(graph.inverse_sqrt_degrees(graph.degrees(points)))
    points = points.join(scale.select("g").distinct(), "g", "left_semi")
    totals = graph.norm_totals(points, scale)
    bound = totals.join(runs.select(F.col(RUN).alias("g"), "k"), "g").select(
        "g", "k", nmf.start_bound(F.col("sum_w") / (F.col("n") * F.col("n")), F.col("k")).alias("b")
    )
    ids = materialize(points.select("g", "id").join(bound, "g"))
    return runs, points, scale, ids


def init_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random starting factors H0, uniform on [0, b), for every valid symnmf run."""
    _, _, _, ids = _factor_inputs(Uploads.read(spark, base_dir), ["symnmf"])
    return nmf.random_start(ids).select(F.col("g").alias(RUN), "id", "h")


def symnmf_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """One SymNMF update of the fixed stand-in start, for every valid symnmf run."""
    _, points, scale, ids = _factor_inputs(Uploads.read(spark, base_dir), ["symnmf"])
    return nmf.step(points, scale, nmf.stand_in_start(ids)).select(F.col("g").alias(RUN), "id", "h")


def symnmf_result(uploads: Uploads, start: str) -> nmf.SymNMFResult:
    """SymNMF of every valid symnmf run; ``start`` is "stand_in" or "random"."""
    _, points, scale, ids = _factor_inputs(uploads, ["symnmf"])
    h0 = nmf.stand_in_start(ids) if start == "stand_in" else nmf.random_start(ids)
    return nmf.fit(points, scale, h0)


def symnmf_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """SymNMF of every valid symnmf run from the stand-in start, until settled."""
    return symnmf_result(Uploads.read(spark, base_dir), "stand_in").report().withColumnRenamed("g", RUN)


def factor_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard label of every point from the settled stand-in-start factors."""
    result = symnmf_result(Uploads.read(spark, base_dir), "stand_in")
    return nmf.hard_labels(result.factors).withColumnRenamed("g", RUN)


def symnmf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Soft memberships H of every valid symnmf run from a seeded random start."""
    return symnmf_result(Uploads.read(spark, base_dir), "random").factors.withColumnRenamed("g", RUN)


def symnmf_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid symnmf run: H from a random start, with updates, convergence and the
    four-decimal text line of each row."""
    report = symnmf_result(Uploads.read(spark, base_dir), "random").report()
    return report.select(F.col("g").alias(RUN), "id", "h", "updates", "converged", fmt4_line(F.col("h")).alias("line"))


# ------------------------------------------------------------------------------- analysis

def both_clusterings(uploads: Uploads, start: str) -> DataFrame:
    """``(run_id, method, id, features, cluster)`` of the points of each analysis run under k-means and SymNMF."""
    runs, points, scale, ids = _factor_inputs(uploads, ["analysis"])
    spec = runs.withColumn("max_iter", F.lit(KMEANS_SILHOUETTE_ROUNDS)).withColumn("eps", F.lit(KMEANS_EPS))
    fitted = km.lloyd(points, _first_k(points, spec), ["g"], "max_iter", "eps")
    km_labels = km.assign(points, fitted.last_centroids(), ["g"]).select("g", "id", "cluster")
    h0 = nmf.stand_in_start(ids) if start == "stand_in" else nmf.random_start(ids)
    nmf_labels = nmf.hard_labels(nmf.fit(points, scale, h0).factors)
    labelled = km_labels.withColumn("method", F.lit("kmeans")).unionByName(nmf_labels.withColumn("method", F.lit("nmf")))
    return materialize(labelled.join(points, ["g", "id"]).withColumnRenamed("g", RUN))


def analysis_scores(uploads: Uploads, start: str) -> DataFrame:
    """``(run_id, method, silhouette)`` of k-means and SymNMF labels of each analysis run."""
    labelled = both_clusterings(uploads, start)
    # One tile pass scores both clusterings, each as a group of its own.
    number = numbered_groups(labelled, [RUN, "method"])
    both = labelled.join(small(number), [RUN, "method"]).select("g", "id", "features", F.col("cluster").alias("label"))
    scores = number.join(sil.exact(both), "g").select(RUN, "method", "silhouette")
    complete = scores.groupBy(RUN).agg(F.count(F.lit(1)).alias("_methods")).filter(F.col("_methods") == 2)
    return scores.join(complete.select(RUN), RUN, "left_semi")


def analysis_given_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouettes of first-k k-means and of SymNMF from the stand-in start, per analysis run."""
    return analysis_scores(Uploads.read(spark, base_dir), "stand_in")


def report_lines(scores: DataFrame) -> DataFrame:
    """``(run_id, line_no, line)``: ``nmf: <score>`` then ``kmeans: <score>``, four decimals."""
    return scores.select(
        RUN,
        F.when(F.col("method") == F.lit("nmf"), F.lit(1)).otherwise(F.lit(2)).cast("int").alias("line_no"),
        F.concat(F.col("method"), F.lit(": "), fmt4(F.col("silhouette"))).alias("line"),
    )


def score_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two report lines of every analysis run scored from the stand-in start."""
    return report_lines(analysis_given_start(spark, base_dir))


def analysis_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid analysis run with SymNMF from a seeded random start: its two report lines."""
    return report_lines(analysis_scores(Uploads.read(spark, base_dir), "random"))


def compare_clusterings(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means and SymNMF silhouettes of each analysis run side by side, with the better one."""
    scores = analysis_scores(Uploads.read(spark, base_dir), "random")
    wide = scores.groupBy(RUN).agg(
        F.max(F.when(F.col("method") == F.lit("kmeans"), F.col("silhouette"))).alias("kmeans"),
        F.max(F.when(F.col("method") == F.lit("nmf"), F.col("silhouette"))).alias("nmf"),
    )
    return wide.select(
        RUN,
        "kmeans",
        "nmf",
        F.when(F.col("nmf") > F.col("kmeans"), F.lit("nmf"))
        .when(F.col("kmeans") > F.col("nmf"), F.lit("kmeans"))
        .otherwise(F.lit("tie"))
        .alias("better"),
    )
