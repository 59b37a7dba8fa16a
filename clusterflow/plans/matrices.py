"""Matrix jobs over the points of every accepted points file.

Each function takes ``(spark, base_dir)`` and returns a DataFrame keyed by ``file_id``;
point ids are the 0-based line indices of ``points_file_ingest``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph
from ..operators import symnmf as nmf
from ..operators.products import ZERO_BELOW, dense_rows, job_report, judged_products, products, summed
from ..runtime import materialize, table
from . import files

FILE = "file_id"


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.Uploads.read(spark, base_dir).points.withColumnRenamed(FILE, "g")


def _by_file(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("g", FILE)


def pairwise_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared Euclidean distance of every pair i < j within each file."""
    return _by_file(graph.pairwise_sq(_points(spark, base_dir)))


def similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian similarity of every ordered pair i != j within each file."""
    return _by_file(graph.similarity_cells(_points(spark, base_dir)))


def degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree of every point in its file's similarity graph."""
    return _by_file(graph.degrees(_points(spark, base_dir)))


def isolated_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of degree exactly 0, with the squared distance to their nearest other point."""
    return _by_file(graph.isolated(_points(spark, base_dir))).withColumnRenamed("nearest_sq", "nearest_sq_distance")


def diagonal_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """degree^-1/2 of every point of files without a zero degree."""
    return _by_file(graph.inverse_sqrt_degrees(graph.degrees(_points(spark, base_dir))))


def failed_normalizations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that cannot be normalized because a point has degree 0."""
    return _by_file(graph.failed_groups(graph.degrees(_points(spark, base_dir))))


def _scale(points: DataFrame) -> DataFrame:
    return graph.inverse_sqrt_degrees(graph.degrees(points))


def normalized_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """W = D^-1/2 A D^-1/2 for every ordered pair i != j of files without a zero degree."""
    points = _points(spark, base_dir)
    return _by_file(graph.normalized_cells(points, _scale(points)))


def matrix_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of all N^2 cells of W, zero diagonal included."""
    points = _points(spark, base_dir)
    totals = graph.norm_totals(points, _scale(points))
    return _by_file(totals.select("g", "n", (F.col("sum_w") / (F.col("n") * F.col("n"))).alias("value")))


def frobenius_sq_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum over all cells of (A - W)^2 for files without a zero degree."""
    points = _points(spark, base_dir)
    totals = graph.norm_totals(points, _scale(points))
    return _by_file(totals.select("g", F.col("sum_sq_diff").alias("value")))


def transpose(spark: SparkSession, base_dir: str) -> DataFrame:
    """X^T of each file: row i is coordinate i, column j is point j."""
    return _by_file(graph.transpose_cells(_points(spark, base_dir)))


def matmul(spark: SparkSession, base_dir: str) -> DataFrame:
    """The d x d Gram matrix X^T X of each file."""
    return _by_file(graph.gram_cells(_points(spark, base_dir)))


def _multiplications(spark: SparkSession, base_dir: str) -> DataFrame:
    jobs = table(spark, base_dir, "matrix_jobs").filter("goal = 'multiply'")
    return judged_products(jobs, table(spark, base_dir, "matrices"), table(spark, base_dir, "matrix_cells"))


def matrix_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product of every pair of supplied matrices that a job asks for and whose shapes fit."""
    return products(_multiplications(spark, base_dir), table(spark, base_dir, "matrix_cells"))


def failed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(job_id, reason)`` of every multiplication that can't run."""
    return _multiplications(spark, base_dir).filter("reason is not null").select("job_id", "reason")


def _factorizations(spark: SparkSession, base_dir: str) -> DataFrame:
    jobs = table(spark, base_dir, "matrix_jobs").filter("goal = 'symnmf'")
    return judged_products(jobs, table(spark, base_dir, "matrices"), table(spark, base_dir, "matrix_cells"), square=True)


def graph_factors(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Communities of supplied graphs: SymNMF of a given W from a given start, per node."""
    ready = materialize(_factorizations(spark, base_dir).filter("reason is null"))
    cells = table(spark, base_dir, "matrix_cells")
    of_graph, of_start = (ready.select(F.col("job_id").alias("g"), F.col(c).alias("matrix_id")) for c in ("left_id", "right_id"))
    starts = table(spark, base_dir, "matrices").join(of_start.select("matrix_id").distinct(), "matrix_id", "left_semi")
    h0 = dense_rows(starts, cells.join(starts, "matrix_id", "left_semi")).join(of_start, "matrix_id")
    graphs = summed(cells.join(of_graph, "matrix_id", "left_semi")).join(of_graph, "matrix_id").select("g", "i", "j", "value")
    report = nmf.fit_graph(graphs, h0.select("g", F.col("i").alias("id"), F.col("values").alias("h")), work_dir=work_dir).report()
    label = F.array_position("h", F.array_max("h")) - 1
    return report.select(F.col("g").alias("job_id"), "id", "h", label.cast("int").alias("cluster"), "updates", "converged")


def failed_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(job_id, reason)`` of every factorization that can't run."""
    return _factorizations(spark, base_dir).filter("reason is not null").select("job_id", "reason")


def matrix_job_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each job on supplied matrices can be computed, and if not, what is wrong with them."""
    return job_report(*(table(spark, base_dir, name) for name in ("matrix_jobs", "matrices", "matrix_cells")))


def community_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every community of the supplied graphs, its weight within and to others, and the one it is linked to most."""
    factors = materialize(graph_factors(spark, base_dir).select("job_id", "id", "cluster", F.size("h").alias("k")))
    jobs = table(spark, base_dir, "matrix_jobs").select("job_id", F.col("left_id").alias("matrix_id"))
    of_i, of_j = (factors.select("job_id", F.col("id").alias(c), F.col("cluster").alias(f"c{c}")) for c in ("i", "j"))
    cells = summed(table(spark, base_dir, "matrix_cells").join(jobs, "matrix_id", "left_semi")).join(jobs, "matrix_id")
    links = cells.join(of_i, ["job_id", "i"]).join(of_j, ["job_id", "j"]).groupBy("job_id", "ci", "cj").agg(F.sum("value").alias("weight"))
    per_cluster = links.groupBy("job_id", F.col("ci").alias("cluster")).agg(
        F.sum(F.when(F.col("ci") == F.col("cj"), F.col("weight"))).alias("inner_weight"),
        F.sum(F.when(F.col("ci") != F.col("cj"), F.col("weight"))).alias("outer_weight"),
        F.array_sort(F.collect_list(F.when(F.col("ci") != F.col("cj"), F.struct("cj", "weight")))).alias("others"),
    )
    most = F.array_max(F.transform("others", lambda o: o["weight"]))
    linked = F.when(most > ZERO_BELOW, F.get(F.filter("others", lambda o: o["weight"] >= most - ZERO_BELOW), F.lit(0))["cj"])
    nodes = factors.groupBy("job_id", "cluster").agg(F.count("*").alias("nodes"))
    clusters = factors.groupBy("job_id").agg(F.max("k").alias("k")).select("job_id", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("cluster"))

    def weight(name: str) -> Column:
        return F.when(F.abs(name) > ZERO_BELOW, F.col(name)).otherwise(0.0).alias(name)

    found = clusters.join(nodes, ["job_id", "cluster"], "left").join(per_cluster, ["job_id", "cluster"], "left")
    return found.select(
        "job_id", "cluster", F.coalesce("nodes", F.lit(0)).cast("long").alias("nodes"), weight("inner_weight"), weight("outer_weight"), linked.alias("linked_cluster")
    )
