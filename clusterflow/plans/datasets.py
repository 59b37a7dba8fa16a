"""Jobs over the delivered vector tables, every dataset at once.

Each function takes ``(spark, base_dir)`` where ``base_dir`` holds ``feature_rows``,
``datasets`` and ``seed_centroids`` as Parquet, and returns a DataFrame. Clean points are
the usable current versions of ``clean_points``; k per dataset is ``target_k``, or 3.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.vectors import canonical
from ..operators import kmeans as km
from ..operators import seeding
from ..operators import silhouette as sil
from ..operators import symnmf as nmf
from ..operators.neighbours import neighbour_graph
from ..operators.positions import first_rows, with_positions
from ..operators.twister import sequence_draws
from ..runtime import materialize, small, table
from ..sources import feature_rows as fr

DATASET = ["dataset_id"]


def _clean_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean points, for jobs that read them a single time."""
    return fr.clean_points(table(spark, base_dir, "feature_rows"), table(spark, base_dir, "datasets"))


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean points, computed once per job and read back from the checkpoint folder."""
    return materialize(_clean_once(spark, base_dir))


def _seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "seed_centroids").select(
        "dataset_id", F.col("cluster").cast("int").alias("cluster"), "centroid"
    )


# ---------------------------------------------------------------------------- ingest


def feature_rows_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean current version per point; unusable current versions are left out."""
    return _clean_once(spark, base_dir)


def validate_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point whose current version is unusable, with the first reason that applies."""
    return fr.quarantined_points(table(spark, base_dir, "feature_rows"), table(spark, base_dir, "datasets"))


def latest_point_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last delivered version of every point with delivery and version counts."""
    return fr.latest_point_versions(table(spark, base_dir, "feature_rows"))


def points_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean point count and declared width of every dataset."""
    return fr.points_shape(_clean_once(spark, base_dir), table(spark, base_dir, "datasets"))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries, repeats, corrections, quarantined, clean and late points per dataset."""
    return fr.dataset_summary(table(spark, base_dir, "feature_rows"), table(spark, base_dir, "datasets"))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset and UTC ingestion day: clean points received over 24 hours after recording."""
    return fr.late_arrivals(_clean_once(spark, base_dir))


def point_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-based position of every clean point within its dataset by ascending point_id."""
    clean = _clean_once(spark, base_dir).select("point_id", "dataset_id")
    return with_positions(clean, DATASET, "point_id").select("point_id", "dataset_id", "position")


def points_to_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean points as one row per coordinate ``(point_id, dataset_id, dim, value)``."""
    return to_cells(_clean_once(spark, base_dir))


def to_cells(points: DataFrame) -> DataFrame:
    """Reshape ``(point_id, dataset_id, features)`` into one row per coordinate."""
    return points.select(
        "point_id", "dataset_id", F.posexplode("features").alias("dim", "value")
    ).select("point_id", "dataset_id", F.col("dim").cast("int").alias("dim"), "value")


def from_cells(cells: DataFrame) -> DataFrame:
    """Gather coordinate rows back into ``(point_id, dataset_id, features)`` in dim order."""
    return cells.groupBy("point_id", "dataset_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("dim", "value"))), lambda c: c["value"]).alias("features")
    )


def repeated_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of two or more distinct clean points of one dataset with equal coordinates."""
    clean = _clean_once(spark, base_dir)
    return (
        clean.groupBy("dataset_id", canonical(F.col("features")).alias("_coords"))
        .agg(
            F.min("point_id").alias("first_point_id"),
            F.count(F.lit(1)).alias("size"),
            F.sort_array(F.collect_list("point_id")).alias("point_ids"),
        )
        .filter(F.col("size") >= 2)
        .select("dataset_id", "first_point_id", "size", "point_ids")
    )


# ----------------------------------------------------------------- supplied seeds


def assign_to_seed_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest supplied seed centroid of every clean point and the Euclidean distance to it."""
    assigned = km.assign(_clean_once(spark, base_dir), _seeds(spark, base_dir), DATASET)
    return assigned.select("point_id", "dataset_id", "cluster", F.sqrt("d2").alias("distance"))


def update_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """One Lloyd update from the supplied seeds; empty clusters keep the seed."""
    moved = km.update_centroids(_clean_once(spark, base_dir), _seeds(spark, base_dir), DATASET)
    return moved.select("dataset_id", "cluster", "size", "centroid")


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of every supplied seed cluster, empty clusters included."""
    return km.cluster_sizes(_clean_once(spark, base_dir), _seeds(spark, base_dir), DATASET)


def centroid_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance each seed centroid moves in one update, and the largest move per dataset."""
    moved = km.update_centroids(_clean_once(spark, base_dir), _seeds(spark, base_dir), DATASET)
    return moved.select(
        "dataset_id", "cluster", "shift", F.max("shift").over(Window.partitionBy("dataset_id")).alias("max_shift")
    )


def kmeans_fit_from_seeds(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Lloyd k-means of every dataset from its supplied seeds (eps 0.001, at most 400 rounds)."""
    clean = _clean(spark, base_dir)
    result = km.lloyd(clean, _seeds(spark, base_dir), DATASET, 400, 0.001, work_dir)
    return km.fit_report(clean, result)


def kmeans_fit_with_seed_points(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """As ``kmeans_fit_from_seeds``, with each seed also counted as an extra data point.

    Datasets without a clean point are left out.
    """
    clean = _clean(spark, base_dir).select("dataset_id", "features")
    seeds = _seeds(spark, base_dir).join(clean.select("dataset_id").distinct(), "dataset_id", "left_semi")
    training = clean.unionByName(seeds.select("dataset_id", F.col("centroid").alias("features")))
    result = km.lloyd(training, seeds, DATASET, 400, 0.001, work_dir)
    return km.fit_report(training, result)


# ------------------------------------------------------------ first-k seeded k-means


def first_k_seeds_of(clean: DataFrame, datasets: DataFrame) -> DataFrame:
    """The first k clean points by point_id of every dataset with more than k clean points."""
    spec = fr.dataset_dims(datasets).select("dataset_id", "k")
    max_k = spec.agg(F.max("k")).first()[0] or 0
    counts = clean.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))
    eligible = small(spec.join(counts, "dataset_id").filter(F.col("_n") > F.col("k")).select("dataset_id", "k"))
    firsts = first_rows(clean.join(eligible, "dataset_id"), DATASET, "point_id", "k", int(max_k))
    return firsts.select("dataset_id", F.col("rank").alias("cluster"), "point_id", F.col("features").alias("centroid"))


def first_k_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dataset's first k clean points by point_id, as clusters 0..k-1."""
    return first_k_seeds_of(_clean(spark, base_dir), table(spark, base_dir, "datasets"))


def _first_k_fit(spark: SparkSession, base_dir: str, max_iter: int) -> tuple[DataFrame, km.LloydResult]:
    clean = _clean(spark, base_dir)
    seeds = first_k_seeds_of(clean, table(spark, base_dir, "datasets"))
    return clean, km.lloyd(clean, seeds, DATASET, max_iter, 0.001)


def kmeans_first_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means of every dataset from its first k points: final centroids and sizes."""
    clean, result = _first_k_fit(spark, base_dir, 400)
    return km.fit_report(clean, result)


def kmeans_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every clean point in the last assignment of first-k k-means (300 rounds)."""
    clean, result = _first_k_fit(spark, base_dir, 300)
    return km.assign(clean, result.last_centroids(), DATASET).select("point_id", "dataset_id", "cluster")


def predict_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest final first-k k-means centroid of every clean point, with the distance."""
    clean, result = _first_k_fit(spark, base_dir, 400)
    assigned = km.assign(clean, result.final_centroids(), DATASET)
    return assigned.select("point_id", "dataset_id", "cluster", F.sqrt("d2").alias("distance"))


def kmeans_inertia(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances under the final first-k k-means model."""
    clean, result = _first_k_fit(spark, base_dir, 400)
    k = result.final_centroids().groupBy("dataset_id").agg(F.count(F.lit(1)).cast("int").alias("k"))
    inertia = km.inertia(clean, result.final_centroids(), DATASET)
    return k.join(inertia, "dataset_id").select("dataset_id", "k", "inertia")


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    clean, result = _first_k_fit(spark, base_dir, 300)
    return km.assign(clean, result.last_centroids(), DATASET)


def tag_cluster_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of clean points per dataset, provider tag and first-k k-means label."""
    labelled = _labelled(spark, base_dir)
    return labelled.groupBy("dataset_id", "tag", "cluster").agg(F.count(F.lit(1)).alias("points"))


TIE = 1e-9


def cluster_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every first-k k-means cluster for people to interpret: size, typical point, spread, nearest cluster, prevailing tag.

    Distances within 1e-9 are ties, which the smallest id wins. Empty clusters are listed too.
    """
    clean, result = _first_k_fit(spark, base_dir, 400)
    keys = ["dataset_id", "cluster"]
    centres = materialize(result.final_centroids())
    members = materialize(km.assign(clean, centres, DATASET).select(*keys, "point_id", "tag", F.sqrt("d2").alias("distance")))
    spread = members.groupBy(*keys).agg(
        F.count("*").alias("size"), F.avg("distance").alias("mean_distance"), F.max("distance").alias("max_distance"), F.min("distance").alias("_least")
    )
    typical = members.join(small(spread.select(*keys, "_least")), keys).filter(F.col("distance") <= F.col("_least") + TIE)
    typical = typical.groupBy(*keys).agg(F.min("point_id").alias("typical_point"))
    tags = members.filter("tag is not null").groupBy(*keys, "tag").agg(F.count("*").alias("_n"))
    tags = tags.groupBy(*keys).agg(F.max(F.struct("_n", (-F.col("tag")).alias("_tag"))).alias("_top"))
    others = F.transform(
        F.filter("_cents", lambda c: c["cluster"] != F.col("cluster")),
        lambda c: F.struct(c["cluster"].alias("cluster"), km.dist(c["centroid"], F.col("centroid")).alias("d")),
    )
    least = F.array_min(F.transform("_others", lambda o: o["d"]))
    near = F.get(F.filter("_others", lambda o: o["d"] <= least + TIE), F.lit(0))["cluster"]
    beside = centres.join(km.pack_centroids(centres, DATASET), "dataset_id").withColumn("_others", others).select(*keys, near.alias("nearest_cluster"))

    def length(name: str) -> Column:
        return F.when(F.col(name) < TIE, 0.0).otherwise(F.col(name)).alias(name)

    found = beside.join(spread, keys, "left").join(typical, keys, "left").join(tags, keys, "left")
    return found.select(
        *keys,
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        "typical_point",
        length("mean_distance"),
        length("max_distance"),
        "nearest_cluster",
        (-F.col("_top._tag")).cast("int").alias("top_tag"),
        F.coalesce("_top._n", F.lit(0)).cast("long").alias("top_tag_points"),
    )


# -------------------------------------------------------------- distance-weighted seeding


def _k_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.dataset_dims(table(spark, base_dir, "datasets")).select("dataset_id", "k")


def _points_by_id(clean: DataFrame) -> DataFrame:
    return clean.select("dataset_id", F.col("point_id").alias("id"), "features")


def seed_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """D and D / sum(D) of every clean point that is not one of its dataset's first k points."""
    clean = _clean(spark, base_dir)
    seeds = first_k_seeds_of(clean, table(spark, base_dir, "datasets")).withColumnRenamed("point_id", "id")
    probs = seeding.seed_probabilities(_points_by_id(clean), seeds, DATASET)
    return probs.select(F.col("id").alias("point_id"), "dataset_id", "distance", "probability")


def uniform_pick(spark: SparkSession, base_dir: str, seed: int = seeding.DEFAULT_SEED) -> DataFrame:
    """One clean point per dataset drawn uniformly at random (reproducible by seed)."""
    picked = seeding.uniform_pick(_points_by_id(_clean_once(spark, base_dir)), DATASET, "id", seed)
    return picked.select("dataset_id", F.col("id").alias("point_id"))


def weighted_pick(spark: SparkSession, base_dir: str, seed: int = seeding.DEFAULT_SEED) -> DataFrame:
    """One candidate per dataset drawn with the probabilities of ``seed_probabilities``."""
    probs = seed_probabilities(spark, base_dir).withColumnRenamed("point_id", "id")
    picked = seeding.weighted_pick(probs, DATASET, "probability", "id", seed)
    return picked.select("dataset_id", F.col("id").alias("point_id"))


def _pp_seeds(spark: SparkSession, base_dir: str, seed: int) -> tuple[DataFrame, seeding.Seeds]:
    clean = _clean(spark, base_dir)
    drawn = seeding.kmeans_pp_seeds(_points_by_id(clean), _k_of(spark, base_dir), DATASET, "id", seed)
    return clean, drawn


def kmeans_pp_seeds(spark: SparkSession, base_dir: str, seed: int = seeding.DEFAULT_SEED) -> DataFrame:
    """k seeds per dataset: one uniform draw, then draws weighted by distance to the chosen."""
    _, drawn = _pp_seeds(spark, base_dir, seed)
    return drawn.seeds.select("dataset_id", "cluster", F.col("id").alias("point_id"), "centroid")


def kmeans_pp(spark: SparkSession, base_dir: str, seed: int = seeding.DEFAULT_SEED) -> DataFrame:
    """k-means of every dataset from distance-weighted seeds: seed ids and final centroids."""
    clean, drawn = _pp_seeds(spark, base_dir, seed)
    result = km.lloyd(clean, drawn.seeds.select("dataset_id", "cluster", "centroid"), DATASET, 400, 0.001)
    seed_ids = drawn.seeds.select("dataset_id", "cluster", F.col("id").alias("seed_point_id"))
    return result.centroids().join(seed_ids, ["dataset_id", "cluster"]).select(
        "dataset_id", "cluster", "seed_point_id", "centroid", "rounds", "converged"
    )


def seeding_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether distance-weighted seeding can find the k seeds of each dataset, and if not, why.

    Seeding needs more points than seeds, and at least as many distinct places: once every
    place holds a seed, all remaining weights are 0.
    """
    clean = _clean(spark, base_dir)
    places = clean.groupBy("dataset_id", "features").agg(F.count(F.lit(1)).alias("_n"))
    counts = places.groupBy("dataset_id").agg(F.sum("_n").alias("points"), F.count(F.lit(1)).alias("places"))
    spec = table(spark, base_dir, "datasets").select("dataset_id", F.coalesce("target_k", F.lit(3)).cast("int").alias("k"))
    status = F.when(F.col("points") <= F.col("k"), "too few points").when(F.col("places") < F.col("k"), "zero weight").otherwise("ok")
    return spec.join(counts, "dataset_id", "left").fillna(0, ["points", "places"]).select("dataset_id", "k", "points", "places", status.alias("status"))


ELBOW_MAX_K = 10
ELBOW_SEED = 0


def _elbow_models(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean points ``(dataset_id, id, features)`` and the models of the elbow curve ``(dataset_id, k, cluster, centroid)``.

    Seeds follow k-means++ with squared-distance weights from the first numbers of the Mersenne
    Twister, drawn once per dataset; the model for k starts from the first k of them. All models
    are fitted together over one copy of the points.
    """
    points = _points_by_id(_clean(spark, base_dir))
    numbers = np.random.RandomState(ELBOW_SEED).random_sample(ELBOW_MAX_K).tolist()
    draws = points.select("dataset_id").distinct().withColumn("draws", F.array(*map(F.lit, numbers)))
    drawn = seeding.seeds_from_draws(points, draws, DATASET, "id", power=2.0)
    ks = drawn.select("dataset_id", (F.col("cluster") + 1).alias("k"))
    seeds = drawn.join(ks, "dataset_id").filter(F.col("cluster") < F.col("k")).select("dataset_id", "k", "cluster", "centroid")
    models = km.lloyd(points, seeds, ["dataset_id", "k"], 400, 0.001, point_cols=DATASET)
    return points, models.final_centroids()


def elbow_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inertia of k-means for k = 1..10 on every dataset, or up to its number of distinct points."""
    points, models = _elbow_models(spark, base_dir)
    inertia = km.inertia(points, models, ["dataset_id", "k"], point_cols=DATASET)
    return inertia.withColumn("inertia", F.when(F.col("inertia") < 1e-9, 0.0).otherwise(F.col("inertia")))


def choose_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of every model of the elbow curve from k = 2 on; ``best`` marks one k per dataset.

    ``smallest`` is the size of the smallest cluster with members: a k that only splits off an
    outlier has 1 there. Scores within 1e-9 of the best are ties, which the smallest k wins. Each
    point has its labels in all models beside it, so that distances are measured once for all of them.
    """
    points, models = _elbow_models(spark, base_dir)
    labelled = km.assign_each(points, models.filter("k > 1"), DATASET, "k")
    scores = sil.exact_each(labelled.withColumnRenamed("dataset_id", "g"))
    scored = scores.select(F.col("g").alias("dataset_id"), (F.col("clustering") + 2).alias("k"), "silhouette", "smallest")
    whole = Window.partitionBy("dataset_id")
    tied = F.when(F.col("silhouette") >= F.max("silhouette").over(whole) - 1e-9, F.col("k"))
    return scored.withColumn("_tied", tied).select(
        "dataset_id", "k", "silhouette", "smallest", (F.col("k") == F.min("_tied").over(whole)).alias("best")
    )


# ------------------------------------------------------------------------------ silhouettes


def _tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _clean(spark, base_dir).filter(F.col("tag").isNotNull())
    return clean.select(F.col("dataset_id").alias("g"), F.col("point_id").alias("id"), "features", F.col("tag").alias("label"))


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean silhouette of every dataset under the provider's tags."""
    scores = sil.exact(_tagged(spark, base_dir))
    return scores.select(F.col("g").alias("dataset_id"), "n", F.col("labels").alias("tags"), "silhouette")


def suspect_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points that are nearer to another tag's points than to those of their own, and that tag."""
    scores = sil.point_scores(_tagged(spark, base_dir)).filter("s < 0")
    return scores.select(
        F.col("id").alias("point_id"),
        F.col("g").alias("dataset_id"),
        F.col("label").cast("int").alias("tag"),
        F.col("other").cast("int").alias("suggested_tag"),
        F.col("s").alias("silhouette"),
    )


def silhouette_estimate(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Estimated mean silhouette under the tags, within 0.02 of the exact value with
    probability 0.99."""
    scores = sil.estimate(_tagged(spark, base_dir), seed)
    return scores.select(F.col("g").alias("dataset_id"), "n", F.col("labels").alias("tags"), "silhouette")


def kmeans_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean silhouette of every dataset under its first-k k-means labels."""
    labelled = _labelled(spark, base_dir)
    points = labelled.select(F.col("dataset_id").alias("g"), F.col("point_id").alias("id"), "features", F.col("cluster").alias("label"))
    scores = sil.exact(points)
    return scores.select(F.col("g").alias("dataset_id"), "n", "labels", "silhouette")


# ------------------------------------------------------------------------ daily refits


def _recording_day(ts: F.Column) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def kmeans_daily_refresh(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per dataset with seeds and per UTC day from its first to its last recording day: the
    k-means model fitted on the points recorded so far, warm-started from the day before."""
    clean = _clean(spark, base_dir)
    seeds = _seeds(spark, base_dir)
    points = clean.join(seeds.select("dataset_id").distinct(), "dataset_id", "left_semi").select(
        "dataset_id", _recording_day(F.col("recorded_at")).alias("day"), "features"
    )
    result = km.lloyd_daily(points, seeds, DATASET, 400, 0.001, work_dir)
    return result.models.select(
        "dataset_id", F.date_from_unix_date("day").alias("day"), "cluster", "centroid", "size"
    )


def centroid_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance each cluster centre moved from one day's refit to the next."""
    models = kmeans_daily_refresh(spark, base_dir)
    today = models.select("dataset_id", "day", "cluster", F.col("centroid").alias("_now"))
    yesterday = models.select(
        "dataset_id", F.date_add("day", 1).alias("day"), "cluster", F.col("centroid").alias("_before")
    )
    return today.join(yesterday, ["dataset_id", "day", "cluster"]).select(
        "dataset_id", "day", "cluster", km.dist(F.col("_now"), F.col("_before")).alias("drift")
    )


# ------------------------------------------------------------------------- soft memberships

NEIGHBOURS = 10
FACTOR_SEED = 1234


def dataset_factors(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Soft memberships of every clean point: SymNMF of its dataset's nearest-neighbour graph.

    Points without any similar neighbour are left out, and so are datasets that have no more than k others.
    """
    clean = _clean(spark, base_dir)
    points = clean.select(F.col("dataset_id").alias("g"), F.col("point_id").alias("id"), "features")
    cells = materialize(neighbour_graph(points, NEIGHBOURS))
    degree = cells.groupBy("g", F.col("i").alias("id")).agg(F.sum("value").alias("degree")).filter("degree > 0")
    n = degree.groupBy("g").agg(F.count("*").alias("n")).join(_k_of(spark, base_dir).withColumnRenamed("dataset_id", "g"), "g").filter("n > k")
    nodes = with_positions(degree.join(n, "g"), ["g"], "id")
    of_i, of_j = (nodes.select("g", F.col("id").alias(c), F.col("position").alias(f"_{c}"), F.col("degree").alias(f"_d{c}")) for c in ("i", "j"))
    w = cells.join(of_i, ["g", "i"]).join(of_j, ["g", "j"]).select(
        "g", F.col("_i").alias("i"), F.col("_j").alias("j"), (F.col("value") / F.sqrt(F.col("_di") * F.col("_dj"))).alias("value")
    )
    w = materialize(w)
    mean = w.groupBy("g").agg(F.sum("value").alias("_sum"))
    start = nodes.join(mean, "g").withColumn("_bound", nmf.start_bound(F.col("_sum") / (F.col("n") * F.col("n")), F.col("k")))
    draws = sequence_draws(nodes, F.col("position") * F.col("k"), F.col("k"), FACTOR_SEED)
    h0 = start.select("g", F.col("position").alias("id"), "_bound", draws.alias("_u")).select(
        "g", "id", F.transform("_u", lambda u: u * F.col("_bound")).alias("h")
    )
    factors = nmf.fit_graph(w, h0, work_dir=work_dir).factors.withColumnRenamed("id", "position")
    return nodes.join(factors, ["g", "position"]).select(
        F.col("id").alias("point_id"), F.col("g").alias("dataset_id"), "h", (F.array_position("h", F.array_max("h")) - 1).cast("int").alias("cluster")
    )
