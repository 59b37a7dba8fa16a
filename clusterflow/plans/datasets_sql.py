"""Reference SQL for the dataset jobs, written for DuckDB over the same tables.

Each constant states what one job returns, in plain SQL, with the tables registered as
views under their own names. Tests run them and compare the results with the Spark jobs.
"""

# The current version of every point with the first reason that makes it unusable.
JUDGED_VERSIONS = """
WITH latest AS (
  SELECT point_id,
         arg_max(struct_pack(dataset_id := dataset_id, features := features, tag := tag,
                             recorded_at := recorded_at, ingested_at := ingested_at), ingested_at) AS v,
         count(*) AS deliveries,
         count(DISTINCT ingested_at) AS versions
  FROM feature_rows GROUP BY point_id
)
SELECT l.point_id, l.v.dataset_id AS dataset_id, l.v.features AS features, l.v.tag AS tag,
       l.v.recorded_at AS recorded_at, l.v.ingested_at AS ingested_at, l.deliveries, l.versions,
       CASE WHEN l.v.features IS NULL THEN 'null_vector'
            WHEN list_count(l.v.features) < len(l.v.features) THEN 'null_value'
            WHEN len(list_filter(l.v.features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
            WHEN len(l.v.features) <> d.dims THEN 'wrong_width' END AS reason
FROM latest l LEFT JOIN datasets d ON d.dataset_id = l.v.dataset_id
"""

CLEAN_POINTS = f"""
SELECT point_id, dataset_id, features, tag, recorded_at, ingested_at
FROM ({JUDGED_VERSIONS}) WHERE reason IS NULL
"""

QUARANTINED_POINTS = f"""
SELECT point_id, dataset_id, reason FROM ({JUDGED_VERSIONS}) WHERE reason IS NOT NULL
"""

LATEST_POINT_VERSIONS = f"""
SELECT point_id, dataset_id, features, ingested_at, deliveries, versions FROM ({JUDGED_VERSIONS})
"""

POINTS_SHAPE = f"""
SELECT d.dataset_id, coalesce(c.n, 0) AS n, d.dims AS d
FROM datasets d LEFT JOIN (SELECT dataset_id, count(*) AS n FROM ({CLEAN_POINTS}) GROUP BY dataset_id) c
  ON c.dataset_id = d.dataset_id
"""

POINT_POSITIONS = f"""
SELECT point_id, dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY point_id) - 1 AS position
FROM ({CLEAN_POINTS})
"""

DATASET_SUMMARY = f"""
WITH j AS ({JUDGED_VERSIONS}),
per AS (
  SELECT dataset_id, sum(deliveries) AS rows, sum(deliveries - versions) AS repeats,
         count(*) FILTER (WHERE versions > 1) AS corrected,
         count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
         count(*) FILTER (WHERE reason IS NULL) AS clean,
         count(*) FILTER (WHERE reason IS NULL AND ingested_at - recorded_at > INTERVAL 24 HOUR) AS late
  FROM j GROUP BY dataset_id)
SELECT d.dataset_id, trim(d.name) AS name, coalesce(rows, 0) AS rows, coalesce(repeats, 0) AS repeats,
       coalesce(corrected, 0) AS corrected, coalesce(quarantined, 0) AS quarantined,
       coalesce(clean, 0) AS clean, coalesce(late, 0) AS late
FROM datasets d LEFT JOIN per p ON p.dataset_id = d.dataset_id
"""

FIRST_K_SEEDS = f"""
WITH c AS ({CLEAN_POINTS}),
k AS (SELECT dataset_id, coalesce(target_k, 3) AS k FROM datasets),
ranked AS (SELECT c.*, row_number() OVER (PARTITION BY c.dataset_id ORDER BY point_id) - 1 AS pos,
                  count(*) OVER (PARTITION BY c.dataset_id) AS n FROM c)
SELECT r.dataset_id, CAST(r.pos AS INTEGER) AS cluster, r.point_id, r.features AS centroid
FROM ranked r JOIN k ON k.dataset_id = r.dataset_id
WHERE r.n > k.k AND r.pos < k.k
"""

ASSIGN_TO_SEED_CENTROIDS = f"""
WITH c AS ({CLEAN_POINTS}),
d AS (
  SELECT c.point_id, c.dataset_id, s.cluster,
         list_sum(list_transform(list_zip(c.features, s.centroid), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d2
  FROM c JOIN seed_centroids s ON s.dataset_id = c.dataset_id)
SELECT point_id, dataset_id, CAST(arg_min(cluster, (d2, cluster)) AS INTEGER) AS cluster, sqrt(min(d2)) AS distance
FROM d GROUP BY point_id, dataset_id
"""

CLUSTER_SIZES = f"""
SELECT s.dataset_id, CAST(s.cluster AS INTEGER) AS cluster, coalesce(a.size, 0) AS size
FROM seed_centroids s LEFT JOIN (
  SELECT dataset_id, cluster, count(*) AS size FROM ({ASSIGN_TO_SEED_CENTROIDS}) GROUP BY dataset_id, cluster) a
  ON a.dataset_id = s.dataset_id AND a.cluster = s.cluster
"""

LATE_ARRIVALS = f"""
SELECT dataset_id, CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS late,
       max(epoch_us(ingested_at) - epoch_us(recorded_at)) / 3600000000.0 AS max_delay_hours
FROM ({CLEAN_POINTS})
WHERE epoch_us(ingested_at) - epoch_us(recorded_at) > 86400000000
GROUP BY ALL
"""

POINTS_TO_CELLS = f"""
SELECT c.point_id, c.dataset_id, CAST(u.i - 1 AS INTEGER) AS dim, c.features[u.i] AS value
FROM ({CLEAN_POINTS}) c, LATERAL (SELECT unnest(range(1, len(c.features) + 1)) AS i) u
"""

# Equal coordinates compare with -0.0 turned into 0.0.
REPEATED_COORDINATES = f"""
SELECT dataset_id, min(point_id) AS first_point_id, count(*) AS size, list(point_id ORDER BY point_id) AS point_ids
FROM ({CLEAN_POINTS})
GROUP BY dataset_id, list_transform(features, lambda x: x + 0.0)
HAVING count(*) >= 2
"""

UPDATE_CENTROIDS = f"""
WITH a AS ({ASSIGN_TO_SEED_CENTROIDS}),
c AS ({CLEAN_POINTS}),
cells AS (
  SELECT a.dataset_id, a.cluster, u.i, c.features[u.i] AS v
  FROM a JOIN c USING (point_id), LATERAL (SELECT unnest(range(1, len(c.features) + 1)) AS i) u),
sums AS (SELECT dataset_id, cluster, i, sum(v) AS s FROM cells GROUP BY ALL),
sizes AS (SELECT dataset_id, cluster, count(*) AS size FROM a GROUP BY ALL),
means AS (
  SELECT sums.dataset_id, sums.cluster, list(sums.s / sizes.size ORDER BY sums.i) AS centroid
  FROM sums JOIN sizes USING (dataset_id, cluster) GROUP BY ALL)
SELECT s.dataset_id, CAST(s.cluster AS INTEGER) AS cluster, coalesce(z.size, 0) AS size,
       coalesce(m.centroid, s.centroid) AS centroid
FROM seed_centroids s
LEFT JOIN sizes z ON z.dataset_id = s.dataset_id AND z.cluster = s.cluster
LEFT JOIN means m ON m.dataset_id = s.dataset_id AND m.cluster = s.cluster
"""

CENTROID_SHIFT = f"""
WITH u AS ({UPDATE_CENTROIDS}),
d AS (
  SELECT u.dataset_id, u.cluster,
         sqrt(list_sum(list_transform(list_zip(s.centroid, u.centroid), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS shift
  FROM u JOIN seed_centroids s ON s.dataset_id = u.dataset_id AND s.cluster = u.cluster)
SELECT dataset_id, cluster, shift, max(shift) OVER (PARTITION BY dataset_id) AS max_shift FROM d
"""

SEED_PROBABILITIES = f"""
WITH s AS ({FIRST_K_SEEDS}),
c AS ({CLEAN_POINTS}),
cand AS (SELECT * FROM c WHERE point_id NOT IN (SELECT point_id FROM s)),
d AS (
  SELECT cand.point_id, cand.dataset_id,
         sqrt(min(list_sum(list_transform(list_zip(cand.features, s.centroid),
                                          lambda p: (p[1] - p[2]) * (p[1] - p[2]))))) AS distance
  FROM cand JOIN s ON s.dataset_id = cand.dataset_id GROUP BY ALL),
t AS (SELECT dataset_id, sum(distance) AS total FROM d GROUP BY ALL HAVING sum(distance) > 0)
SELECT d.point_id, d.dataset_id, d.distance, d.distance / t.total AS probability FROM d JOIN t USING (dataset_id)
"""
