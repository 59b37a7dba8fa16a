"""Reference SQL for the file jobs, written for DuckDB over the same tables."""

# Verdict of every uploaded file: counts, width of the first non-blank line, status and the
# first bad or ragged line.
FILE_VERDICTS = r"""
WITH lines AS (
  SELECT l.file_id, f.kind, l.line_no, regexp_replace(l.text, '\r$', '') AS body
  FROM point_lines l JOIN point_files f USING (file_id)),
parsed AS (
  SELECT file_id, kind, line_no, trim(body) = '' AS blank,
         string_split(body, ',') AS cells
  FROM lines),
judged AS (
  SELECT file_id, kind, line_no, blank,
         CASE WHEN NOT blank THEN len(cells) END AS width,
         CASE WHEN NOT blank THEN
           len(list_filter(cells, lambda c: NOT regexp_full_match(trim(c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                         OR isinf(TRY_CAST(trim(c) AS DOUBLE)))) > 0
           OR (kind <> 'points' AND (NOT regexp_full_match(trim(cells[1]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                     OR TRY_CAST(trim(cells[1]) AS DOUBLE) <> floor(TRY_CAST(trim(cells[1]) AS DOUBLE))))
         END AS bad
  FROM parsed),
firsts AS (
  SELECT file_id, arg_min(width, line_no) AS w FROM judged WHERE NOT blank GROUP BY file_id),
per AS (
  SELECT j.file_id, count(*) AS n_lines, count(*) FILTER (WHERE blank) AS n_blank,
         min(line_no) FILTER (WHERE bad) AS first_bad,
         min(line_no) FILTER (WHERE NOT blank AND width <> f.w) AS first_ragged, any_value(f.w) AS w
  FROM judged j LEFT JOIN firsts f USING (file_id) GROUP BY j.file_id)
SELECT pf.file_id, pf.kind, coalesce(n_lines, 0) AS n_lines, coalesce(n_blank, 0) AS n_blank,
       coalesce(n_lines, 0) - coalesce(n_blank, 0) AS n_points, CAST(w AS INTEGER) AS width,
       CASE WHEN w IS NULL THEN 'empty'
            WHEN first_bad IS NOT NULL AND first_bad = least(first_bad, coalesce(first_ragged, first_bad)) THEN 'bad_cell'
            WHEN first_ragged IS NOT NULL THEN 'ragged' ELSE 'ok' END AS status,
       least(first_bad, first_ragged) AS first_bad_line
FROM point_files pf LEFT JOIN per USING (file_id)
"""

FILE_POINTS = rf"""
WITH ok AS (SELECT file_id FROM ({FILE_VERDICTS}) WHERE status = 'ok' AND kind = 'points'),
lines AS (
  SELECT l.file_id, l.line_no, regexp_replace(l.text, '\r$', '') AS body
  FROM point_lines l JOIN ok USING (file_id))
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS id,
       list_transform(string_split(body, ','), lambda c: CAST(trim(c) AS DOUBLE)) AS features
FROM lines WHERE trim(body) <> ''
"""

PAIRWISE_DISTANCES = f"""
WITH p AS ({FILE_POINTS})
SELECT a.file_id, a.id AS i, b.id AS j,
       list_sum(list_transform(list_zip(a.features, b.features), lambda t: (t[1] - t[2]) * (t[1] - t[2]))) AS value
FROM p a JOIN p b ON a.file_id = b.file_id AND a.id < b.id
"""

DEGREES = f"""
WITH p AS ({FILE_POINTS})
SELECT a.file_id, a.id,
       sum(CASE WHEN a.id = b.id THEN 0.0 ELSE exp(-list_sum(list_transform(list_zip(a.features, b.features),
                                                 lambda t: (t[1] - t[2]) * (t[1] - t[2]))) / 2) END) AS degree
FROM p a JOIN p b ON a.file_id = b.file_id
GROUP BY a.file_id, a.id
"""

TRANSPOSE = f"""
SELECT file_id, CAST(u.i - 1 AS BIGINT) AS i, id AS j, features[u.i] AS value
FROM ({FILE_POINTS}) p, LATERAL (SELECT unnest(range(1, len(p.features) + 1)) AS i) u
"""
