WITH edges AS (
  SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM edge_pairs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT x.lo AS a, x.hi AS b, y.hi AS c FROM edges x JOIN edges y ON x.hi = y.lo
  JOIN edges z ON z.lo = x.lo AND z.hi = y.hi), deg AS (
  SELECT id, count(*) AS degree FROM (SELECT lo AS id FROM edges UNION ALL SELECT hi FROM edges) e GROUP BY id),
anchors AS (SELECT DISTINCT lo AS id FROM edges),
credited AS (SELECT DISTINCT a AS id FROM tri)
SELECT CAST((SELECT count(*) FROM edge_pairs) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM edge_pairs WHERE src IS NULL OR dst IS NULL) AS BIGINT) AS null_end_rows,
       CAST((SELECT count(*) FROM edge_pairs WHERE src = dst) AS BIGINT) AS loop_rows,
       CAST((SELECT count(*) FROM deg) AS BIGINT) AS vertices,
       CAST((SELECT count(*) FROM edges) AS BIGINT) AS edges,
       CAST((SELECT coalesce(max(degree), 0) FROM deg) AS BIGINT) AS top_degree,
       CAST((SELECT count(*) FROM anchors) AS BIGINT) AS anchors,
       CAST((SELECT count(*) FROM anchors WHERE id NOT IN (SELECT id FROM credited)) AS BIGINT) AS zero_anchors,
       CAST((SELECT count(*) FROM tri) AS BIGINT) AS triangles
