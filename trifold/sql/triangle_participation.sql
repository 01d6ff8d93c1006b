WITH edges AS (
  SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM edge_pairs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT x.lo AS a, x.hi AS b, y.hi AS c FROM edges x JOIN edges y ON x.hi = y.lo
  JOIN edges z ON z.lo = x.lo AND z.hi = y.hi), deg AS (
  SELECT id, count(*) AS degree FROM (SELECT lo AS id FROM edges UNION ALL SELECT hi FROM edges) e GROUP BY id), touch AS (
  SELECT id, count(*) AS t FROM (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) x GROUP BY id),
sides AS (SELECT a AS lo, b AS hi FROM tri UNION ALL SELECT a, c FROM tri UNION ALL SELECT b, c FROM tri),
s AS (SELECT (SELECT count(*) FROM deg) AS vertices, (SELECT count(*) FROM edges) AS edges,
             (SELECT count(*) FROM touch) AS von, (SELECT count(*) FROM (SELECT DISTINCT lo, hi FROM sides) x) AS eon)
SELECT CAST(vertices AS BIGINT) AS vertices, CAST(edges AS BIGINT) AS edges,
       CAST(von AS BIGINT) AS vertices_on_triangle, CAST(eon AS BIGINT) AS edges_on_triangle,
       CAST(CASE WHEN vertices > 0 THEN von / vertices END AS DOUBLE) AS vertex_share FROM s
