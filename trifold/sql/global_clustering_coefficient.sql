WITH edges AS (
  SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM edge_pairs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT x.lo AS a, x.hi AS b, y.hi AS c FROM edges x JOIN edges y ON x.hi = y.lo
  JOIN edges z ON z.lo = x.lo AND z.hi = y.hi), deg AS (
  SELECT id, count(*) AS degree FROM (SELECT lo AS id FROM edges UNION ALL SELECT hi FROM edges) e GROUP BY id),
s AS (SELECT (SELECT count(*) FROM tri) AS triangles, (SELECT coalesce(sum(degree * (degree - 1) // 2), 0) FROM deg) AS wedges)
SELECT CAST(triangles AS BIGINT) AS triangles, CAST(wedges AS BIGINT) AS wedges,
       CAST(CASE WHEN wedges > 0 THEN 3.0 * triangles / wedges END AS DOUBLE) AS transitivity FROM s
