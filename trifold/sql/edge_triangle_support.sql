WITH edges AS (
  SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM edge_pairs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT x.lo AS a, x.hi AS b, y.hi AS c FROM edges x JOIN edges y ON x.hi = y.lo
  JOIN edges z ON z.lo = x.lo AND z.hi = y.hi),
sides AS (SELECT a AS lo, b AS hi FROM tri UNION ALL SELECT a, c FROM tri UNION ALL SELECT b, c FROM tri)
SELECT e.lo, e.hi, CAST(count(s.lo) AS BIGINT) AS triangles
FROM edges e LEFT JOIN sides s ON s.lo = e.lo AND s.hi = e.hi GROUP BY e.lo, e.hi
