WITH edges AS (
  SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM edge_pairs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT x.lo AS a, x.hi AS b, y.hi AS c FROM edges x JOIN edges y ON x.hi = y.lo
  JOIN edges z ON z.lo = x.lo AND z.hi = y.hi),
linked AS (SELECT lo, hi FROM edges WHERE hi IN (SELECT lo FROM edges))
SELECT l.lo, l.hi, CAST(count(t.c) AS BIGINT) AS common
FROM linked l LEFT JOIN tri t ON t.a = l.lo AND t.b = l.hi GROUP BY l.lo, l.hi
