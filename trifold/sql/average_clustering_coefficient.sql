WITH edges AS (
  SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM edge_pairs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT x.lo AS a, x.hi AS b, y.hi AS c FROM edges x JOIN edges y ON x.hi = y.lo
  JOIN edges z ON z.lo = x.lo AND z.hi = y.hi), deg AS (
  SELECT id, count(*) AS degree FROM (SELECT lo AS id FROM edges UNION ALL SELECT hi FROM edges) e GROUP BY id), touch AS (
  SELECT id, count(*) AS t FROM (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) x GROUP BY id), loc AS (
  SELECT d.id, d.degree, coalesce(t.t, 0) AS t,
         CASE WHEN d.degree >= 2 THEN 2.0 * coalesce(t.t, 0) / (d.degree * (d.degree - 1)) END AS coefficient
  FROM deg d LEFT JOIN touch t ON d.id = t.id)
SELECT CAST(count(*) AS BIGINT) AS vertices, CAST(avg(coefficient) AS DOUBLE) AS average FROM loc WHERE degree >= 2
