WITH days AS (SELECT DISTINCT CAST(crawled_at AT TIME ZONE 'UTC' AS DATE) AS day FROM edge_pairs),
edges AS (
  SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, min(CAST(crawled_at AT TIME ZONE 'UTC' AS DATE)) AS day
  FROM edge_pairs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2),
tri AS (
  SELECT greatest(x.day, y.day, z.day) AS day FROM edges x JOIN edges y ON x.hi = y.lo
  JOIN edges z ON z.lo = x.lo AND z.hi = y.hi),
e AS (SELECT day, count(*) AS n FROM edges GROUP BY day),
t AS (SELECT day, count(*) AS n FROM tri GROUP BY day)
SELECT d.day,
       CAST(sum(coalesce(e.n, 0)) OVER (ORDER BY d.day) AS BIGINT) AS edges,
       CAST(sum(coalesce(t.n, 0)) OVER (ORDER BY d.day) AS BIGINT) AS triangles
FROM days d LEFT JOIN e ON e.day = d.day LEFT JOIN t ON t.day = d.day
