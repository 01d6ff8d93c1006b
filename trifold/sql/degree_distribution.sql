WITH edges AS (
  SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM edge_pairs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), deg AS (
  SELECT id, count(*) AS degree FROM (SELECT lo AS id FROM edges UNION ALL SELECT hi FROM edges) e GROUP BY id)
SELECT CAST(degree AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS vertices FROM deg GROUP BY degree
