WITH edges AS (
  SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM edge_pairs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT x.lo AS a, x.hi AS b, y.hi AS c FROM edges x JOIN edges y ON x.hi = y.lo
  JOIN edges z ON z.lo = x.lo AND z.hi = y.hi),
anchors AS (SELECT DISTINCT lo AS id FROM edges)
SELECT id, CAST(count(a) AS BIGINT) AS triangles FROM anchors LEFT JOIN tri ON a = id GROUP BY id
