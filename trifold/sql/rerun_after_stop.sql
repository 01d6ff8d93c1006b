WITH toks AS (
  SELECT file, line_no, value, regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM edge_lines),
pairs AS (
  SELECT file, line_no, i AS pair_no, t[2 * i + 1] AS src, t[2 * i + 2] AS dst
  FROM (SELECT file, line_no, t, unnest(range(0, len(t) // 2)) AS i FROM toks) p), text_edges AS (
  SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM pairs WHERE src <> dst),
edges AS (SELECT * FROM text_edges), tri AS (
  SELECT x.lo AS a, x.hi AS b, y.hi AS c FROM edges x JOIN edges y ON x.hi = y.lo
  JOIN edges z ON z.lo = x.lo AND z.hi = y.hi),
anchors AS (SELECT DISTINCT lo AS id FROM edges),
counts AS (SELECT id, count(a) AS triangles FROM anchors LEFT JOIN tri ON a = id GROUP BY id)
SELECT id, CAST(triangles AS BIGINT) AS triangles,
       CAST(sum(triangles) OVER (ORDER BY id) AS BIGINT) AS running_total
FROM counts
