WITH ctoks AS (
  SELECT file, line_no, value, regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM count_lines),
cpairs AS (
  SELECT file, line_no, i AS pair_no, t[2 * i + 1] AS id, CAST(t[2 * i + 2] AS BIGINT) AS triangles
  FROM (SELECT file, line_no, t, unnest(range(0, len(t) // 2)) AS i FROM ctoks) p),
merged AS (SELECT id, CAST(sum(triangles) AS BIGINT) AS triangles FROM cpairs GROUP BY id)
SELECT id, CAST(sum(triangles) OVER (ORDER BY id) AS BIGINT) AS running_total FROM merged
