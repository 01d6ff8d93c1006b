WITH toks AS (
  SELECT file, line_no, value, regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM edge_lines),
pairs AS (
  SELECT file, line_no, i AS pair_no, t[2 * i + 1] AS src, t[2 * i + 2] AS dst
  FROM (SELECT file, line_no, t, unnest(range(0, len(t) // 2)) AS i FROM toks) p), text_edges AS (
  SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM pairs WHERE src <> dst)
SELECT lo AS id, list_sort(list(hi)) AS neighbors FROM text_edges GROUP BY lo
