WITH toks AS (
  SELECT file, line_no, value, regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM edge_lines),
pairs AS (
  SELECT file, line_no, i AS pair_no, t[2 * i + 1] AS src, t[2 * i + 2] AS dst
  FROM (SELECT file, line_no, t, unnest(range(0, len(t) // 2)) AS i FROM toks) p)
SELECT f.file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE len(t) = 0) AS BIGINT) AS blank_lines,
       CAST(sum(len(t) // 2) AS BIGINT) AS pairs,
       CAST(coalesce(max(lp.loops), 0) AS BIGINT) AS loop_pairs,
       CAST(count(*) FILTER (WHERE len(t) % 2 = 1) AS BIGINT) AS odd_lines
FROM toks f LEFT JOIN (SELECT file, count(*) AS loops FROM pairs WHERE src = dst GROUP BY file) lp ON lp.file = f.file
GROUP BY f.file
