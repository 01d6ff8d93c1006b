SELECT file, line_no, value, CAST(len(t) AS INTEGER) AS tokens FROM (
  SELECT file, line_no, value, regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM edge_lines) x
WHERE len(t) % 2 = 1
