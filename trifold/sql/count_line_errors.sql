WITH ctoks AS (
  SELECT file, line_no, value, regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM count_lines),
flag AS (
  SELECT file, line_no, value,
    CASE WHEN len(t) % 2 = 1 THEN 'odd_tokens'
         WHEN len(list_filter(list_filter(t, lambda x, i: i % 2 = 0), lambda c: NOT regexp_full_match(c, '[0-9]+') OR TRY_CAST(c AS BIGINT) IS NULL)) > 0 THEN 'bad_count'
    END AS reason FROM ctoks)
SELECT file, line_no, value, reason FROM flag WHERE reason IS NOT NULL
