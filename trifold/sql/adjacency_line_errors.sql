SELECT file, line_no, value FROM adjacency_lines
WHERE NOT regexp_full_match(value, '[^\s/,\[\]]+/\[[^\s/,\[\]]+(, *[^\s/,\[\]]+)*\]')
