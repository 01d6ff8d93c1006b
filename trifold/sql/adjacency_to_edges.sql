WITH adj AS (
  SELECT file, line_no, split_part(value, '/', 1) AS id,
         list_transform(string_split(regexp_extract(value, '^[^/]*/\[(.*)\]$', 1), ','), lambda x: replace(x, ' ', '')) AS neighbors
  FROM adjacency_lines),
adj_edges AS (
  SELECT DISTINCT least(id, n) AS lo, greatest(id, n) AS hi
  FROM (SELECT id, unnest(neighbors) AS n FROM adj) x WHERE id <> n)
SELECT lo, hi FROM adj_edges
