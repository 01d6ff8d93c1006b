WITH adj AS (
  SELECT file, line_no, split_part(value, '/', 1) AS id,
         list_transform(string_split(regexp_extract(value, '^[^/]*/\[(.*)\]$', 1), ','), lambda x: replace(x, ' ', '')) AS neighbors
  FROM adjacency_lines),
adj_edges AS (
  SELECT DISTINCT least(id, n) AS lo, greatest(id, n) AS hi
  FROM (SELECT id, unnest(neighbors) AS n FROM adj) x WHERE id <> n),
edges AS (SELECT * FROM adj_edges), tri AS (
  SELECT x.lo AS a, x.hi AS b, y.hi AS c FROM edges x JOIN edges y ON x.hi = y.lo
  JOIN edges z ON z.lo = x.lo AND z.hi = y.hi)
SELECT CAST(count(*) AS BIGINT) AS total FROM tri
