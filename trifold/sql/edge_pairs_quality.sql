WITH rec AS (SELECT crawl_id, min(crawled_at) AS ts, count(*) AS copies FROM edge_pairs GROUP BY crawl_id),
prev AS (SELECT crawl_id, ts, copies, max(ts) OVER (ORDER BY crawl_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM rec),
directed AS (SELECT DISTINCT src, dst FROM edge_pairs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
undirected AS (SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, count(*) AS ways FROM directed GROUP BY 1, 2)
SELECT CAST((SELECT count(*) FROM edge_pairs) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM edge_pairs) - (SELECT count(*) FROM rec) AS BIGINT) AS copy_rows,
       CAST((SELECT count(*) FROM edge_pairs WHERE src IS NULL) AS BIGINT) AS null_src,
       CAST((SELECT count(*) FROM edge_pairs WHERE dst IS NULL) AS BIGINT) AS null_dst,
       CAST((SELECT count(*) FROM edge_pairs WHERE src = dst) AS BIGINT) AS loop_rows,
       CAST((SELECT count(*) FROM directed) AS BIGINT) AS distinct_directed,
       CAST((SELECT count(*) FROM undirected) AS BIGINT) AS distinct_undirected,
       CAST((SELECT count(*) FROM undirected WHERE ways = 2) AS BIGINT) AS reciprocal_pairs,
       CAST((SELECT coalesce(sum(copies), 0) FROM prev WHERE ts < newest) AS BIGINT) AS late_rows
