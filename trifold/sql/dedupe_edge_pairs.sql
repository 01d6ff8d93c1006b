SELECT DISTINCT crawl_id, src, dst, crawled_at AT TIME ZONE 'UTC' AS crawled_at FROM edge_pairs
