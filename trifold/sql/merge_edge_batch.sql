SELECT least(src, dst) AS lo, greatest(src, dst) AS hi,
       min(crawled_at) AT TIME ZONE 'UTC' AS first_seen, max(crawled_at) AT TIME ZONE 'UTC' AS last_seen,
       CAST(count(DISTINCT crawl_id) AS BIGINT) AS sightings
FROM edge_pairs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2
