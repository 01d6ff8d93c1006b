WITH follows AS (
    SELECT src, dst, min(crawled_at) AS at FROM edge_pairs WHERE src <> dst GROUP BY src, dst
)
SELECT x.src AS a, y.src AS b, z.src AS c, x.at AS started_at, z.at AS closed_at
FROM follows x JOIN follows y ON x.dst = y.src JOIN follows z ON y.dst = z.src AND z.dst = x.src
WHERE x.at < y.at AND y.at < z.at AND z.at <= x.at + INTERVAL 168 HOUR
