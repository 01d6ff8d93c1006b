WITH RECURSIVE follows AS (
    SELECT DISTINCT src AS a, dst AS b FROM edge_pairs WHERE src <> dst
), reach AS (
    SELECT a, a AS b FROM follows UNION SELECT b, b FROM follows
    UNION
    SELECT reach.a, follows.b FROM reach JOIN follows ON reach.b = follows.a
)
SELECT x.a AS id, min(x.b) AS group_id, count(*) AS size
FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a
GROUP BY x.a
