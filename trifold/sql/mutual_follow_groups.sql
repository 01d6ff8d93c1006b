WITH RECURSIVE mutual AS (
    SELECT DISTINCT x.src AS a, x.dst AS b
    FROM edge_pairs x JOIN edge_pairs y ON x.src = y.dst AND x.dst = y.src
    WHERE x.src <> x.dst
), reach AS (
    SELECT a, a AS b FROM mutual UNION SELECT reach.a, mutual.b FROM reach JOIN mutual ON reach.b = mutual.a
), grouped AS (
    SELECT a AS id, min(b) AS group_id, count(*) AS size FROM reach GROUP BY a
)
SELECT id, group_id, size FROM grouped
