WITH RECURSIVE uses AS (
    SELECT * FROM (SELECT DISTINCT ip, agent FROM lake_logs WHERE ip || agent IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY agent) BETWEEN 2 AND 5
), links AS (
    SELECT DISTINCT a.ip, b.ip AS other FROM uses AS a JOIN uses AS b USING (agent)
), reachable AS (
    SELECT ip, other FROM links
    UNION
    SELECT r.ip, l.other FROM reachable AS r JOIN links AS l ON l.ip = r.other
)
SELECT ip, min(other) AS group_ip, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reachable
GROUP BY ip
