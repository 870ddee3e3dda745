WITH counts AS (SELECT day, ip, count(*) AS count FROM lake_sightings GROUP BY ALL)
SELECT c.day, row_number() OVER (PARTITION BY c.day ORDER BY c.count DESC, c.ip)::INTEGER AS rank,
       c.ip, c.count, c.count / sum(c.count) OVER (PARTITION BY c.day) AS share,
       coalesce(p.count, 0) AS previous_count
FROM counts AS c LEFT JOIN counts AS p ON p.ip = c.ip AND p.day::DATE + 1 = c.day::DATE
QUALIFY rank <= 10
