WITH versions AS (
    SELECT ip, day, lower(regexp_extract(agent, '^ *([A-Za-z]+)/', 1)) AS product,
           max(try_cast(regexp_extract(agent, '^ *[A-Za-z]+/(\d+)', 1) AS BIGINT)) AS to_major
    FROM lake_sightings
    GROUP BY ALL
    HAVING to_major IS NOT NULL
)
SELECT product, from_major, to_major, count(*) AS moves, count(DISTINCT ip) AS ips,
       min(day) AS first_day, max(day) AS last_day
FROM (SELECT *, lag(to_major) OVER (PARTITION BY ip, product ORDER BY day) AS from_major
      FROM versions)
WHERE from_major <> to_major
GROUP BY ALL
