WITH gaps AS (
    SELECT ip, second - lag(second) OVER (PARTITION BY ip ORDER BY second) AS gap,
           count(*) OVER (PARTITION BY ip ORDER BY second RANGE 59 PRECEDING) AS in_minute
    FROM (SELECT ip, floor(epoch(event_time))::BIGINT AS second FROM lake_sightings)
)
SELECT ip, count(*) AS connections, max(in_minute) AS peak_per_minute, median_gap,
       count(*) FILTER (abs(gap - median_gap) <= 2) / count(gap) AS regular_share
FROM (SELECT *, median(gap) OVER (PARTITION BY ip) AS median_gap FROM gaps)
GROUP BY ALL
HAVING count(*) > 1
