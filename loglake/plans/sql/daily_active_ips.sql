WITH visits AS (
    SELECT DISTINCT day, ip, day = min(day) OVER (PARTITION BY ip) AS is_new FROM lake_sightings
)
SELECT day, count(*) AS active_ips, count(*) FILTER (is_new) AS new_ips,
       count(*) FILTER (NOT is_new) AS returning_ips,
       (SELECT count(DISTINCT w.ip) FROM visits AS w
        WHERE v.day::DATE - w.day::DATE BETWEEN 0 AND 6) AS active_7d
FROM visits AS v
GROUP BY day
