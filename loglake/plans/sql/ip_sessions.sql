WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY ip ORDER BY event_time)
                  + INTERVAL 30 MINUTE AS opens
    FROM lake_sightings
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY event_time) AS session_no
    FROM marked
)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS connections, count(DISTINCT agent) AS distinct_agents
FROM numbered
GROUP BY ip, session_no
