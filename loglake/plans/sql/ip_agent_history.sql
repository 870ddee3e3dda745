WITH main_agents AS (
    SELECT ip, day, agent FROM lake_sightings
    WHERE agent IS NOT NULL
    GROUP BY ip, day, agent
    QUALIFY row_number() OVER (PARTITION BY ip, day ORDER BY count(*) DESC, agent) = 1
), periods AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY day)
                  - row_number() OVER (PARTITION BY ip, agent ORDER BY day) AS period
    FROM main_agents
)
SELECT ip, agent, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY ip ORDER BY min(day)) AS valid_to, count(*) AS active_days
FROM periods
GROUP BY ip, agent, period
