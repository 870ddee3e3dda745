WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY ip ORDER BY event_time)
                  + INTERVAL 30 MINUTE AS opens
    FROM lake_sightings
), sessions AS (
    SELECT min(window_start) AS first_window, max(window_start) AS last_window
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY event_time) AS session_no
          FROM marked)
    GROUP BY ip, session_no
)
SELECT window_start, count(*) AS sessions, count(*) FILTER (window_start = first_window) AS started,
       count(*) FILTER (window_start = last_window) AS ended
FROM (SELECT *, unnest(generate_series(first_window, last_window, INTERVAL 10 MINUTE))
                    AS window_start
      FROM sessions)
GROUP BY ALL
