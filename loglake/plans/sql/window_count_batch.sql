SELECT window_start, window_end, agent, count(*) AS count
FROM lake
WHERE event_time IS NOT NULL
GROUP BY ALL
