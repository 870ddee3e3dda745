SELECT ip, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS connections,
       first(agent ORDER BY event_time DESC, agent DESC NULLS LAST) AS last_agent
FROM (SELECT * FROM lake UNION ALL BY NAME SELECT * FROM staged)
WHERE ip IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
