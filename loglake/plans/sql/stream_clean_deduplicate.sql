WITH complete AS (SELECT * FROM topic_sightings WHERE agent IS NOT NULL)
SELECT DISTINCT "timestamp", ip, agent
FROM complete
WHERE (run_no = 2 AND event_time + INTERVAL 10 MINUTE
           <= (SELECT max(event_time) FROM complete WHERE run_no = 1)) IS NOT TRUE
