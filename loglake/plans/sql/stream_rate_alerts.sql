SELECT minute AS window_start, ip, count(*) AS count, count(DISTINCT agent) AS distinct_agents
FROM (SELECT ip, agent, watermark, date_trunc('minute', event_time) AS minute FROM topic_sightings)
WHERE minute + INTERVAL 1 MINUTE <= watermark
GROUP BY ALL
HAVING count(*) >= 20
