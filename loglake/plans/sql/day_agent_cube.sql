SELECT ['day_agent', 'day', 'agent', 'all'][grouping(day, agent) + 1] AS level, day, agent,
       count(*) AS count, count(DISTINCT ip) AS distinct_ips
FROM lake
GROUP BY CUBE (day, agent)
HAVING count(*) > 0
