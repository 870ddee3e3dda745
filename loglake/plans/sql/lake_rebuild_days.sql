SELECT "timestamp", ip, agent, day FROM lake
WHERE day IS NULL OR day NOT BETWEEN '2024-03-26' AND '2024-03-28'
UNION ALL
SELECT "timestamp", ip, agent, day FROM topic
WHERE day BETWEEN '2024-03-26' AND '2024-03-28'
