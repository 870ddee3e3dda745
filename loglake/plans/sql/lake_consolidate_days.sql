SELECT "timestamp", ip, agent, day FROM staged
UNION ALL
SELECT "timestamp", ip, agent, day FROM topic
