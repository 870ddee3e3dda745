SELECT "timestamp", ip, agent, count(*) AS copies FROM lake_logs GROUP BY ALL HAVING copies > 1
