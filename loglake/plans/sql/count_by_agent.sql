SELECT agent, count(*) AS count FROM lake_logs GROUP BY ALL
