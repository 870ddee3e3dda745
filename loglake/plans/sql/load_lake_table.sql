SELECT agent, ip, "timestamp" FROM lake_logs
UNION ALL
SELECT agent, ip, "timestamp" FROM landed
