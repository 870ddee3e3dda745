SELECT "timestamp", ip, agent FROM lake_logs
UNION ALL
(SELECT "timestamp", ip, agent FROM staged_logs EXCEPT SELECT "timestamp", ip, agent FROM lake_logs)
