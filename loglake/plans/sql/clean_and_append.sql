SELECT "timestamp", ip, agent FROM lake_logs
UNION ALL
SELECT DISTINCT "timestamp", ip, agent FROM staged_logs WHERE COLUMNS(*) IS NOT NULL
