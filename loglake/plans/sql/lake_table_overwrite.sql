SELECT DISTINCT agent, ip, "timestamp" FROM lake_logs WHERE COLUMNS(*) IS NOT NULL
