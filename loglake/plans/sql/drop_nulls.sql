SELECT "timestamp", ip, agent FROM staged_logs WHERE COLUMNS(*) IS NOT NULL
