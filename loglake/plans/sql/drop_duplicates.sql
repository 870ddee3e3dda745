SELECT DISTINCT "timestamp", ip, agent FROM staged_logs
