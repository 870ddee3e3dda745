SELECT "timestamp", ip, agent FROM parsed
