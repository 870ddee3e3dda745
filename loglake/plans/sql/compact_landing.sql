SELECT "timestamp", ip, agent FROM landed
