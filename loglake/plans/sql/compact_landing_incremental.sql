SELECT "timestamp", ip, agent, run_no FROM landed
