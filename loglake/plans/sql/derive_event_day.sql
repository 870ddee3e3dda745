SELECT "timestamp", ip, agent, event_time, day FROM staged
