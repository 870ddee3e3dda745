SELECT "timestamp", ip, agent, corrupt_line FROM json_rows
