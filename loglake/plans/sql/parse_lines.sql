SELECT partition_id, msg_offset, "timestamp", ip, agent FROM parsed
