SELECT partition_id, msg_offset, "timestamp", ip,
       if(agent IS NULL, NULL, regexp_replace(line, '^[^,]*,[^,]*,', '')) AS agent
FROM parsed
