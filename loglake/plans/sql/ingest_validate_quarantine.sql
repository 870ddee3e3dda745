SELECT partition_id, msg_offset, "timestamp", ip, agent,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN encode(line) <> value THEN 'bad_encoding'
            WHEN coalesce(ip, '') = '' OR coalesce(agent, '') = '' THEN 'missing_field'
            WHEN event_time IS NULL THEN 'bad_time'
            ELSE 'ok' END AS status
FROM topic
