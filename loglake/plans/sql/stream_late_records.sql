SELECT partition_id, msg_offset, event_time, ip, agent, restart_watermark AS watermark
FROM topic_events
WHERE is_late
