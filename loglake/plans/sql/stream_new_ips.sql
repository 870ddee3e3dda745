SELECT ip, broker_time AS first_arrival, agent
FROM parsed ANTI JOIN lake_logs USING (ip)
WHERE ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY broker_time, partition_id, msg_offset) = 1
