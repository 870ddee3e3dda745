SELECT ip, count(*) AS records, count(*) FILTER (event_time > broker_time) AS early_records,
       count(*) FILTER (event_time > broker_time + INTERVAL 10 MINUTE) AS closing_records,
       max(epoch_us(event_time) - epoch_us(broker_time)) / 1000000 AS max_seconds_ahead,
       max(broker_time) FILTER (event_time > broker_time) AS last_early_arrival
FROM topic_sightings
GROUP BY ip
HAVING early_records > 0
