WITH delays AS (
    SELECT date_trunc('hour', broker_time) AS hour_start,
           floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000)::BIGINT AS delay
    FROM topic_events
)
SELECT hour_start, count(*) AS records, count(*) FILTER (delay < 0) AS early,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_ms,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_ms,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_ms,
       max(delay) AS max_ms
FROM delays
GROUP BY ALL
