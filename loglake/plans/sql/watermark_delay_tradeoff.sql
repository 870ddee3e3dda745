WITH delivered AS (
    SELECT window_end,
           max(event_time) OVER (ORDER BY date_trunc('minute', broker_time)
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS newest
    FROM topic_events
), judged AS (
    SELECT *, coalesce(window_end + to_minutes(delay_minutes) <= newest, false) AS is_dropped
    FROM (SELECT unnest([0, 1, 10, 60, 360, 1440]) AS delay_minutes) LEFT JOIN delivered ON true
)
SELECT delay_minutes, count(window_end) FILTER (NOT is_dropped) AS kept,
       count(*) FILTER (is_dropped) AS dropped,
       count(DISTINCT window_end) FILTER (is_dropped) AS windows_affected
FROM judged
GROUP BY ALL
