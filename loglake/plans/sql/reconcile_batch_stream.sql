SELECT agent, count(*) AS batch_count, count(*) FILTER (event_time IS NULL) AS no_time,
       count(*) FILTER (is_late) AS late,
       count(*) FILTER (NOT is_late AND window_end <= watermark) AS stream_count,
       count(*) FILTER (window_end > watermark) AS still_open
FROM (SELECT * FROM topic_events UNION ALL BY NAME SELECT * FROM topic WHERE event_time IS NULL)
GROUP BY ALL
