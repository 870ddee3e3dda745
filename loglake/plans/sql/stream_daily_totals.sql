SELECT day, count(*) AS count
FROM (SELECT *, day::TIMESTAMP + INTERVAL 1 DAY AS day_end FROM topic_events)
WHERE day_end <= watermark AND (run_no = 2 AND day_end <= restart_watermark) IS NOT TRUE
GROUP BY ALL
