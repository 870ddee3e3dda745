SELECT start AS window_start, start + INTERVAL 10 MINUTE AS window_end, agent, count(*) AS count
FROM (SELECT agent, watermark, time_bucket(INTERVAL 5 MINUTE, event_time)
                 - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS start
      FROM topic_events)
WHERE start + INTERVAL 10 MINUTE <= watermark
GROUP BY ALL
