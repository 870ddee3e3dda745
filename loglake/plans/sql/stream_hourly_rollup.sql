SELECT hour_start, agent, sum(n)::BIGINT AS count, max(n) AS peak_count, count(*) AS active_windows
FROM (SELECT date_trunc('hour', event_time) AS hour_start, window_start, agent, count(*) AS n
      FROM topic_events
      WHERE date_trunc('hour', event_time) + INTERVAL 1 HOUR <= watermark
      GROUP BY ALL)
GROUP BY ALL
