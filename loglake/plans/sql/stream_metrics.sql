SELECT metric, window_start, window_end, label, count(*) AS count
FROM (SELECT *, unnest(['ip', 'agent', 'daily']) AS metric, unnest([ip, agent, day]) AS label
      FROM topic_events
      WHERE window_end <= watermark)
GROUP BY ALL
