SELECT metric, window_start, window_end, label, count(*) AS count,
       window_end <= watermark AS is_final
FROM (SELECT *, unnest(['ip', 'agent', 'daily']) AS metric, unnest([ip, agent, day]) AS label
      FROM topic_events)
GROUP BY ALL
