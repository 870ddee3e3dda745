SELECT day, agent, count(*) FILTER (NOT is_live) AS batch_count,
       count(*) FILTER (is_live) AS stream_count, count(*) AS count
FROM (SELECT day, agent, false AS is_live FROM lake
      WHERE event_time < TIMESTAMP '2024-03-28 12:00:00'
      UNION ALL
      SELECT day, agent, true FROM topic
      WHERE event_time >= TIMESTAMP '2024-03-28 12:00:00')
GROUP BY ALL
