WITH copies AS (
    SELECT "timestamp", ip, agent, count(*) FILTER (stage = 'topic') AS t,
           count(*) FILTER (stage = 'landing') AS d, count(*) FILTER (stage = 'lake') AS k
    FROM (SELECT "timestamp", ip, agent, 'topic' AS stage FROM parsed
          UNION ALL SELECT "timestamp", ip, agent, 'landing' FROM landed
          UNION ALL SELECT "timestamp", ip, agent, 'lake' FROM lake_logs)
    GROUP BY ALL
)
SELECT day, sum(t)::BIGINT AS topic_rows, sum(d)::BIGINT AS landed_rows,
       sum(k)::BIGINT AS lake_rows, sum(greatest(t - d, 0))::BIGINT AS not_landed,
       sum(greatest(d - k, 0))::BIGINT AS not_loaded,
       sum(if(d > 0, greatest(k - d, 0), 0))::BIGINT AS reloaded
FROM copies LEFT JOIN times USING ("timestamp")
GROUP BY ALL
