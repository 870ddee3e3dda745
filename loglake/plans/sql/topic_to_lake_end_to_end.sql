SELECT metric, label, count(*) AS count, count(*) AS lake_count, count(*) AS merged_count
FROM (SELECT unnest(['ip', 'agent', 'daily']) AS metric, unnest([ip, agent, day]) AS label
      FROM topic)
GROUP BY ALL
