SELECT metric, label, count(*) AS count
FROM (SELECT unnest(['ip', 'agent', 'daily']) AS metric, unnest([ip, agent, day]) AS label
      FROM landed LEFT JOIN times USING ("timestamp"))
GROUP BY ALL
