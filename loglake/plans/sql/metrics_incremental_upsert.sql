SELECT metric, label, count(*) AS count,
       CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (SELECT unnest(['ip', 'agent', 'daily']) AS metric, unnest([ip, agent, day]) AS label, is_new
      FROM (SELECT *, false AS is_new FROM lake
            UNION ALL BY NAME SELECT *, true AS is_new FROM staged))
GROUP BY ALL
