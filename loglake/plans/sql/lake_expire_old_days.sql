SELECT if(day < '2024-03-11', 'archive', 'table') AS store, day, agent, count(*) AS count
FROM lake
GROUP BY ALL
