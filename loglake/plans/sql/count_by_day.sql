SELECT day, count(*) AS count FROM lake GROUP BY ALL
