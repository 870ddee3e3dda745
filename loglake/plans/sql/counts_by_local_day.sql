SELECT strftime(timezone('America/New_York', timezone('UTC', event_time)), '%Y-%m-%d') AS day,
       count(*) AS count
FROM lake
GROUP BY 1
