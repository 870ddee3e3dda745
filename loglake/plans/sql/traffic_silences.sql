SELECT lag(event_time) OVER (ORDER BY event_time) AS last_before, event_time AS first_after,
       (epoch_us(event_time) - epoch_us(last_before)) / 1000000 AS seconds
FROM (SELECT DISTINCT event_time FROM lake WHERE event_time IS NOT NULL)
QUALIFY seconds > 600
