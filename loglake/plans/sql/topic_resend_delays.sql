WITH resends AS (
    SELECT value, epoch_us(broker_time) - min(epoch_us(broker_time)) OVER copies AS micros
    FROM decoded
    WHERE value IS NOT NULL
    WINDOW copies AS (PARTITION BY value ORDER BY broker_time)
    QUALIFY row_number() OVER copies > 1
)
SELECT list_min([bound FOR bound IN [1, 10, 60, 600, 3600, 86400] IF micros / 1000000 <= bound])
           AS within_seconds,
       count(*) AS resends, count(DISTINCT value) AS payloads
FROM resends
GROUP BY ALL
