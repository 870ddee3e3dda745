SELECT window_start, count,
       sum(count) OVER (ORDER BY window_start RANGE INTERVAL 50 MINUTE PRECEDING) / 6 AS hour_mean,
       sum(count) OVER (PARTITION BY day ORDER BY window_start)::BIGINT AS day_total
FROM filled_windows
