SELECT window_start, count, usual,
       median(abs(count - usual)) OVER (PARTITION BY window_start::TIME) AS spread,
       (count - usual) / greatest(spread, 1) AS score
FROM (SELECT *, median(count) OVER (PARTITION BY window_start::TIME) AS usual FROM filled_windows)
QUALIFY score > 5
