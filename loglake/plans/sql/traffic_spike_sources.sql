WITH spikes AS (
    SELECT window_start, count
    FROM (SELECT *, median(count) OVER (PARTITION BY window_start::TIME) AS usual
          FROM filled_windows)
    QUALIFY (count - usual)
        / greatest(median(abs(count - usual)) OVER (PARTITION BY window_start::TIME), 1) > 5
), senders AS (
    SELECT window_start, count, field, value, count(*) AS n
    FROM (SELECT window_start, count, unnest(['ip', 'agent']) AS field, unnest([ip, agent]) AS value
          FROM lake JOIN spikes USING (window_start))
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, count, field, count(*) AS distinct_values,
       first(value ORDER BY n DESC, value) AS top_value, max(n) / count AS share
FROM senders
GROUP BY window_start, count, field
