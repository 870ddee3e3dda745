SELECT day, field, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (regexp_matches(value, '^[ \t\r\n]|[ \t\r\n]$')) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length
FROM (SELECT day, unnest(['timestamp', 'ip', 'agent']) AS field,
             unnest(["timestamp", ip, agent]) AS value
      FROM lake)
GROUP BY ALL
