SELECT window_start, coalesce(sender, 'unknown') AS sender, count(*) AS count,
       count(DISTINCT ip) AS ips
FROM topic_events LEFT JOIN verdicts USING (ip)
WHERE window_end <= watermark
GROUP BY ALL
