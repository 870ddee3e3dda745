SELECT limit_per_minute, coalesce(sender, 'unknown') AS sender, count(DISTINCT ip) AS ips,
       count(DISTINCT ip) FILTER (place > limit_per_minute) AS limited_ips,
       count(*) AS connections, count(*) FILTER (place > limit_per_minute) AS refused
FROM (SELECT ip, unnest([2, 5, 10, 20, 60]) AS limit_per_minute,
             row_number() OVER (PARTITION BY ip, date_trunc('minute', event_time)) AS place
      FROM lake_sightings)
LEFT JOIN verdicts USING (ip)
GROUP BY ALL
